"""Batch-encode texts to token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from countywise.llm.arrays import (
    concat_ranges,
    text_bytes,
    text_sizes,
    texts_from_bytes,
    to_offsets,
)
from countywise.llm.frames import broadcast_value
from countywise.llm.words import is_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Every call rehashes the cached pieces, so use large chunks to amortize the cost.
ENCODING_CHUNK_BYTES = 4 * 2**20
_REMEMBERED_BYTES = 6 * 2**20
_PIECES_PER_CALL = 2000


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return broadcast_value(spark, tokenizer_path.read_text(encoding="utf-8"))


class Encoder:
    """A caching encoder that matches the tokenizer's output with ``add_special_tokens=False``.

    A byte-level tokenizer never merges whitespace with the preceding visible character. Texts can
    therefore be split there into pieces of complete pre-tokens, and each piece is encoded only on
    a cache miss. For other tokenizers, each text is treated as a single piece.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts_at_spaces = _is_standard_byte_level(json.loads(tokenizer_json))
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.id_type = np.dtype("<u2" if len(self._token_bytes) <= 2**16 else "<u4")
        self._known = pa.array([], pa.string())
        self._ids = np.zeros(0, self.id_type)
        self._offsets = np.zeros(1, np.int64)

    def pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pieces and the index of each text's first piece, treating nulls as empty."""
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_at_spaces:
            is_boundary[1:-1] = is_space(data[1:]) & (data[:-1] > 0x20)
            # Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
            is_boundary[2:-1] &= data[:-2] != 0xC2
            is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return texts_from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)

    def count(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece."""
        cache_indices = self._learn(pieces)
        return np.diff(self._offsets)[cache_indices]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        pieces, text_offsets = self.pieces(texts)
        cache_indices = self._learn(pieces)
        counts = np.diff(self._offsets)[cache_indices]
        return (
            self._ids[concat_ranges(self._offsets[cache_indices], counts)],
            to_offsets(counts)[text_offsets],
        )

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any new pieces, then return the cache index of each piece."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        n_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, pieces]).dictionary_encode()
        self._known = dict_array.dictionary
        ids, ends = [self._ids], [self._offsets]
        for start in range(n_cached, len(self._known), _PIECES_PER_CALL):
            new_ids, new_ends = self._tokenize(
                self._known[start : start + _PIECES_PER_CALL]
            )
            ids.append(new_ids)
            ends.append(new_ends + ends[-1][-1])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(ends)
        return dict_array.indices.to_numpy()[n_cached:]

    def _forget(self) -> None:
        """Evict the newest cache entries, since frequent pieces tend to be seen early."""
        cumulative_bytes = np.cumsum(text_sizes(self._known) + 4)
        n_retained = int(np.searchsorted(cumulative_bytes, _REMEMBERED_BYTES * 3 // 4))
        self._known, self._offsets = (
            self._known[:n_retained],
            self._offsets[: n_retained + 1],
        )
        self._ids = self._ids[: self._offsets[-1]]

    def _tokenize(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each piece's end offset."""
        encode = self.tokenizer.encode_batch_fast
        if not self.cuts_at_spaces:
            id_lists = [
                enc.ids for enc in encode(pieces.to_pylist(), add_special_tokens=False)
            ]
            ids = np.array(
                [token for piece_ids in id_lists for token in piece_ids], self.id_type
            )
            return ids, np.cumsum(list(map(len, id_lists)))
        (encoded,) = encode(
            [pieces.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, self.id_type)
        token_ends = np.cumsum(self._token_bytes[ids])
        piece_ends = np.cumsum(text_sizes(pieces))
        return ids, np.searchsorted(token_ends, piece_ends, "right")


def _is_standard_byte_level(config: dict) -> bool:
    """Check for standard byte-level pre-tokenization with one byte per vocabulary character."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]

    def is_plain_token(token: dict) -> bool:
        is_visible_ascii = all("!" <= char <= "~" for char in token["content"])
        return is_visible_ascii and not (token["lstrip"] or token["rstrip"])

    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(is_plain_token, config["added_tokens"]))
    )
