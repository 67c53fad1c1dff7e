"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from countywise.llm.arrays import (
    concat_ranges,
    text_bytes,
    texts_from_bytes,
    to_offsets,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20

# The two multipliers of the SplitMix64 finalizer, and an odd base for rolling hashes.
_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 32
_LOW_BYTES = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | (data - np.uint8(0x09) < 5)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX[1])
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` starts at word ``offsets[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=1)
        sizes = self.ends - self.starts
        hashes = blocks[self.starts] & _LOW_BYTES[np.minimum(sizes, 8)]
        hashes = mix64(hashes + sizes.view(np.uint64) * np.uint64(_BASE))
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxh64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def gram_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def single_spaced(self) -> "Words":
        """Return the same words in a new buffer, separated by single spaces."""
        sizes = self.ends - self.starts
        bounds = to_offsets(sizes + 1)
        joined_text = self.joined(np.arange(len(sizes)), np.array([len(sizes)]))
        return Words(
            text_bytes(joined_text)[0], bounds[:-1], bounds[1:] - 1, self.offsets
        )

    def joined(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the selected words with single spaces, using ``counts[i]`` words for text ``i``."""
        bounds = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        selected = texts_from_bytes(self.data, bounds).take(2 * word_indices)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(to_offsets(counts), selected), " "
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalizing the words."""
    data, offsets = text_bytes(texts)
    return _words_from_mask(data, offsets, ~is_space(data))


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, so case and punctuation are ignored."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 0x7F)
    )
    # Treat U+0080-00BF and U+2000-303F as delimiters: non-ASCII spaces, punctuation and symbols.
    leads = np.flatnonzero(data >= 0xC2)
    first, second = data[leads], data[leads + 1]
    latin = leads[first == 0xC2]
    wide = leads[(first == 0xE2) | (first == 0xE3) & (second == 0x80)]
    in_word[np.concatenate([latin, latin + 1, wide, wide + 1, wide + 2])] = False
    return _words_from_mask(data, offsets, in_word)


def _words_from_mask(
    data: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
) -> Words:
    padded = np.concatenate([[False], in_word, [False]])
    word_bounds = np.flatnonzero(padded[1:] != padded[:-1])
    text_bounds = np.unique(text_offsets)
    text_bounds = np.repeat(
        text_bounds[padded[text_bounds] & padded[text_bounds + 1]], 2
    )
    word_bounds = np.insert(
        word_bounds, np.searchsorted(word_bounds, text_bounds), text_bounds
    )
    starts = word_bounds[0::2].copy()
    ends = word_bounds[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


class RollingHash:
    """Computes the Karp-Rabin hash of any slice of a 64-bit array in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self._sums[1:])
        self._inverses = _powers(pow(_BASE, -1, 2**64), len(values))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class HashIndex:
    """A static index of hashes. A bitmap prefilter rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self.order]
        self._shift = np.uint64(64 - min(max(len(hashes), 1).bit_length() + 5, 26))
        self._occupied = np.zeros(2 ** (64 - int(self._shift)), bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each hit's index in ``hashes``, first position in ``order`` and match count."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self._sorted, hashes[candidates])
        counts = np.searchsorted(self._sorted, hashes[candidates], "right") - starts
        return candidates[counts > 0], starts[counts > 0], counts[counts > 0]
