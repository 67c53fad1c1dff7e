"""Incremental token counting: update counts after edits without re-encoding the whole text.

Each document has a segment tree. A leaf covers a short sequence of whole pre-tokens, and each node
stores the character and token counts of its subtree. An edit locates the affected leaves by
character count, re-encodes only those leaves, and updates their ancestors. The root always holds
the document's exact token count.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.llm.arrays import list_sizes, concat_ranges, text_chunks, to_offsets
from countywise.llm.encoding import ENCODING_CHUNK_BYTES, Encoder, broadcast_tokenizer
from countywise.llm.frames import get_worker_cached, read_corpus

EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"
LEAF_PIECES = 16
_CHARS, _TOKENS = 0, 1
# A piece ends where ASCII whitespace follows non-whitespace; no pre-token crosses that boundary.
_LEAF = re.compile(
    rf"(?:.+?(?:(?<=\S)(?=[\x20\x09-\x0D])|\Z)){{1,{LEAF_PIECES}}}", re.DOTALL
)
_TOKEN_COUNT_SCHEMA = (
    "doc_id long, text string, tree binary, n_tokens long, n_tokens_before long, n_edits long,"
    " n_chars_reencoded long"
)


def counted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its token count and a segment tree for incremental updates."""
    token_counts = count_tokens(read_corpus(spark, data_dir, "documents"))
    return token_counts.select("doc_id", "n_tokens", "text", "tree")


def count_tokens(
    docs: DataFrame,
    edits: Column | str | None = None,
    tree: Column | str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Apply ``edits`` to each ``text`` and count its tokens, excluding special tokens.

    Returns ``doc_id``, the edited ``text``, its ``tree``, ``n_tokens``, ``n_tokens_before``,
    ``n_edits`` and ``n_chars_reencoded``. For incremental updates, persist the text and tree and
    pass the tree column as ``tree`` on the next call. A row is then fully re-encoded only if its
    tree is missing or does not match the text length.

    An edit replaces ``length`` code points from the 0-based ``start`` with ``replacement``. Edits
    apply in array order, each to the result of the previous one, and ranges are clamped to the
    text. Null edits and edits with a null start are skipped. A null length is treated as 0, and a
    null replacement or text as empty. Null ids and duplicate rows are preserved, and extra columns
    are ignored. Texts are never truncated, and empty input produces empty output.
    """

    def to_column(column: Column | str | None, data_type: str) -> Column:
        return (F.col(column) if isinstance(column, str) else F.lit(column)).cast(
            data_type
        )

    inputs = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        to_column(edits, EDITS_SCHEMA).alias("edits"),
        to_column(tree, "binary").alias("tree"),
    )
    return inputs.mapInArrow(
        partial(
            _count_batch_tokens, broadcast_tokenizer(docs.sparkSession, tokenizer_path)
        ),
        _TOKEN_COUNT_SCHEMA,
    )


class CountTree:
    """An array-backed segment tree of character and token counts.

    The root is node 1, and node ``i`` has children ``2i`` and ``2i + 1``. Leaves may be empty.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "CountTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * capacity, 2), "<i4")
        sums[capacity : capacity + len(leaves)] = leaves
        tree = cls(sums)
        tree._add_up(capacity, 2 * capacity - 1)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountTree":
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    @property
    def n_chars(self) -> int:
        return int(self.sums[1, _CHARS])

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, _TOKENS])

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the leaf containing ``position`` (clamped to the text) and its character range."""
        node = 1
        start = 0
        position = max(min(position, self.n_chars - 1), 0)
        while 2 * node < len(self.sums):
            left_chars = int(self.sums[2 * node, _CHARS])
            go_right = position >= start + left_chars
            node = 2 * node + go_right
            start = start + left_chars * go_right
        return node, start, start + int(self.sums[node, _CHARS])

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace the leaves from ``first`` to ``last`` (inclusive) with ``leaves``."""
        if len(leaves) > last - first + 1:
            capacity = len(self.sums) // 2
            leaves = np.concatenate(
                [self.sums[capacity:first], leaves, self.sums[last + 1 :]]
            )
            self.sums = CountTree.over(leaves[leaves[:, _CHARS] > 0]).sums
        else:
            self.sums[first : last + 1] = 0
            self.sums[first : first + len(leaves)] = leaves
            self._add_up(first, last)

    def _add_up(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            children = self.sums[2 * first : 2 * last + 2]
            np.add(children[0::2], children[1::2], out=self.sums[first : last + 1])


def apply_edit(
    text: str,
    tree: CountTree,
    start: int,
    length: int,
    replacement: str,
    encoder: Encoder,
) -> tuple[str, int]:
    """Update ``tree`` in place and return the edited text and the number of re-encoded characters.

    A leaf boundary depends on the character on either side of it, so only the leaves from the
    character before the edit to the character after it can change.
    """
    end = min(max(start + max(length, 0), 0), len(text))
    start = min(max(start, 0), end)
    (first, region_start, _), (last, _, region_end) = tree.leaf_at(
        start - 1
    ), tree.leaf_at(end)
    region = text[region_start:start] + replacement + text[end:region_end]
    leaf_texts = _LEAF.findall(region) if encoder.cuts_at_spaces else [region]
    if len(leaf_texts) == last - first + 2:
        # Let a leaf grow to twice its normal size before rebuilding the tree.
        leaf_texts[-2:] = [leaf_texts[-2] + leaf_texts[-1]]
    encoded = encoder.tokenizer.encode_batch_fast(leaf_texts, add_special_tokens=False)
    tree.replace(
        first,
        last,
        np.array([list(map(len, leaf_texts)), list(map(len, encoded))], "<i4").T,
    )
    return text[:start] + replacement + text[end:], len(region)


def build_trees(texts: pa.Array, encoder: Encoder) -> list[CountTree]:
    pieces, piece_offsets = encoder.pieces(texts)
    n_leaves = -(-np.diff(piece_offsets) // LEAF_PIECES)
    starts = np.repeat(piece_offsets[:-1], n_leaves) + LEAF_PIECES * concat_ranges(
        np.zeros_like(n_leaves), n_leaves
    )
    bounds = np.append(starts, len(pieces))
    counts_per_piece = pc.utf8_length(pieces).to_numpy(), encoder.count(pieces)
    leaves = np.column_stack(
        [np.diff(to_offsets(counts)[bounds]) for counts in counts_per_piece]
    )
    leaf_offsets = to_offsets(n_leaves).tolist()
    return [
        CountTree.over(leaves[start:end])
        for start, end in zip(leaf_offsets, leaf_offsets[1:])
    ]


def _count_batch_tokens(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, limit=ENCODING_CHUNK_BYTES):
        encoder, texts = (
            get_worker_cached(tokenizer, Encoder),
            batch["text"].to_pylist(),
        )
        trees = [
            data and CountTree.from_bytes(data) for data in batch["tree"].to_pylist()
        ]
        stale_rows = [
            row
            for row, tree in enumerate(trees)
            if not tree or tree.n_chars != len(texts[row])
        ]
        if stale_rows:
            for row, tree in zip(
                stale_rows, build_trees(batch["text"].take(stale_rows), encoder)
            ):
                trees[row] = tree
        n_tokens_before = [tree.n_tokens for tree in trees]
        n_edits, n_chars_reencoded = np.zeros((2, len(batch)), np.int64)
        edit_rows = np.repeat(
            np.arange(len(batch)), list_sizes(batch["edits"])
        ).tolist()
        for row, edit in zip(edit_rows, batch["edits"].flatten().to_pylist()):
            if edit and edit["start"] is not None:
                edit_args = (
                    edit["start"],
                    edit["length"] or 0,
                    edit["replacement"] or "",
                )
                texts[row], n_chars = apply_edit(
                    texts[row], trees[row], *edit_args, encoder
                )
                n_edits[row] += 1
                n_chars_reencoded[row] += n_chars
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": texts,
                "tree": [tree.sums.tobytes() for tree in trees],
                "n_tokens": [tree.n_tokens for tree in trees],
                "n_tokens_before": n_tokens_before,
                "n_edits": n_edits,
                "n_chars_reencoded": n_chars_reencoded,
            }
        )
