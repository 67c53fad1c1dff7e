"""Detect benchmark contamination in training documents with greedy string tiling (Wise, 1993).

Each benchmark item is covered with tiles: word sequences that also occur in the document, selected
longest first and non-overlapping in both texts. Tiles can appear anywhere in the document and in
any order, so an item is detected even if its sentences were reordered or separated.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from countywise.llm.arrays import interval_mask, concat_ranges, run_starts, text_chunks
from countywise.llm.frames import get_worker_cached, read_corpus, search_in_blocks
from countywise.llm.words import HashIndex, RollingHash, split_normalized_words
from countywise.operators.sizing import broadcast_if_small
from countywise.storage.scratch import materialize

MIN_TILE_WORDS = 4
MIN_COVERAGE = 0.5
BLOCK_BYTES = 8 * 2**20
_MATCH_SCHEMA = (
    "doc_id long, text_hash long, item_id long, coverage double,"
    " tiles array<struct<item_word: long, doc_word: long, length: long>>"
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and highest-coverage benchmark item, if any."""
    docs = read_corpus(spark, data_dir, "documents")
    matches = find_benchmark_matches(docs, read_corpus(spark, data_dir, "benchmark"))
    rank_key = F.struct("coverage", -F.col("item_id"))
    best_matches = matches.groupBy("doc_id").agg(
        F.max("coverage").alias("coverage"),
        F.max_by("item_id", rank_key).alias("item_id"),
        F.max_by(F.size("tiles"), rank_key).alias("n_tiles"),
    )
    result = docs.select("doc_id").join(
        broadcast_if_small(materialize(best_matches)), "doc_id", "left"
    )
    contaminated = F.isnotnull("coverage").alias("contaminated")
    result = result.select("doc_id", contaminated, "coverage", "item_id", "n_tiles")
    return result.fillna({"coverage": 0.0, "n_tiles": 0})


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return document-item pairs whose tiles cover at least ``min_coverage`` of the item's words.

    Words are case-insensitive alphanumeric sequences. ``items`` must have ``item_id`` and ``text``
    columns. Item seeds (n-grams of ``min_tile_words`` words) are joined map-side with document
    seeds, ``block_bytes`` of items at a time, so documents are never shuffled.

    Null texts and items shorter than one tile never match. Duplicate documents produce duplicate
    matches, while items are deduplicated. Null ids are preserved, and ``text_hash`` distinguishes
    texts with the same id. Other columns are ignored. Texts are never truncated, and ties between
    equal-length tiles go to the leftmost. The result is empty if either input is empty.
    """
    doc_id = F.col("doc_id").cast("long")
    item_id = F.col("item_id").cast("long")
    texts = docs.select(doc_id, F.xxhash64("text").alias("text_hash"), "text")
    schema = to_arrow_schema(StructType.fromDDL(_MATCH_SCHEMA))

    def search_block(block: Broadcast) -> DataFrame:
        return texts.mapInArrow(
            partial(_match_batches, block, min_tile_words, min_coverage, schema),
            _MATCH_SCHEMA,
        )

    return search_in_blocks(
        items.select(item_id, "text"), F.octet_length("text"), block_bytes, search_block
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop rows matched by ``find_benchmark_matches``, leaving the rest (and duplicates) as is."""
    matched_keys = (
        find_benchmark_matches(docs, items, **options)
        .select("doc_id", "text_hash")
        .distinct()
    )
    matched_keys = broadcast_if_small(materialize(matched_keys))
    join_condition = docs["doc_id"].eqNullSafe(matched_keys["doc_id"]) & (
        F.xxhash64(docs["text"]) == matched_keys["text_hash"]
    )
    return docs.join(matched_keys, join_condition, "left_anti")


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_length: int
) -> list[tuple[int, int, int]]:
    """Return ``(item_start, doc_start, length)`` tiles for two sequences of word hashes.

    Each iteration binary searches for the longest match between unmarked n-grams using Karp-Rabin
    hashes, then marks the matches of that length from left to right.
    """
    sequences = _TilingSequence(item), _TilingSequence(doc)
    tiles, max_length = [], min(len(item), len(doc))
    while length := _longest_match(sequences, min_length, max_length):
        (item_starts, item_hashes), (doc_starts, doc_hashes) = (
            seq.runs(length) for seq in sequences
        )
        has_match = np.isin(item_hashes, doc_hashes)
        for item_start, ngram_hash in zip(
            item_starts[has_match].tolist(), item_hashes[has_match]
        ):
            item_span = slice(item_start, item_start + length)
            if sequences[0].marked[item_span].any():
                continue
            for doc_start in doc_starts[doc_hashes == ngram_hash].tolist():
                doc_span = slice(doc_start, doc_start + length)
                if not sequences[1].marked[doc_span].any() and np.array_equal(
                    item[item_span], doc[doc_span]
                ):
                    sequences[0].marked[item_span] = sequences[1].marked[doc_span] = (
                        True
                    )
                    tiles.append((item_start, doc_start, length))
                    break
        max_length = min(length - 1, np.count_nonzero(~sequences[0].marked))
    return tiles


class _TilingSequence:
    """A word sequence that tracks which words are already covered by a tile."""

    def __init__(self, word_hashes: np.ndarray):
        self.marked = np.zeros(len(word_hashes), bool)
        self._rolling = RollingHash(word_hashes)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all n-grams of ``length`` unmarked words."""
        marked_cumsum = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._rolling.of(starts, length)


def _longest_match(
    sequences: tuple[_TilingSequence, _TilingSequence], low: int, high: int
) -> int:
    """Return the longest match length in ``[low, high]``, or 0 if none. Checks ``high`` first."""
    best_length, length = 0, int(high)
    while low <= high:
        if np.isin(sequences[1].runs(length)[1], sequences[0].runs(length)[1]).any():
            best_length, low = length, length + 1
        else:
            high = length - 1
        length = int(low + high) // 2
    return best_length


class _SeedIndex:
    """A block of benchmark items with a hash index of their seed n-grams."""

    def __init__(self, seed_words: int, items: pa.RecordBatch):
        self.ids = items["item_id"].to_pylist()
        self.seed_words = seed_words
        self.words = split_normalized_words(items["text"])
        self.hashes = self.words.hashes()
        starts = self.words.gram_starts(seed_words)
        self.seeds = HashIndex(RollingHash(self.hashes).of(starts, seed_words))
        self._seed_starts = starts[self.seeds.order]
        self.sizes = self.words.counts

    def within_reach(
        self, offsets: np.ndarray, counts: np.ndarray, min_coverage: float
    ) -> np.ndarray:
        """Return items whose seed coverage, an upper bound on tile coverage, meets the minimum."""
        offsets, unique_indices = np.unique(offsets, return_index=True)
        starts = np.sort(
            self._seed_starts[concat_ranges(offsets, counts[unique_indices])]
        )
        covered_words = np.minimum(
            np.diff(starts, append=len(self.hashes)), self.seed_words
        )
        items = self.words.text_of(starts)
        groups = run_starts(items)
        return items[groups][
            np.add.reduceat(covered_words, groups) / self.sizes[items[groups]]
            >= min_coverage
        ]


def _match_batches(
    block: Broadcast,
    seed_words: int,
    min_coverage: float,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    index = get_worker_cached(block, partial(_SeedIndex, seed_words))
    for batch in text_chunks(batches):
        words = split_normalized_words(batch["text"])
        hashes = words.hashes()
        starts = words.gram_starts(seed_words)
        hits, index_offsets, counts = index.seeds.find(
            RollingHash(hashes).of(starts, seed_words)
        )
        hit_starts = starts[hits]
        hit_bounds = np.searchsorted(hit_starts, words.offsets)
        matches = []
        for row in np.flatnonzero(np.diff(hit_bounds)).tolist():
            doc_hits = slice(hit_bounds[row], hit_bounds[row + 1])
            candidates = index.within_reach(
                index_offsets[doc_hits], counts[doc_hits], min_coverage
            )
            if not len(candidates):
                continue
            # Tiles only use words in matched seeds. Keep one extra word per span as a separator.
            doc = hashes[words.offsets[row] : words.offsets[row + 1]]
            seed_starts = hit_starts[doc_hits] - words.offsets[row]
            ends = np.minimum(seed_starts + seed_words + 1, len(doc))
            positions = np.flatnonzero(interval_mask(seed_starts, ends, len(doc)))
            for item_idx in candidates.tolist():
                item = index.hashes[
                    index.words.offsets[item_idx] : index.words.offsets[item_idx + 1]
                ]
                tiles = greedy_string_tiling(item, doc[positions], seed_words)
                coverage = sum(length for _, _, length in tiles) / len(item)
                if coverage >= min_coverage:
                    tiles = [
                        (start, int(positions[idx]), length)
                        for start, idx, length in tiles
                    ]
                    key = batch["doc_id"][row].as_py(), batch["text_hash"][row].as_py()
                    matches.append(
                        dict(
                            zip(
                                schema.names,
                                (*key, index.ids[item_idx], coverage, tiles),
                            )
                        )
                    )
        if matches:
            yield pa.RecordBatch.from_pylist(matches, schema)
