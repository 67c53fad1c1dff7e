"""Exact substring deduplication: remove long word sequences that occur more than once in a corpus.

Duplicates are found by backward search in one FM-index per shard. Sharding by document would
require querying every index with every document, so the data is partitioned by content instead.
Each window of words has an *anchor*, its minimizer (the short n-gram with the minimum hash), so
identical windows have identical anchors. Consecutive windows that share an anchor form a *segment*,
and all segments with the same anchor go to the same shard. Each segment is indexed and searched
only in that shard, which keeps the work linear in the corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.llm.arrays import (
    interval_mask,
    list_sizes,
    segment_ids,
    chunk_slices,
    concat_ranges,
    run_starts,
    text_chunks,
    to_offsets,
    concat_batches,
)
from countywise.llm.fm_index import FmIndex
from countywise.llm.frames import read_corpus
from countywise.llm.words import RollingHash, split_words
from countywise.operators.sizing import broadcast_if_small, get_shuffle_partitions
from countywise.storage.scratch import materialize

WINDOW_WORDS = 35
SHARD_WORDS = 500_000
_ANCHOR_WORDS = 8
_WORDS_PER_SEARCH = 2**19
# The text hash disambiguates rows with duplicate or null ids.
_DOCUMENT_KEYS = ["id_key", "text_key"]
_SEGMENT_KEYS = ["anchor", "fingerprint"]


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and the SHA-256 of the kept text."""
    cleaned = remove_repeated_windows(read_corpus(spark, data_dir, "documents"))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def remove_repeated_windows(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove duplicated word sequences from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans and ``kept_text``.

    A word is removed if it is part of ``window`` consecutive words that also occur at another
    position, in the same document or a different one. All occurrences are removed, and the
    remaining words are joined with single spaces. ``shard_words`` is the approximate maximum number
    of words per shard.

    Null and blank texts have no words. Duplicate rows match each other, and each produces an output
    row. Null ids are preserved and extra columns are ignored. Texts are never truncated, and empty
    input produces empty output.
    """
    doc_id = F.col("doc_id").cast("long")
    join_keys = {"id_key": F.coalesce(doc_id, F.lit(0)), "text_key": F.xxhash64("text")}
    texts = docs.select(doc_id, "text").withColumns(join_keys)
    segments = texts.drop("doc_id").mapInArrow(
        partial(_extract_segments, window),
        "id_key long, text_key long, start int, size int, anchor long, fingerprint long",
    )
    occurrences = _filter_shared_anchors(materialize(segments))
    distinct, total_words = _distinct_segments(occurrences, window, shard_words)

    # Both joins with the texts have the same form, so Spark reuses one shuffle of the texts.
    # Rebalancing drops the span lists' groupBy partitioning, which would otherwise prevent
    # splitting a skewed key (a heavily duplicated row) across tasks.
    def join_texts(spans_df: DataFrame, *fields: str) -> DataFrame:
        span_lists = spans_df.groupBy(*_DOCUMENT_KEYS).agg(
            F.collect_set(F.struct(*fields)).alias("spans")
        )
        return texts.join(
            span_lists.hint("rebalance").hint("shuffle_hash"), _DOCUMENT_KEYS, "left"
        )

    segment_texts = join_texts(
        distinct, "start", "size", *_SEGMENT_KEYS, "doubled", "crowded"
    ).mapInArrow(
        partial(_extract_shard_words, window),
        "route long, anchor long, fingerprint long, shift int, doubled boolean, text string",
    )
    n_shards = max(math.ceil(total_words / shard_words), get_shuffle_partitions(docs))
    shards = segment_texts.repartition(n_shards, "route")
    matches = shards.mapInArrow(
        partial(_search_shard, window),
        "anchor long, fingerprint long, shift int, size int",
    )
    spans = occurrences.drop("size").join(matches, _SEGMENT_KEYS)
    spans = spans.withColumn("start", F.col("start") + F.col("shift"))
    return join_texts(spans, "start", "size").mapInArrow(
        _remove_spans,
        "doc_id long, n_words long, n_removed long,"
        " removed array<struct<start: long, end: long>>, kept_text string",
    )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    """Keep segments whose anchor occurs more than once, since the rest have nothing to match."""
    shared_anchors = (
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return materialize(
        segments.join(
            broadcast_if_small(materialize(shared_anchors)), "anchor", "left_semi"
        )
    )


def _distinct_segments(
    occurrences: DataFrame, window: int, shard_words: int
) -> tuple[DataFrame, int]:
    """Return the deduplicated segments and the total word count across all shards.

    A skewed anchor, with too many distinct segments for one shard, is flagged ``crowded``. Its
    windows are partitioned individually by the hash of the full window.
    """
    first_occurrence = F.min(F.struct(*_DOCUMENT_KEYS, "start")).alias("first")
    distinct = occurrences.groupBy(*_SEGMENT_KEYS, "size").agg(
        first_occurrence, (F.count("*") > 1).alias("doubled")
    )
    distinct = materialize(
        distinct.select(*_SEGMENT_KEYS, "size", "first.*", "doubled")
    )
    skew_flags = distinct.groupBy("anchor").agg(
        (F.sum("size") > shard_words // 50).alias("crowded")
    )
    skewed_anchors = broadcast_if_small(materialize(skew_flags.filter("crowded")))
    distinct = distinct.join(skewed_anchors, "anchor", "left").fillna(
        {"crowded": False}
    )
    size = F.col("size")
    n_words = F.when(F.col("crowded"), (size - window + 1) * window).otherwise(size)
    return distinct, distinct.agg(F.sum(n_words)).first()[0] or 0


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_words = min(_ANCHOR_WORDS, (window + 1) // 2)
    for batch in text_chunks(batches):
        words = split_words(batch["text"])
        if not len(windows := words.gram_starts(window)):
            continue
        rolling_hash = RollingHash(words.hashes())
        ngram_hashes = rolling_hash.of(
            np.arange(len(words.starts) - anchor_words + 1), anchor_words
        )
        anchor_positions = _leftmost_minima(ngram_hashes, window - anchor_words + 1)[
            windows
        ]
        first_windows = run_starts(anchor_positions)
        starts = windows[first_windows]
        sizes = np.diff(first_windows, append=len(windows)) + window - 1
        rows = words.text_of(starts)
        yield pa.record_batch(
            {
                **{key: batch[key].take(rows) for key in _DOCUMENT_KEYS},
                "start": (starts - words.offsets[rows]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "anchor": ngram_hashes[anchor_positions[first_windows]].view(np.int64),
                "fingerprint": rolling_hash.of(starts, sizes).view(np.int64),
            }
        )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _deduplicate_span_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop rows without spans and deduplicate the rest by document key within the partition.

    No matches are lost, because the segments of duplicate rows are already flagged ``doubled``.
    """
    seen = set()
    for batch in batches:
        batch = batch.filter(batch["spans"].is_valid())
        keys = zip(*(batch[key].to_pylist() for key in _DOCUMENT_KEYS))
        row_by_key = {key: row for row, key in enumerate(keys) if key not in seen}
        seen.update(row_by_key)
        yield batch.take(pa.array(row_by_key.values(), pa.int64()))


def _extract_shard_words(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the text and partition key of each segment, or of each window for skewed anchors."""
    for batch in text_chunks(_deduplicate_span_rows(batches)):
        words = split_words(batch["text"])
        spans = batch["spans"].flatten()
        starts = (
            words.offsets[segment_ids(list_sizes(batch["spans"]))]
            + spans.field("start").to_numpy()
        )
        sizes = spans.field("size").to_numpy()
        is_skewed = np.array(spans.field("crowded"))
        counts = np.where(is_skewed, sizes - window + 1, 1)
        span_idx = segment_ids(counts)
        shifts = concat_ranges(np.zeros_like(counts), counts)
        starts = starts[span_idx] + shifts
        sizes = np.where(is_skewed, window, sizes)[span_idx]
        spans = spans.take(span_idx)
        partition_keys = spans.field("anchor").to_numpy()
        if is_skewed.any():
            window_hashes = (
                RollingHash(words.hashes()).of(starts, window).view(np.int64)
            )
            partition_keys = np.where(
                is_skewed[span_idx], window_hashes, partition_keys
            )
        yield pa.record_batch(
            {
                "route": partition_keys,
                "anchor": spans.field("anchor"),
                "fingerprint": spans.field("fingerprint"),
                "shift": shifts.astype(np.int32),
                "doubled": spans.field("doubled"),
                "text": words.joined(concat_ranges(starts, sizes), sizes),
            }
        )


def _search_shard(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index and search a shard's segments, yielding matches of at least ``window`` words."""
    if (shard := concat_batches(batches)) is None:
        return
    words = pc.split_pattern(shard["text"], " ")
    sizes = list_sizes(words)
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    index = FmIndex(symbols, sizes, np.array(shard["doubled"]))
    offsets = to_offsets(sizes)
    for chunk in chunk_slices(sizes, _WORDS_PER_SEARCH):
        query_symbols = symbols[offsets[chunk.start] : offsets[chunk.stop]]
        rows, starts, ends = index.repeats(query_symbols, sizes[chunk], window)
        matches = shard[chunk].drop_columns(["text"]).take(rows)
        yield pa.record_batch(
            {
                "anchor": matches["anchor"],
                "fingerprint": matches["fingerprint"],
                "shift": (matches["shift"].to_numpy() + starts).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        words = split_words(batch["text"])
        spans = batch["spans"].flatten()
        starts = (
            words.offsets[segment_ids(list_sizes(batch["spans"]))]
            + spans.field("start").to_numpy()
        )
        is_removed = interval_mask(
            starts, starts + spans.field("size").to_numpy(), len(words.starts)
        )
        removed_idx = np.flatnonzero(is_removed)
        rows = words.text_of(removed_idx)
        run_offsets = run_starts(rows, removed_idx - np.arange(len(removed_idx)))
        starts = removed_idx[run_offsets] - words.offsets[rows[run_offsets]]
        merged_spans = pa.record_batch(
            {"start": starts, "end": starts + np.diff(run_offsets, append=len(rows))}
        )
        bounds = np.searchsorted(rows[run_offsets], np.arange(len(batch) + 1)).astype(
            np.int32
        )
        n_removed = np.bincount(rows, minlength=len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": pa.ListArray.from_arrays(
                    bounds, merged_spans.to_struct_array()
                ),
                "kept_text": words.joined(
                    np.flatnonzero(~is_removed), words.counts - n_removed
                ),
            }
        )
