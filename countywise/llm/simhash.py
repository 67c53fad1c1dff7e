"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from countywise.llm.arrays import concat_ranges, text_chunks, to_offsets
from countywise.llm.frames import (
    materialize_with_count,
    read_corpus,
    unique_column_name,
)
from countywise.llm.pigeonhole import BUCKET_ROWS, find_hamming_edges
from countywise.llm.words import split_words
from countywise.operators.columns import quoted
from countywise.operators.components import connected_components
from countywise.operators.sizing import broadcast_if_small
from countywise.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate cluster."""
    return simhash_components(read_corpus(spark, data_dir, "documents"))


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Fingerprints within a Hamming distance of ``max_distance`` share an edge, and ``component_id``
    is the minimum ``doc_id`` in the connected component. Fingerprints are deduplicated before the
    search, so exact duplicates add no search cost.

    Null and blank texts have a zero fingerprint and are matched like any other. Duplicate input
    rows produce duplicate output rows. A row with a null id is excluded from the search: it gets
    the component of an identical fingerprint, or null if there is none. Extra columns are ignored,
    texts are never truncated, tied bit votes resolve to 0, and empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    fingerprint_fn = partial(_fingerprint_batches, shingle_words)
    fingerprints = materialize(
        texts.mapInArrow(fingerprint_fn, "doc_id long, fingerprint long")
    )
    nodes = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"))
        .dropna()
    )
    nodes = materialize(nodes)

    # Key nodes by fingerprint, since a doc_id that appears with different texts has several.
    keyed_nodes = nodes.select(F.col("fingerprint").alias("node"), "fingerprint")
    components = connected_components(
        find_hamming_edges(keyed_nodes, max_distance, bucket_rows)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    members = nodes.join(broadcast_if_small(components), "fingerprint", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    min_ids = materialize(
        members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    labels = members.join(broadcast_if_small(min_ids), "component")
    labels = materialize(labels.select("fingerprint", "component_id"))

    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    labelled = fingerprints.join(broadcast_if_small(labels), "fingerprint", "left")
    return labelled.select("doc_id", hex_fingerprint, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, with all its columns.

    Rows that share an id are deduplicated, and rows with a null id are dropped.
    """
    components = simhash_components(docs, shingle_words, max_distance)
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays")
    id_stats = components.groupBy("doc_id").agg(
        is_canonical, F.count("*").alias("rows")
    )
    ids_to_dedup = materialize(id_stats.filter("not stays or rows > 1"))
    deduped = docs.filter(F.isnotnull("doc_id")).join(
        broadcast_if_small(ids_to_dedup.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids, count = materialize_with_count(
        ids_to_dedup.filter("stays").select("doc_id")
    )
    if count:
        row_col = unique_column_name(docs, "row")
        duplicates = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
        canonical_row = F.min_by(F.struct(docs["*"]), F.xxhash64("text")).alias(row_col)
        deduped = deduped.unionByName(
            duplicates.groupBy("doc_id").agg(canonical_row).select(f"{row_col}.*")
        )
    return deduped.select(*map(quoted, docs.columns))


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = split_words(pc.ascii_lower(texts)).single_spaced()
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], counts)
    starts = words.starts[first_words]
    ends = words.ends[first_words + np.repeat(lengths - 1, counts)]
    data = words.data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    hashes = [xxh64_intdigest(data[start:end], HASH_SEED) for start, end in spans]
    fingerprints = np.zeros(len(texts), np.uint64)
    if hashes:
        fingerprints[counts > 0] = _majority_bits(
            np.array(hashes, np.uint64), counts[counts > 0]
        )
    return fingerprints


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each group of hashes.

    Each addition counts eight bit positions, one per byte lane. Blocks hold at most 255 hashes so
    that a lane cannot overflow.
    """
    group_starts = to_offsets(counts)[:-1]
    block_starts = np.union1d(group_starts, np.arange(0, len(hashes), 255))
    majority = np.zeros((len(counts), 8), np.uint8)
    for bit in range(8):
        lanes = np.add.reduceat(
            hashes >> np.uint64(bit) & np.uint64(_LOWEST_BIT_OF_EACH_BYTE), block_starts
        )
        lanes = lanes.view(np.uint8).reshape(-1, 8)
        votes = np.add.reduceat(
            lanes, np.searchsorted(block_starts, group_starts), dtype=np.int64
        )
        majority |= (2 * votes > counts[:, None]).astype(np.uint8) << bit
    return majority.view(np.uint64).ravel()


def _fingerprint_batches(shingle_words: int, batches):
    for batch in text_chunks(batches):
        fingerprints = compute_fingerprints(batch["text"], shingle_words).view(np.int64)
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})
