"""Compressed binary storage for token ids, with random access by document.

A store is a directory containing:

* ``dictionary.zstd``: a zstandard dictionary trained on serialized id arrays. It provides shared
  context for short documents, which compress poorly on their own.
* ``shards/*.bin``: one zstandard frame per document, in ascending ``doc_id`` order. A frame holds
  little-endian 16-bit ids, or 32-bit ids if the vocabulary requires them.
* ``index/``: Parquet, one row per document, with its ``shard``, the ``offset`` and ``n_bytes`` of
  its frame, ``n_tokens``, its token offset within the shard, and the dictionary's SHA-256. It
  optionally includes each document's input ``rank``, so a loader can follow a training order.
* ``shard_starts/``: Parquet, one row per shard with its global token offset. It is written last,
  so its presence marks the store as complete.

Each task attempt writes its shard under a unique name, and only the index rows of the attempt that
Spark commits are kept. A lost executor can therefore leave an orphaned file, but cannot corrupt the
store.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countywise.llm.arrays import chunk_slices, run_starts, text_chunks, to_offsets
from countywise.llm.encoding import ENCODING_CHUNK_BYTES, Encoder, broadcast_tokenizer
from countywise.llm.frames import (
    hash_sample,
    input_order_key,
    add_row_numbers,
    get_worker_cached,
    read_corpus,
)
from countywise.operators.sizing import get_shuffle_partitions
from countywise.storage.files import Location
from countywise.storage.scratch import materialize, resolve_output_folder

END_ID = 0
DICTIONARY_BYTES = 112 * 2**10
SAMPLE_DOCUMENTS = 3000
SHORT_DOCUMENT_BYTES = 4096
_COMPRESSION_LEVEL = 3
_TOKENS_PER_READ = 2**20
_FRAME_SCHEMA = (
    "shard string, offset long, n_bytes long, n_tokens long, start_in_shard long,"
    " dictionary_sha256 string"
)


def stored_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, read them back, and return a checksum per document."""
    return write_and_checksum_tokens(read_corpus(spark, data_dir, "documents"), out_dir)


def write_and_checksum_tokens(
    docs: DataFrame, out_dir: str | None = None, keep_order: bool = False
) -> DataFrame:
    """Write the ``token_ids`` store; return each document's location and the CRC-32 of its ids."""
    path = f"{resolve_output_folder(docs.sparkSession, out_dir)}/token_ids"
    write_token_store(docs, path, keep_order=keep_order)
    stored = read_token_ids(read_index(docs.sparkSession, path), path)
    checksum = F.crc32("ids").alias("ids_crc32")
    location_cols = ["shard", "offset", "n_bytes", *(["rank"] if keep_order else [])]
    return stored.select("doc_id", "start", "n_tokens", checksum, *location_cols)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    sample_documents: int = SAMPLE_DOCUMENTS,
    keep_order: bool = False,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write a store to the new directory ``path``.

    The compression dictionary is trained on the short documents in a sample of ``sample_documents``
    documents, and is empty if there are too few. A null or empty text is stored as just the end id.
    Duplicate rows are preserved, null ids sort first, and rows that share an id are ordered by text
    hash. Each text is stored untruncated in a single frame. Extra columns are ignored, and empty
    input produces an empty store.

    With ``keep_order``, the index's ``rank`` is each row's 0-based position in ``docs``, which
    should be a scan of a single stored table. Otherwise ``rank`` is null.
    """
    spark = docs.sparkSession
    folder = Location(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    serialize = partial(
        _serialize_tokens, broadcast_tokenizer(spark, tokenizer_path), end_id
    )
    dictionary = _train_dictionary(texts, serialize, sample_documents)
    (folder / "dictionary.zstd").write_bytes(dictionary)
    (folder / "shards").make_folder()

    sorted_texts = _order_by_id(
        texts.withColumn("place", input_order_key()) if keep_order else texts
    )
    write_shard = partial(_write_shard, serialize, dictionary, (folder / "shards").uri)
    fields = [*sorted_texts.drop("text").schema, *StructType.fromDDL(_FRAME_SCHEMA)]
    index = sorted_texts.mapInArrow(write_shard, StructType(fields))
    if keep_order:
        index = add_row_numbers(materialize(index), [F.col("place")], "rank").drop(
            "place"
        )
    index.write.parquet(f"{path}/index")

    # The unpartitioned window is safe here: there is only one row per shuffle partition.
    shards = (
        _read_stored_index(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.select("shard", start.alias("start")).write.parquet(f"{path}/shard_starts")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's index and add ``start``, each document's global token offset."""
    shards = spark.read.schema("shard string, start long").parquet(
        f"{path}/shard_starts"
    )
    index = _read_stored_index(spark, path).join(F.broadcast(shards), "shard")
    start = F.col("start") + F.col("start_in_shard")
    return index.withColumn("start", start).drop("start_in_shard")


def read_token_ids(index: DataFrame, path: str) -> DataFrame:
    """Add ``ids``, as little-endian unsigned 32-bit integers, to any subset of a store's index.

    Only the frames for these rows are read. Fails if the dictionary differs from the one used at
    write time, or if a frame is corrupt.
    """
    folder = Location(index.sparkSession, path)
    read_frames = partial(
        _read_frames, (folder / "dictionary.zstd").read_bytes(), (folder / "shards").uri
    )
    # Index rows are far smaller than the frames they reference, so the input splits are too coarse.
    sorted_index = index.repartitionByRange(
        get_shuffle_partitions(index), "shard", "offset"
    )
    sorted_index = sorted_index.sortWithinPartitions("shard", "offset")
    return sorted_index.mapInArrow(
        read_frames, sorted_index.withColumn("ids", F.lit(b"")).schema
    )


def _read_stored_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"doc_id long, {_FRAME_SCHEMA}, rank long").parquet(
        f"{path}/index"
    )


def _order_by_id(texts: DataFrame) -> DataFrame:
    """Range-partition and sort by ``doc_id``, then by text hash.

    The input partition id breaks ties so that duplicate rows can be spread across shards.
    """
    sort_keys = [F.col("doc_id"), F.xxhash64("text"), F.col("reader")]
    shards = texts.withColumn("reader", F.spark_partition_id())
    shards = shards.repartitionByRange(get_shuffle_partitions(texts), *sort_keys)
    return shards.sortWithinPartitions(*sort_keys).drop("reader")


def _serialize_tokens(
    tokenizer: Broadcast, end_id: int, texts: pa.Array
) -> list[np.ndarray]:
    ids, offsets = get_worker_cached(tokenizer, Encoder).encode(texts)
    ids = ids.astype(
        np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
    )
    terminated_ids = np.insert(ids, offsets[1:], end_id)
    return np.split(terminated_ids, offsets[1:-1] + np.arange(1, len(texts)))


def _train_dictionary(texts: DataFrame, serialize, sample_documents: int) -> bytes:
    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, limit=ENCODING_CHUNK_BYTES):
            yield pa.record_batch(
                {"ids": [ids.tobytes() for ids in serialize(batch["text"])]}
            )

    sample = hash_sample(texts, F.col("doc_id"), sample_documents)
    short_docs = sample.filter(F.octet_length("text") <= SHORT_DOCUMENT_BYTES)
    arrays = sorted(
        set(
            short_docs.mapInArrow(serialize_batches, "ids binary")
            .toArrow()["ids"]
            .to_pylist()
        )
    )
    try:
        zstd_dict = zstandard.train_dictionary(
            DICTIONARY_BYTES, arrays, k=256, d=6, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b""
    return zstd_dict.as_bytes()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, translating local and S3 schemes."""
    return FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:(//)?", "", uri))
    )


def _write_shard(
    serialize, dictionary: bytes, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = text_chunks(batches, limit=ENCODING_CHUNK_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_checksum=True, write_dict_id=False
    )
    digest = hashlib.sha256(dictionary).hexdigest()
    shard_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
    fs, folder = _resolve_filesystem(folder)
    bytes_written = tokens_written = 0
    with fs.open_output_stream(f"{folder}/{shard_name}") as shard:
        for batch in chain([first_chunk], chunks):
            arrays = serialize(batch["text"])
            frames = [compressor.compress(ids) for ids in arrays]
            shard.write(b"".join(frames))
            byte_offsets = bytes_written + to_offsets(np.array(list(map(len, frames))))
            token_offsets = tokens_written + to_offsets(
                np.array(list(map(len, arrays)))
            )
            bytes_written, tokens_written = byte_offsets[-1], token_offsets[-1]
            yield pa.record_batch(
                {
                    **{
                        column: batch[column]
                        for column in batch.column_names
                        if column != "text"
                    },
                    "shard": pa.repeat(shard_name, len(batch)),
                    "offset": byte_offsets[:-1],
                    "n_bytes": np.diff(byte_offsets),
                    "n_tokens": np.diff(token_offsets),
                    "start_in_shard": token_offsets[:-1],
                    "dictionary_sha256": pa.repeat(digest, len(batch)),
                }
            )


def _read_frames(
    dictionary: bytes, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    digest = hashlib.sha256(dictionary).hexdigest()
    fs, folder = _resolve_filesystem(folder)
    for rows in _group_adjacent_frames(batches):
        if rows["dictionary_sha256"].unique().to_pylist() != [digest]:
            raise ValueError(
                "the dictionary is not the one that the frames were written with"
            )
        bounds = to_offsets(rows["n_bytes"].to_numpy()).tolist()
        with fs.open_input_file(f"{folder}/{rows['shard'][0]}") as shard:
            frames = shard.read_at(bounds[-1], rows["offset"][0].as_py())
        ids = []
        for start, end, n_tokens in zip(
            bounds, bounds[1:], rows["n_tokens"].to_pylist()
        ):
            serialized = decompressor.decompress(frames[start:end])
            stored_ids = np.frombuffer(serialized, f"<u{len(serialized) // n_tokens}")
            ids.append(stored_ids.astype("<u4").tobytes())
        yield rows.append_column("ids", pa.array(ids, pa.binary()))


def _group_adjacent_frames(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield groups of index rows whose frames are contiguous and can be fetched in one read."""
    for batch in filter(len, batches):
        shard_ids = batch["shard"].dictionary_encode().indices.to_numpy()
        skipped_bytes = (
            batch["offset"].to_numpy() - to_offsets(batch["n_bytes"].to_numpy())[:-1]
        )
        starts = run_starts(shard_ids, skipped_bytes).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            group = batch[start:end]
            for rows in chunk_slices(group["n_tokens"].to_numpy(), _TOKENS_PER_READ):
                yield group[rows]
