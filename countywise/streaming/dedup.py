"""Streaming message deduplication.

A watermark would evict old keys, and without one the streaming state would grow unbounded. Instead,
each batch is anti-joined against the output: a plain Parquet table partitioned by topic partition
and offset block. Only the blocks present in the batch are scanned, regardless of the number of
topic partitions or how late a duplicate arrives. This also makes batch replays idempotent, since
only missing messages are appended.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.operators.sizing import get_shuffle_partitions
from countywise.sources.messages import MESSAGE_KEY, decode_messages
from countywise.sources.records import REPORT_VALUE_COLUMNS
from countywise.storage.files import Location
from countywise.storage.scratch import resolve_output_folder
from countywise.streaming.runner import BACKLOG_CONFIG, Pace, start
from countywise.streaming.topics import KafkaTopic, read_topic_messages

_BLOCK_BITS = 17
_BLOCK_COLUMNS = ["topic_partition", "offset_block"]


def stream_dedup_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
    topic: KafkaTopic | None = None,
) -> DataFrame:
    """Append deduplicated messages to ``unique_messages``, no matter how late duplicates arrive."""
    location = Location(
        spark, f"{resolve_output_folder(spark, out_dir)}/unique_messages"
    )
    messages_df = with_block_columns(read_topic_messages(spark, data_dir, pace, topic))

    def write_batch(batch_df: DataFrame, _: int) -> None:
        deduped_df = batch_df.dropDuplicates(MESSAGE_KEY)
        if (existing_keys_df := read_existing_keys(batch_df, location)) is not None:
            deduped_df = deduped_df.join(existing_keys_df, MESSAGE_KEY, "left_anti")
        # Block size is bounded, so a single task can write each block as one file.
        partitioned_df = decode_messages(deduped_df).repartition(
            get_shuffle_partitions(batch_df), *_BLOCK_COLUMNS
        )
        partitioned_df.write.mode("append").partitionBy(*_BLOCK_COLUMNS).parquet(
            location.path
        )

    writer = messages_df.writeStream.foreachBatch(write_batch)
    start(writer, f"{location.path}/_checkpoint", pace).awaitTermination()
    stored_df = spark.read.schema(decode_messages(messages_df).schema).parquet(
        location.path
    )
    return stored_df.select(
        *MESSAGE_KEY, "sent_at", "is_corrupt", *REPORT_VALUE_COLUMNS
    )


def with_block_columns(messages_df: DataFrame) -> DataFrame:
    """Add the output partition columns: topic partition and offset block."""
    partition_values = F.col("partition_id"), F.shiftright("msg_offset", _BLOCK_BITS)
    return messages_df.withColumns(dict(zip(_BLOCK_COLUMNS, partition_values)))


def read_existing_keys(batch_df: DataFrame, location: Location) -> DataFrame | None:
    """Read the stored message keys for the batch's blocks, or return None if no block exists."""
    batch_blocks = batch_df.select(*_BLOCK_COLUMNS).distinct().collect()
    block_dirs = [
        location / "/".join(map("{}={}".format, _BLOCK_COLUMNS, block))
        for block in batch_blocks
    ]
    paths = [block_dir.path for block_dir in block_dirs if block_dir.exists()]
    reader = batch_df.sparkSession.read.schema(batch_df.select(*MESSAGE_KEY).schema)
    return reader.parquet(*paths) if paths else None
