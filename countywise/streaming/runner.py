"""Helpers for reading input tables as streams and writing micro-batches to output tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from countywise.operators.literals import create_empty_df
from countywise.operators.sizing import spread
from countywise.sources.inputs import SCHEMAS
from countywise.storage.keyed import KeyedTable
from countywise.storage.outside import Collection
from countywise.storage.tables import QuarantineSplitter, Table


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query."""

    interval: str | None = None
    """Trigger interval, such as '1 minute'. If None, process all available data and stop."""
    max_files: int = 10_000
    """Maximum input files per micro-batch, which limits reprocessing after a restart."""
    max_messages: int = 10_000_000
    """Maximum Kafka messages per micro-batch, the equivalent of ``max_files``."""


BACKLOG_CONFIG = Pace()


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, config: Pace
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream."""
    # By default, Spark skips new files whose modification time is more than a week old.
    options = {"maxFilesPerTrigger": config.max_files, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, config: Pace
) -> DataFrame:
    """Read an input table as a stream using its declared schema."""
    # The file source rejects a path to a single file but accepts a glob that matches it.
    return read_file_stream(
        spark, f"{data_dir}/{{{table_name}.parquet}}", SCHEMAS[table_name], config
    )


def start(
    writer: DataStreamWriter, checkpoint_path: str, config: Pace
) -> StreamingQuery:
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its ID, checkpointing under ``table``.

    Spark replays an unfinished batch on restart, so ``write_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return start(writer, f"{table.location.path}/_checkpoint", config)


def start_append_stream(
    stream_df: DataFrame,
    table: Table,
    config: Pace,
    parse: Callable[[DataFrame], DataFrame] | None = None,
    screen: QuarantineSplitter | None = None,
    copy_to: Collection | None = None,
) -> StreamingQuery:
    """Parse each batch, append it to ``table`` exactly once, and copy it to ``copy_to`` if set."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(parse(spread(batch_df)) if parse else batch_df, batch_id, screen)
        if copy_to:
            copy_to.append_batch(
                table.read_batch(batch_id), table.location.uri, batch_id
            )

    return start_foreach_batch(stream_df, table, write_batch, config)


def read_stream_table(
    table: Table | KeyedTable,
    stream_df: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read a stream's output table, falling back to an empty DataFrame with the parsed schema."""
    if table.exists():
        return table.read()
    return create_empty_df(stream_df.sparkSession, parse(stream_df).schema)


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    table: Table,
    key_columns: Sequence[str],
    config: Pace,
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into ``table`` and return its rows when the query terminates.

    Each batch writes only the groups it updated. ``after_batch`` then receives the full table,
    including the ``batch_id`` that last updated each group, and the current batch ID. There is no
    watermark, so late data is never dropped. This retains one state row per group, so it suits
    keys whose cardinality grows with time rather than with data volume.
    """
    keyed_table = KeyedTable(table, key_columns, ["batch_id"], upserts_win=True)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Write replayed batches again, because Spark only commits state if the batch is consumed.
        keyed_table.upsert(
            updates_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        if after_batch:
            after_batch(keyed_table.read(), batch_id)

    start_foreach_batch(
        aggregate_df, table, upsert_batch, config, "update"
    ).awaitTermination()
    return keyed_table.read(if_missing=aggregate_df.schema).drop("batch_id")
