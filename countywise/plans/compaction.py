"""Small-file compaction of an append-only message table into daily partitions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywise.operators.literals import create_literal_df
from countywise.sources.messages import MESSAGE_KEY
from countywise.storage.tables import Table

ROWS_PER_FILE = 4_000_000


class CompactionError(RuntimeError):
    """Raised when the row counts of the compacted files do not match the original files."""


def compact_by_day(table: Table, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact rows appended to ``table`` by ``sent_at`` date and return per-partition statistics.

    Previously compacted files are skipped, so the cost scales with the new rows, not the full
    history. Each day's file count is based on its row count and capped at its original file count,
    so a large day is still written in parallel. The new files are committed only if the daily row
    counts are unchanged and no stream has appended to the table concurrently.
    """
    version = table.version()
    appended = table.read_appended()
    rows = _with_file_metadata(appended).withColumn(
        "sent_day", F.col("sent_at").cast("date")
    )
    # Collects one row per calendar day, which also bounds the broadcast size of `plan` below.
    daily_counts = (
        rows.groupBy("sent_day").agg(F.count("*"), F.count_distinct("_file")).collect()
    )
    plan_rows = [
        (day, n_files, min(n_files, math.ceil(n_rows / rows_per_file)))
        for day, n_rows, n_files in daily_counts
    ]
    plan = create_literal_df(
        table.spark, plan_rows, "sent_day date, files_before long, files_wanted int"
    )

    def validate_row_counts(written: DataFrame) -> None:
        actual_counts = dict(written.groupBy("sent_day").count().collect())
        if actual_counts != {day: n_rows for day, n_rows, _ in daily_counts}:
            raise CompactionError(
                f"{table.name}: the rows per day changed during compaction"
            )

    # Hashing the source file and row index distributes even duplicate rows and is stable on retry.
    file_bucket = F.pmod(F.xxhash64("_file", "_row_index"), F.col("files_wanted"))
    n_partitions = sum(target_files for _, _, target_files in plan_rows)
    repartitioned = rows.join(F.broadcast(plan), "sent_day").repartition(
        n_partitions or 1, "sent_day", file_bucket
    )
    compacted = repartitioned.select(*appended.drop("sent_day").columns, "sent_day")
    written = table.pack(
        compacted, version, partition_by=["sent_day"], check=validate_row_counts
    )
    return _summarize_day_partitions(_with_file_metadata(written), plan)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "_metadata.file_path as _file", "_metadata.row_index as _row_index"
    )


def _summarize_day_partitions(compacted: DataFrame, plan: DataFrame) -> DataFrame:
    return (
        compacted.join(F.broadcast(plan), "sent_day")
        .groupBy("sent_day")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct(*MESSAGE_KEY).alias("messages"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("value_bytes"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            F.max("files_before").alias("files_before"),
            F.count_distinct("_file").alias("files_after"),
        )
    )
