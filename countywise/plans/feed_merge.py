"""Incrementally merge the landed feed into the stored records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.operators.latest import latest_per_key
from countywise.sources import feed
from countywise.sources.inputs import read_payloads
from countywise.sources.records import (
    REPORT_VALUE_COLUMNS,
    REPORT_KEY,
    has_report_key,
    read_current_reports,
)
from countywise.storage.keyed import KeyedTable
from countywise.storage.scratch import materialize, resolve_output_folder
from countywise.storage.tables import Table

_VALUE_COLUMNS = [name for name in feed.FEED_FIELDS if name not in REPORT_KEY]


def current_records(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the merge target table. Each row stores the merge number and action that wrote it."""
    table = Table(spark, out_dir, "current_records")
    return KeyedTable(table, REPORT_KEY, ["merge_no"], upserts_win=True)


def merge_feed(target: KeyedTable, feed_records: DataFrame) -> DataFrame:
    """Upsert feed records into ``target`` and return its rows, each with the ``action`` taken.

    The latest feed record per key is applied unless the stored row is newer, so merging the same
    feed again changes no values. Only the upserts are written, and finding them reads only keys and
    timestamps from the target. Records without a key go to the target's quarantine table.
    """
    target.table.quarantine().replace(
        feed_records.filter(~has_report_key()), allow_empty=True
    )
    merge_no = target.table.version()
    stored_at = F.col("stored_at")
    stored = target.read().select(*REPORT_KEY, F.col("updated_at").alias("stored_at"))
    upserts = (
        _get_latest_records(feed_records, *_VALUE_COLUMNS, "fetched_at")
        .join(stored, REPORT_KEY, "left")
        .filter(stored_at.isNull() | (F.col("fetched_at") >= stored_at))
    )
    action = F.when(stored_at.isNull(), "inserted").otherwise("updated")
    target.upsert(_to_target_rows(upserts, "fetched_at", action, merge_no))

    current_action = F.when(F.col("merge_no") == merge_no, F.col("action")).otherwise(
        "kept"
    )
    return target.read().withColumn("action", current_action).drop("merge_no")


def merge_feed_into_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the landed feed into ``current_records``, seeding it from the stored records if new."""
    target = current_records(spark, resolve_output_folder(spark, out_dir))
    if not target.exists():
        stored = read_current_reports(spark, data_dir, *_VALUE_COLUMNS, "loaded_at")
        target.table.replace(
            _to_target_rows(stored, "loaded_at", F.lit("kept"), 0), allow_empty=True
        )
    return merge_feed(target, materialize(_read_feed_records(spark, data_dir)))


def feed_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys per year that a full refresh from the feed would add, remove or change."""
    old, new = F.col("old"), F.col("new")
    stored = _pack_into_struct(
        read_current_reports(spark, data_dir, *REPORT_VALUE_COLUMNS),
        "old",
        *REPORT_VALUE_COLUMNS
    )
    incoming = _pack_into_struct(
        _get_latest_records(_read_feed_records(spark, data_dir), *REPORT_VALUE_COLUMNS),
        "new",
        *REPORT_VALUE_COLUMNS
    )
    return (
        stored.join(incoming, REPORT_KEY, "full")
        .groupBy("report_year")
        .agg(
            F.count_if(old.isNull()).alias("added"),
            F.count_if(new.isNull()).alias("removed"),
            F.count_if(old != new).alias("changed"),
            F.count_if(old == new).alias("unchanged"),
        )
    )


def _to_target_rows(
    records: DataFrame, time_col: str, action: Column, merge_no: int
) -> DataFrame:
    audit_columns = [F.col(time_col).alias("updated_at"), action.alias("action")]
    return records.select(
        *REPORT_KEY, *_VALUE_COLUMNS, *audit_columns, F.lit(merge_no).alias("merge_no")
    )


def _read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.extract_feed_records(
        feed.parse_payloads(read_payloads(spark, data_dir, "feed_payloads"))
    )


def _get_latest_records(feed_records: DataFrame, *columns: str) -> DataFrame:
    keyed_records = feed_records.filter(has_report_key())
    return latest_per_key(keyed_records, REPORT_KEY, feed.FEED_ORDER, columns)


def _pack_into_struct(df: DataFrame, name: str, *columns: str | Column) -> DataFrame:
    """Select the key and a struct of ``columns``. After an outer join, a null struct marks a missing row."""
    return df.select(*REPORT_KEY, F.struct(*columns).alias(name))
