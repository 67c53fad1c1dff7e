"""Audit delivered topic messages and reprocess corrupt ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.operators.ordered import OrderedGroups, lag_value, running_max
from countywise.sources.inputs import read_payloads, read_table
from countywise.sources.messages import (
    MESSAGE_KEY,
    RECORD_FIELDS,
    decode_leniently,
    decode_messages,
)
from countywise.storage.scratch import materialize, resolve_output_folder
from countywise.storage.tables import QuarantineSplitter, Table

# Inclusive upper bound of each lateness band, in seconds.
LATENESS_BANDS = {"on_time": 0, "minute": 60, "hour": 3600, "day": 86400}
_MICROS_PER_SECOND = 1_000_000


def message_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges, with the send times before and after each gap."""
    previous = lag_value(F.struct("msg_offset", "sent_at"))
    messages = (
        _group_messages_by_partition(spark, data_dir).with_columns(before=previous).rows
    )
    return messages.select(
        "partition_id",
        (F.col("before.msg_offset") + 1).alias("first_missing"),
        (F.col("msg_offset") - 1).alias("last_missing"),
        (F.col("msg_offset") - F.col("before.msg_offset") - 1).alias("missing"),
        F.col("before.sent_at").alias("sent_before"),
        F.col("sent_at").alias("sent_after"),
    ).filter("missing > 0")


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message lateness per partition, relative to the running maximum send time.

    Lateness is the watermark delay needed to avoid dropping a message.
    """
    max_sent_at = running_max(F.col("sent_at"))
    messages = (
        _group_messages_by_partition(spark, data_dir)
        .with_columns(newest=max_sent_at)
        .rows
    )
    delay_seconds = (F.col("newest") - F.col("sent_at")).cast("decimal(18, 6)")
    bands = [
        F.when(delay_seconds <= limit, band) for band, limit in LATENESS_BANDS.items()
    ]
    return messages.groupBy(
        "partition_id", F.coalesce(*bands, F.lit("longer")).alias("band")
    ).agg(
        F.count("*").alias("messages"),
        (F.max(delay_seconds) * _MICROS_PER_SECOND)
        .cast("long")
        .alias("max_late_micros"),
    )


def replay_corrupt_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reprocess corrupt messages with lenient decoding that accepts Latin-1 and quoted integers.

    Decoded messages are written to ``recovered_messages``; the rest go to its quarantine table
    with their raw value. Both tables are overwritten, so reruns are idempotent.
    """
    messages = read_payloads(spark, data_dir, "topic_messages")
    corrupt = (
        decode_messages(messages)
        .filter("is_corrupt")
        .select(*messages.columns)
        .distinct()
    )
    table = Table(spark, resolve_output_folder(spark, out_dir), "recovered_messages")
    splitter = QuarantineSplitter(
        F.col("is_corrupt"), [*messages.columns, *RECORD_FIELDS], messages.columns
    )
    table.replace(decode_leniently(corrupt), allow_empty=True, screen=splitter)
    recovered = table.read()
    quarantined = table.quarantine().read()
    results = recovered.withColumn("recovered", F.lit(True)).unionByName(
        quarantined.withColumn("recovered", F.lit(False)), allowMissingColumns=True
    )
    return results.select(
        *MESSAGE_KEY, "recovered", "fips_county", "county_name", "cases_asd", "pop"
    )


def _group_messages_by_partition(spark: SparkSession, data_dir: str) -> OrderedGroups:
    """Deduplicate messages and group them by topic partition, ordered by offset."""
    deliveries = read_table(spark, data_dir, "topic_messages")
    messages = deliveries.groupBy(*MESSAGE_KEY).agg(F.min("sent_at").alias("sent_at"))
    return OrderedGroups.of(materialize(messages), ["partition_id"], ["msg_offset"])
