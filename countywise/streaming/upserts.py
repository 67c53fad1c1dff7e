"""Streams that upsert the latest row per key into a table.

Rows are ordered by their column values, not by arrival, so a late, duplicate or replayed batch
cannot overwrite a newer row. Keys are tracked in the target table, so the streams are stateless.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.codes import state_prefix
from countywise.operators.latest import latest_per_key
from countywise.operators.sizing import spread
from countywise.sources import feed
from countywise.sources.messages import MESSAGE_KEY, RECORD_FIELDS, decode_messages
from countywise.sources.records import REPORT_VALUE_COLUMNS, REPORT_KEY, has_report_key
from countywise.sources.states import read_state_codes, with_state_name
from countywise.storage.keyed import KeyedTable
from countywise.storage.scratch import resolve_output_folder
from countywise.storage.tables import QuarantineSplitter, Table
from countywise.streaming.runner import (
    BACKLOG_CONFIG,
    Pace,
    read_stream,
    start_foreach_batch,
    read_stream_table,
)
from countywise.streaming.topics import KafkaTopic, read_topic_messages


def stream_latest_per_county(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
    topic: KafkaTopic | None = None,
) -> DataFrame:
    """Upsert each county's latest valid message into ``latest_per_county``, for a live map."""
    order_columns = ["sent_at", *MESSAGE_KEY]
    table = Table(spark, resolve_output_folder(spark, out_dir), "latest_per_county")
    target = KeyedTable(table, ["fips_county"], order_columns)
    messages = read_topic_messages(spark, data_dir, pace, topic)

    def decode_batch(batch_df: DataFrame) -> DataFrame:
        return (
            decode_messages(batch_df)
            .dropna(subset="fips_county")
            .select(*RECORD_FIELDS, *order_columns)
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.upsert(
            latest_per_key(decode_batch(spread(batch_df)), target.keys, order_columns),
            batch_id,
        )

    start_foreach_batch(messages, table, upsert_batch, pace).awaitTermination()
    return read_stream_table(target, messages, decode_batch)


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
) -> DataFrame:
    """Upsert the latest feed record per area and year, with its state name, into ``live_records``.

    Responses are processed as they arrive. Rejected responses and records missing an area or year
    are written to the table's quarantine.
    """
    table = Table(spark, resolve_output_folder(spark, out_dir), "live_records")
    target = KeyedTable(table, REPORT_KEY, feed.FEED_ORDER)
    payloads = read_stream(spark, data_dir, "feed_payloads", pace)
    columns = [*REPORT_KEY, *REPORT_VALUE_COLUMNS, *feed.FEED_ORDER, "state_name"]
    rejected_columns = [
        *payloads.columns,
        "reason",
        "position",
        *REPORT_KEY,
        *REPORT_VALUE_COLUMNS,
    ]
    splitter = QuarantineSplitter(
        F.col("reason").isNotNull(), columns, rejected_columns
    )

    def transform_batch(batch_df: DataFrame) -> DataFrame:
        parsed = feed.parse_payloads(batch_df)
        pruned = parsed.withColumn("body", F.when(splitter.is_rejected, F.col("body")))
        reason = F.coalesce("reason", F.when(~has_report_key(), "no_report_key"))
        records = feed.unpack_records(pruned).withColumn("reason", reason)
        with_state_code = records.withColumn(
            "fips_state", state_prefix(F.col("fips_county"))
        )
        return with_state_name(
            with_state_code, read_state_codes(batch_df.sparkSession, data_dir)
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.upsert(transform_batch(spread(batch_df)), batch_id, splitter)

    start_foreach_batch(payloads, table, upsert_batch, pace).awaitTermination()
    return (
        read_stream_table(target, payloads, transform_batch)
        .select(*columns)
        .drop("fetched_at", "position")
    )
