"""Streaming health metrics for the topic. Late deliveries are aggregated by their send time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.functions.times import epoch
from countywise.sources.messages import decode_messages
from countywise.storage.keyed import DELETED_COLUMN, KeyedTable
from countywise.storage.scratch import resolve_output_folder
from countywise.storage.tables import Table
from countywise.streaming.runner import (
    BACKLOG_CONFIG,
    Pace,
    upsert_streaming_aggregate,
    start_foreach_batch,
)
from countywise.streaming.topics import KafkaTopic, read_topic_messages

BURST_GAP_SECONDS = 60


def stream_corrupt_share(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
    topic: KafkaTopic | None = None,
) -> DataFrame:
    """Upsert the share of corrupt deliveries per one-hour sliding window into ``corrupt_share``."""
    window_stats = (
        decode_messages(read_topic_messages(spark, data_dir, pace, topic))
        .groupBy(F.window("sent_at", "60 minutes", "15 minutes"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if("is_corrupt").alias("corrupt_rows"),
        )
        .select(
            F.col("window.start").alias("window_start"), "deliveries", "corrupt_rows"
        )
        .withColumn("corrupt_share", F.col("corrupt_rows") / F.col("deliveries"))
    )
    table = Table(spark, resolve_output_folder(spark, out_dir), "corrupt_share")
    return upsert_streaming_aggregate(window_stats, table, ["window_start"], pace)


def stream_send_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
    topic: KafkaTopic | None = None,
) -> DataFrame:
    """Sessionize each topic partition's messages into bursts and upsert them into ``send_bursts``.

    A gap longer than ``BURST_GAP_SECONDS`` starts a new burst. A session window would sort a whole
    topic partition in one task. Instead, each micro-batch is pre-aggregated into time slots as long
    as that gap, so a slot never spans two bursts, and the slots are merged with adjacent stored
    bursts. Only changed bursts are written, including when a late message merges two of them.
    """
    bursts_table = get_bursts_table(spark, resolve_output_folder(spark, out_dir))
    messages = read_topic_messages(spark, data_dir, pace, topic)
    schema = _aggregate_time_slots(messages).schema

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest, latest = (
            batch_df.select(agg_func("sent_at")).scalar() for agg_func in (F.min, F.max)
        )
        nearby_bursts = bursts_table.read(if_missing=schema).filter(
            F.col("last_sent") >= earliest - _burst_gap_interval()
        )
        nearby_bursts = nearby_bursts.filter(
            F.col("first_sent") <= latest + _burst_gap_interval()
        )
        changes = _compute_burst_changes(_aggregate_time_slots(batch_df), nearby_bursts)
        bursts_table.upsert(
            changes.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )

    start_foreach_batch(
        messages, bursts_table.table, upsert_batch, pace
    ).awaitTermination()
    return bursts_table.read(if_missing=schema).select(*schema.names)


def get_bursts_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the output table of ``stream_send_bursts``, which is readable while the stream runs."""
    table = Table(spark, out_dir, "send_bursts")
    return KeyedTable(
        table, ["partition_id", "first_sent"], ["batch_id"], upserts_win=True
    )


def _burst_gap_interval() -> Column:
    return F.make_dt_interval(secs=F.lit(BURST_GAP_SECONDS))


def _aggregate_time_slots(messages: DataFrame) -> DataFrame:
    since_epoch = F.col("sent_at") - epoch()
    slot = F.floor(since_epoch.cast("decimal(18, 6)") / BURST_GAP_SECONDS).alias("slot")
    slots = messages.groupBy("partition_id", slot).agg(
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
        F.count("*").alias("deliveries"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
    )
    return slots.drop("slot")


def _compute_burst_changes(slots: DataFrame, existing_bursts: DataFrame) -> DataFrame:
    """Return upserts for bursts containing new slots, plus tombstones for superseded burst keys."""
    intervals = slots.withColumn("is_new", F.lit(True)).unionByName(
        existing_bursts.select(*slots.columns).withColumn("is_new", F.lit(False))
    )
    # A partition has at most one slot and one burst per minute, so this window is small.
    window_spec = Window.partitionBy("partition_id").orderBy("first_sent", "is_new")
    prev_max_end = F.max("last_sent").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumn(
        "breaks", F.col("first_sent") > prev_max_end + _burst_gap_interval()
    )
    intervals = intervals.withColumn("burst", F.count_if("breaks").over(window_spec))
    bursts = intervals.groupBy("partition_id", "burst").agg(
        F.min("first_sent").alias("start"),
        F.max("last_sent").alias("last_sent"),
        F.sum("deliveries").alias("deliveries"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
        F.max("is_new").alias("is_new"),
        F.collect_list(F.when(~F.col("is_new"), F.col("first_sent"))).alias("absorbed"),
    )
    affected_keys = F.explode(F.array_union(F.array("start"), "absorbed"))
    changed_bursts = bursts.filter("is_new").withColumn("first_sent", affected_keys)
    return changed_bursts.select(
        *slots.columns, (F.col("first_sent") != F.col("start")).alias(DELETED_COLUMN)
    )
