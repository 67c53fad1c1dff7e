"""Message producer and end-to-end pipeline from raw counts through a topic into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countywise.plans.prevalence import with_prevalence
from countywise.sources.messages import (
    RECORD_FIELDS,
    decode_keeping_corrupt,
    encode_record,
)
from countywise.storage.outside import Collection
from countywise.storage.scratch import resolve_output_folder
from countywise.storage.tables import Table
from countywise.streaming.runner import (
    BACKLOG_CONFIG,
    Pace,
    read_stream,
    start,
    start_append_stream,
    read_stream_table,
)
from countywise.streaming.topics import FolderTopic, Topic


def start_producer(
    counts: DataFrame, topic: Topic, out_dir: str, pace: Pace
) -> StreamingQuery:
    """Publish a JSON message with the derived fields for each row of a stream of counts.

    The payload has no ID, so the row's ``count_id`` is sent in a message header for tracing.
    """
    count_id = F.col("count_id").cast("string").cast("binary")
    headers = F.array(F.struct(F.lit("count_id").alias("key"), count_id.alias("value")))
    messages = with_prevalence(counts).select(encode_record(), headers.alias("headers"))
    return start(topic.writer(messages), f"{out_dir}/_producer_checkpoint", pace)


def publish_prevalence_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish one message per count, and return the topic's messages with their ``count_id``.

    ``topic`` defaults to a folder-backed topic at ``<out_dir>/topic``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    topic = topic or FolderTopic(f"{out_dir}/topic")
    counts = read_stream(spark, data_dir, "county_counts", pace)
    start_producer(counts, topic, out_dir, pace).awaitTermination()
    count_id = F.map_from_entries("headers")["count_id"].cast("string").cast("long")
    return topic.published(spark).select(
        count_id.alias("count_id"), F.col("value").cast("string")
    )


def prevalence_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
    topic: Topic | None = None,
    copy_to: Collection | None = None,
) -> DataFrame:
    """Publish the counts to a topic as JSON and consume them into ``prevalence_records``.

    The producer and consumer have separate checkpoints, so they can stop and resume independently.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    topic = topic or FolderTopic(f"{out_dir}/topic")
    table = Table(spark, out_dir, "prevalence_records")
    counts = read_stream(spark, data_dir, "county_counts", pace)
    queries = [start_producer(counts, topic, out_dir, pace)]
    try:
        if not pace.interval:
            # The consumer stops once it drains the backlog, so the producer must finish first.
            queries[0].awaitTermination()
        messages = topic.subscribe(spark, pace).select("value")
        queries.append(
            start_append_stream(
                messages, table, pace, decode_keeping_corrupt, copy_to=copy_to
            )
        )
        # Poll both queries so that a failure in either one is raised.
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
    return read_stream_table(table, messages, decode_keeping_corrupt).select(
        *RECORD_FIELDS
    )
