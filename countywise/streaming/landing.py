"""Consumers that append topic messages, including duplicates, to landing tables.

If ``copy_to`` is set, each batch is also written to that external collection as the stream runs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.codes import code_from_number, state_prefix
from countywise.sources.messages import MESSAGE_KEY, RECORD_FIELDS, decode_messages
from countywise.sources.records import REPORT_VALUE_COLUMNS
from countywise.sources.states import StateLookups
from countywise.storage.outside import Collection
from countywise.storage.scratch import resolve_output_folder
from countywise.storage.tables import QuarantineSplitter, Table
from countywise.streaming import runner
from countywise.streaming.runner import BACKLOG_CONFIG, Pace
from countywise.streaming.topics import KafkaTopic, read_topic_messages


def land_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
    topic: KafkaTopic | None = None,
    copy_to: Collection | None = None,
) -> DataFrame:
    """Decode and append all messages to ``landed_messages``, flagging corrupt ones.

    The raw value is retained so that fields outside the current schema can be parsed later.
    """
    table = Table(spark, resolve_output_folder(spark, out_dir), "landed_messages")
    messages_df = read_topic_messages(spark, data_dir, pace, topic)
    landed_df = _consume(messages_df, table, pace, copy_to, decode_messages)
    return landed_df.select(*MESSAGE_KEY, "sent_at", *RECORD_FIELDS, "is_corrupt")


def archive_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
    topic: KafkaTopic | None = None,
    copy_to: Collection | None = None,
) -> DataFrame:
    """Append raw messages to ``archived_messages`` to keep them beyond the topic's retention."""
    table = Table(spark, resolve_output_folder(spark, out_dir), "archived_messages")
    messages_df = read_topic_messages(spark, data_dir, pace, topic)
    return _consume(messages_df, table, pace, copy_to, lambda df: df)


def land_sound_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
    topic: KafkaTopic | None = None,
    copy_to: Collection | None = None,
) -> DataFrame:
    """Append only the seven record fields of each valid message to ``sound_records``.

    Duplicates are retained. Corrupt messages are quarantined.
    """
    table = Table(spark, resolve_output_folder(spark, out_dir), "sound_records")
    messages_df = read_topic_messages(spark, data_dir, pace, topic)
    splitter = QuarantineSplitter(
        F.col("is_corrupt"), list(RECORD_FIELDS), messages_df.columns
    )
    return _consume(
        messages_df, table, pace, copy_to, decode_messages, splitter
    ).select(*RECORD_FIELDS)


def stream_enrich_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
    topic: KafkaTopic | None = None,
    copy_to: Collection | None = None,
) -> DataFrame:
    """Enrich valid messages with state names and populations and append to ``enriched_messages``.

    Corrupt messages are quarantined. Lookup tables are reloaded for each batch.
    """
    table = Table(spark, resolve_output_folder(spark, out_dir), "enriched_messages")
    messages_df = read_topic_messages(spark, data_dir, pace, topic)
    state_columns = [
        "fips_state",
        "state_name",
        "usa_state_pop",
        "br_state",
        "br_state_pop",
    ]
    splitter = QuarantineSplitter(
        F.col("is_corrupt"),
        [*MESSAGE_KEY, *REPORT_VALUE_COLUMNS, *state_columns],
        messages_df.columns,
    )

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        state_code = state_prefix(code_from_number(F.col("fips_county")))
        decoded_df = decode_messages(batch_df).withColumn("fips_state", state_code)
        return StateLookups.read(batch_df.sparkSession, data_dir).describe(decoded_df)

    return _consume(messages_df, table, pace, copy_to, enrich_batch, splitter).select(
        *splitter.columns
    )


def _consume(
    messages_df: DataFrame,
    table: Table,
    pace: Pace,
    copy_to: Collection | None,
    parse: Callable[[DataFrame], DataFrame],
    screen: QuarantineSplitter | None = None,
) -> DataFrame:
    runner.start_append_stream(
        messages_df, table, pace, parse, screen, copy_to
    ).awaitTermination()
    return runner.read_stream_table(table, messages_df, parse)
