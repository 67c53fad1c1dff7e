"""Streaming export of full message payloads to the external document store used by dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.operators.sizing import spread
from countywise.sources.messages import MESSAGE_KEY
from countywise.sources.strict_json import DOCUMENT_TYPE, decode_utf8, with_json_value
from countywise.storage.outside import DocumentStore
from countywise.storage.scratch import resolve_output_folder
from countywise.storage.tables import Table
from countywise.streaming.runner import BACKLOG_CONFIG, Pace, start_foreach_batch
from countywise.streaming.topics import KafkaTopic, read_topic_messages


def stream_to_document_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
    topic: KafkaTopic | None = None,
    store: DocumentStore | None = None,
) -> DataFrame:
    """Append each payload that is a single JSON object to the store's ``messages`` collection.

    Documents are stored verbatim to preserve all fields and numeric precision. Each batch is
    readable as soon as it completes. Invalid messages go to ``delivered_messages_quarantine`` with
    their raw value. The store defaults to the ``store`` directory under ``out_dir``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    collection = (store or DocumentStore(f"{out_dir}/store")).collection("messages")
    quarantine_table = Table(spark, out_dir, "delivered_messages").quarantine()
    messages_df = read_topic_messages(spark, data_dir, pace, topic)
    document_text = decode_utf8(F.col("value")).alias("document")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = with_json_value(
            spread(batch_df), "fields", document_text, DOCUMENT_TYPE
        )
        documents_df = parsed_df.filter(F.isnotnull("fields")).select(
            *MESSAGE_KEY, document_text
        )
        collection.append_batch(documents_df, quarantine_table.location.uri, batch_id)
        quarantine_table.append(
            parsed_df.filter(F.isnull("fields")).drop("fields"), batch_id
        )

    start_foreach_batch(
        messages_df, quarantine_table, write_batch, pace
    ).awaitTermination()
    stored_df = collection.read(
        spark, messages_df.select(*MESSAGE_KEY, document_text).schema
    )
    stored_df = with_json_value(stored_df, "fields", F.col("document"), DOCUMENT_TYPE)
    return stored_df.select(
        *MESSAGE_KEY, "document", F.size("fields").alias("field_count")
    )
