"""Message topic abstractions, shared by producers and consumers to keep their settings in sync."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from countywise.functions.times import as_utc
from countywise.storage.files import Location
from countywise.streaming.runner import Pace, read_file_stream, read_stream

MESSAGE_SCHEMA = "value binary, headers array<struct<key: string, value: binary>>"


class Topic(Protocol):
    """Interface for a topic of unkeyed messages that conform to ``MESSAGE_SCHEMA``."""

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages to the topic."""

    def subscribe(self, spark: SparkSession, config: Pace) -> DataFrame:
        """Read the topic as a stream, starting from the earliest available message."""

    def published(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""


@dataclass(frozen=True)
class FolderTopic:
    """A directory-backed topic. Spark's file metadata log provides exactly-once delivery."""

    path: str

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return messages_df.writeStream.format("parquet").option("path", self.path)

    def subscribe(self, spark: SparkSession, config: Pace) -> DataFrame:
        Location(spark, self.path).make_folder()
        return read_file_stream(spark, self.path, MESSAGE_SCHEMA, config)

    def published(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    The Kafka sink provides at-least-once delivery: an interrupted batch is resent in full.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return messages_df.writeStream.format("kafka").options(
            **self._options(topic=self.name)
        )

    def subscribe(self, spark: SparkSession, config: Pace) -> DataFrame:
        return self._stream(spark, config).select("value", "headers")

    def published(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(format="kafka", **self._reading()).select(
            "value", "headers"
        )

    def deliveries(self, spark: SparkSession, config: Pace) -> DataFrame:
        """Read the topic as a stream with the schema of the ``topic_messages`` input table."""
        return self._stream(spark, config).select(
            F.col("partition").cast("long").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            as_utc(F.col("timestamp")).alias("sent_at"),
            "value",
        )

    def _stream(self, spark: SparkSession, config: Pace) -> DataFrame:
        options = {"maxOffsetsPerTrigger": str(config.max_messages), **self._reading()}
        return spark.readStream.load(format="kafka", **options)

    def _reading(self) -> dict[str, str]:
        return self._options(
            subscribe=self.name, startingOffsets="earliest", includeHeaders="true"
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def read_topic_messages(
    spark: SparkSession, data_dir: str, config: Pace, topic: KafkaTopic | None
) -> DataFrame:
    """Stream from the Kafka ``topic`` if given, otherwise from the ``topic_messages`` table."""
    if topic:
        return topic.deliveries(spark, config)
    return read_stream(spark, data_dir, "topic_messages", config)
