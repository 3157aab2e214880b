"""File-backed and Kafka-backed message topics that connect the application's stages.

In both backends, messages are rows of `schemas.MESSAGE_SCHEMA` that are written and read by the executors.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import schemas
from moodwire.sources.folders import Folder
from moodwire.sources.outputs import format_version_name
from moodwire.sources.tables import get_bytes_per_batch

MESSAGES_PER_BATCH = 10**8


class Topics(Protocol):
    """Publish/subscribe interface for passing messages between streaming jobs."""

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        """Send each message of a micro-batch to the topic named in its `topic` column."""

    def subscribe(self, *topics: str) -> DataFrame:
        """Read the given topics as a stream."""

    def read(self, *topics: str) -> DataFrame:
        """Read all messages published to the given topics so far."""


class FileTopics:
    """Topics stored as one Parquet directory each, with exactly-once delivery."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        """Write all topics in one pass. A replayed batch is only committed to topics that don't have it yet."""
        # Every query's batch IDs start at zero, so qualify them with the query ID, which is stable per checkpoint.
        publisher_id = (
            self._spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            or "batch"
        )
        with self._folder.staging() as staging_name:
            routed_df = messages_df.withColumn("route", F.col("topic"))
            routed_df.write.partitionBy("route").parquet(
                self._folder.child(staging_name)
            )
            for partition_dir in Folder(
                self._spark, self._folder.child(staging_name)
            ).names():
                topic = partition_dir.removeprefix("route=")
                self._folder.reveal(
                    f"{staging_name}/{partition_dir}",
                    f"{topic}/{format_version_name(batch_id)}-{publisher_id}",
                )

    def subscribe(self, *topics: str) -> DataFrame:
        """Read the given topics as a stream in size-limited batches, starting from the earliest message."""
        reader = self._spark.readStream.schema(schemas.MESSAGE_SCHEMA).options(
            maxBytesPerTrigger=get_bytes_per_batch(self._spark)
        )
        return reader.parquet(self._glob(topics), recursiveFileLookup=True)

    def read(self, *topics: str) -> DataFrame:
        """Read all messages published to the given topics so far."""
        return self._spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(
            self._glob(topics), recursiveFileLookup=True
        )

    def _glob(self, topics: tuple[str, ...]) -> str:
        for topic in topics:
            Folder(self._spark, self._folder.child(topic)).create()
        return self._folder.child("{" + ",".join(topics) + "}")


class KafkaTopics:
    """Kafka topics accessed through Spark's `spark-sql-kafka` connector.

    Spark's Kafka sink provides at-least-once delivery: a batch replayed after a restart is sent again.
    `options` are passed to the connector, for example `maxOffsetsPerTrigger`, `startingOffsets` or `kafka.*`.
    By default, each batch is limited to `MESSAGES_PER_BATCH` messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self.options = {
            "kafka.bootstrap.servers": brokers,
            "maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH),
        }
        self.options |= options or {}

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        """Send every payload as one unkeyed UTF-8 record."""
        to_kafka_records(messages_df).write.format("kafka").options(
            **self.options
        ).save()

    def subscribe(self, *topics: str) -> DataFrame:
        """Read the given topics as a stream. By default, a new consumer starts at the latest offsets."""
        reader = self._spark.readStream.format("kafka").options(
            subscribe=",".join(topics), **self.options
        )
        return from_kafka_records(reader.load())

    def read(self, *topics: str) -> DataFrame:
        """Read all messages that the brokers still retain for the given topics."""
        reader = self._spark.read.format("kafka").options(
            subscribe=",".join(topics), **self.options
        )
        return from_kafka_records(reader.option("startingOffsets", "earliest").load())


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink."""
    return messages_df.select("topic", F.col("payload").cast("binary").alias("value"))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `message_id` combines offset and partition and is unique within a topic."""
    return records_df.selectExpr(
        "topic",
        "shiftleft(`offset`, 16) + `partition` AS message_id",
        "`timestamp` AS arrived_at",
        "string(value) AS payload",
    )
