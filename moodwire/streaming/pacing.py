"""Rate-limited draining of a stored message backlog, using Spark's source limits and triggers.

A Kafka source limits batch size with `maxOffsetsPerTrigger`. A file source limits it by file count, so the backlog
is written as one file per refresh. Spark runs triggers sequentially, so refreshes never overlap.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import schemas
from moodwire.functions.clock import format_interval
from moodwire.sources.folders import Folder

# Every batch lists the file source and sink metadata logs, which by default retain compacted entries for ten minutes.
_LOG_CLEANUP_CONF = {
    f"spark.sql.streaming.{log_type}.log.cleanupDelay": "10s"
    for log_type in ("fileSource", "fileSink")
}
# On a local disk, the default manager spawns several processes for each log entry. A plain rename is atomic there.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


class RateLimit(NamedTuple):
    """The maximum number of messages per refresh (`messages`) and the trigger interval (`every`)."""

    messages: int
    every: timedelta


FEED_RATE_LIMIT = RateLimit(25, timedelta(milliseconds=100))
COUNTS_RATE_LIMIT = RateLimit(50, timedelta(milliseconds=250))


def drain_at_pace(messages: DataFrame, folder: str, pace: RateLimit) -> DataFrame:
    """Stream one topic's `messages` to `<folder>/taken`, rate-limited by `pace`, and return per-refresh metrics.

    Calling it again with the same `folder` resumes the backlog queued there. Each message is consumed exactly once.
    """
    spark = messages.sparkSession
    base_dir = Folder(messages.sparkSession, folder)
    base_dir.publish(
        "backlog",
        messages.orderBy("arrived_at")
        .write.option("maxRecordsPerFile", pace.messages)
        .parquet,
    )
    reader = _create_low_latency_session(spark, base_dir).readStream
    backlog = (
        reader.schema(schemas.MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(base_dir.child("backlog"))
    )
    output_df = backlog.withColumn("refreshed_at", F.current_timestamp())
    writer = output_df.writeStream.format("parquet").trigger(
        processingTime=format_interval(pace.every)
    )
    query = writer.start(
        base_dir.child("taken"), checkpointLocation=base_dir.child("checkpoint")
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return (
        spark.read.schema(output_df.schema)
        .parquet(base_dir.child("taken"))
        .groupBy("topic", "refreshed_at")
        .agg(
            F.count("*").alias("messages"),
            F.lit(pace.messages).alias("max_messages"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def _create_low_latency_session(spark: SparkSession, base_dir: Folder) -> SparkSession:
    """Create an isolated session so that this stream's settings don't affect the caller's streams."""
    session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in (
        _LOG_CLEANUP_CONF
        | (_CHECKPOINT_MANAGER_CONF if base_dir.is_local() else {})
        | inherited
    ).items():
        session.conf.set(key, value)
    return session
