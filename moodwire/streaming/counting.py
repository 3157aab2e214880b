"""Intermediate pipeline stage: transforms post messages into count envelopes and enriched posts."""

import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire import schemas
from moodwire.operators.counts import DEFAULT_EXCLUSIONS, CountExclusions
from moodwire.operators.envelopes import (
    INTERVAL,
    envelopes_to_messages,
    build_interval_envelopes,
)
from moodwire.operators.feed import enrich_posts
from moodwire.operators.messages import decode_posts, encode
from moodwire.session import cached
from moodwire.sources.outputs import BatchLog
from moodwire.sources.tables import create_small_df
from moodwire.sources.topics import Topics
from moodwire.streaming.job import ValidatingJob

_STEP_TIMINGS_SCHEMA = "batch_id bigint, posts bigint, envelopes bigint, collect_seconds double, publish_seconds double"
_PROGRESS_SCHEMA = "batch_id bigint, total_seconds double"


class Enricher(ValidatingJob):
    """Publishes one enriched post to the feed topic for every valid post message."""

    def __init__(self, spark: SparkSession, folder: str, topics: Topics):
        super().__init__(spark, folder)
        self.topics = topics

    def check(self, batch_df: DataFrame) -> DataFrame:
        return decode_posts(batch_df).drop("created_at", "geo", "coordinates")

    def consume(self, valid_df: DataFrame, batch_id: int) -> None:
        self.topics.publish(self.messages(valid_df, batch_id), batch_id)

    def messages(self, posts: DataFrame, batch_id: int) -> DataFrame:
        """Build the messages to publish for a batch of decoded posts."""
        return encode(
            enrich_posts(posts), schemas.ENRICHED_POST_SCHEMA, schemas.FEED_TOPIC
        )


class FanOut(Enricher):
    """Publishes the enriched posts, plus envelopes for the four count topics per `interval` of arrival time.

    An interval that spans two micro-batches is published as two partial counts that sum to its total.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics,
        interval: timedelta = INTERVAL,
        rules: CountExclusions = DEFAULT_EXCLUSIONS,
    ):
        super().__init__(spark, folder, topics)
        self.interval, self.rules = interval, rules

    def messages(self, posts: DataFrame, batch_id: int) -> DataFrame:
        envelopes = build_interval_envelopes(posts, self.interval, self.rules)
        return (
            super()
            .messages(posts, batch_id)
            .unionByName(envelopes_to_messages(envelopes, batch_id))
        )


class TimedFanOut(FanOut):
    """A `FanOut` that records each batch's collect time, publish time and Spark-reported total duration."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics,
        interval: timedelta = INTERVAL,
    ):
        super().__init__(spark, folder, topics, interval)
        self._steps = BatchLog(spark, f"{folder}/timings/steps", _STEP_TIMINGS_SCHEMA)
        self._reports = BatchLog(spark, f"{folder}/timings/reports", _PROGRESS_SCHEMA)
        self._queries: list[StreamingQuery] = []

    def start(
        self, source: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        self._queries = super().start(source, every)
        return self._queries

    def drain(self, source: DataFrame) -> None:
        super().drain(source)
        self._store_last_report()

    def consume(self, valid_df: DataFrame, batch_id: int) -> None:
        self._store_last_report()
        start_time = time.monotonic()
        with cached(self.messages(valid_df, batch_id)) as messages:
            is_post = F.col("topic") == schemas.FEED_TOPIC
            message_counts = messages.agg(
                F.count_if(is_post), F.count_if(~is_post)
            ).first()
            collect_end = time.monotonic()
            self.topics.publish(messages, batch_id)
            record = (
                batch_id,
                *message_counts,
                collect_end - start_time,
                time.monotonic() - collect_end,
            )
        self._steps.append(
            create_small_df(self.spark, [record], _STEP_TIMINGS_SCHEMA), batch_id
        )

    def timings(self) -> DataFrame:
        """Return one row per reported batch. `keeps_up` is true if its total duration is at most one interval."""
        timings_df = self._steps.read().join(self._reports.read(), "batch_id")
        return timings_df.withColumn(
            "keeps_up", F.col("total_seconds") <= self.interval.total_seconds()
        )

    def _store_last_report(self) -> None:
        """Record the duration of the latest completed batch.

        Spark reports progress only after a batch completes, so this runs in the next batch or at the end of the run.
        """
        reports = [
            report
            for query in self._queries
            for report in query.recentProgress
            if "addBatch" in report.durationMs
        ]
        for latest_report in reports[-1:]:
            record = (
                latest_report.batchId,
                latest_report.durationMs["triggerExecution"] / 1000,
            )
            self._reports.append(
                create_small_df(self.spark, [record], _PROGRESS_SCHEMA),
                latest_report.batchId,
            )
