"""Final pipeline stage: maintains the feed, the bounded leaderboards and the dashboard panels built from both."""

import time
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import schemas
from moodwire.operators.envelopes import decode_envelopes
from moodwire.operators.feed import FEED_SIZE, with_display_columns, get_latest_received
from moodwire.operators.leaderboards import (
    BOARD_SCHEMA,
    BOARD_SIZES,
    POLL_SIZE,
    POLL_STATE_SCHEMA,
    PolledBoards,
)
from moodwire.operators.messages import decode_enriched
from moodwire.operators.panels import PANELS_SCHEMA, build_dashboard_panels
from moodwire.session import run_in_parallel
from moodwire.sources.outputs import BatchLog, SnapshotTable
from moodwire.sources.tables import create_small_df
from moodwire.streaming.job import ValidatingJob, StreamJob
from moodwire.streaming.pacing import COUNTS_RATE_LIMIT, FEED_RATE_LIMIT

FEED_SCHEMA = """
    rank int, message_id bigint, tweet string, score double, fetched_time string, dashboard_time string,
    arrived_at timestamp
"""
_REFRESHES_SCHEMA = """
    topic string, batch_id bigint, started_at timestamp, messages bigint, valid_messages bigint,
    update_seconds double, panel_seconds double, seconds double
"""


class RecentFeed(ValidatingJob):
    """Maintains the `feed` table of the most recently received enriched posts, formatted for display."""

    def __init__(self, spark: SparkSession, folder: str, size: int = FEED_SIZE):
        super().__init__(spark, folder)
        self.size = size
        self.feed = SnapshotTable(spark, f"{folder}/feed", FEED_SCHEMA)

    def check(self, batch_df: DataFrame) -> DataFrame:
        return decode_enriched(batch_df)

    def consume(self, valid_df: DataFrame, batch_id: int) -> None:
        previous_feed = self.feed.read(before=batch_id).drop("rank")
        new_posts = with_display_columns(
            get_latest_received(valid_df, self.size)
        ).select(*previous_feed.columns)
        self.feed.write(
            get_latest_received(previous_feed.unionByName(new_posts), self.size),
            batch_id,
        )


class BoundedLeaderboards(ValidatingJob):
    """Maintains the `boards` table of size-limited leaderboards, where an evicted item loses its count.

    State size stays bounded. `totals.ExactLeaderboards` gives exact counts, but keeps state for every item.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sizes: Mapping[str, int] = BOARD_SIZES,
        poll_size: int = POLL_SIZE,
    ):
        super().__init__(spark, folder)
        self.boards = SnapshotTable(spark, f"{folder}/boards", BOARD_SCHEMA)
        self._polls = PolledBoards(sizes, poll_size)
        self._state = SnapshotTable(spark, f"{folder}/polls", POLL_STATE_SCHEMA, keep=2)

    def check(self, batch_df: DataFrame) -> DataFrame:
        return decode_envelopes(batch_df)

    def consume(self, valid_df: DataFrame, batch_id: int) -> None:
        state = self._state.write(
            self._polls.advance(self._state.read(before=batch_id), valid_df), batch_id
        )
        self.boards.write(self._polls.boards(state), batch_id)


class Dashboard(StreamJob):
    """Consumes the feed topic and the four count topics, and maintains all panels in the `panels` table.

    The feed and leaderboards are updated in the same micro-batch, so each table version is a
    consistent snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed_size: int = FEED_SIZE,
        sizes: Mapping[str, int] = BOARD_SIZES,
    ):
        super().__init__(spark, folder)
        self.recent = RecentFeed(spark, f"{folder}/recent", feed_size)
        self.leaders = BoundedLeaderboards(spark, f"{folder}/leaders", sizes)
        self.panels = SnapshotTable(spark, f"{folder}/panels", PANELS_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._update(batch_df, batch_id)
        self._build_panels(batch_id)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        is_feed_topic = F.col("topic") == schemas.FEED_TOPIC
        refresh_tasks = [
            partial(self.recent.process, batch_df.filter(is_feed_topic), batch_id),
            partial(self.leaders.process, batch_df.filter(~is_feed_topic), batch_id),
        ]
        run_in_parallel(batch_df.sparkSession, refresh_tasks)

    def _build_panels(self, batch_id: int) -> None:
        self.panels.write(
            build_dashboard_panels(self.recent.feed.read(), self.leaders.boards.read()),
            batch_id,
        )


class TimedDashboard(Dashboard):
    """A `Dashboard` that logs metrics to the `refreshes` table, with one row per refresh and consumed topic."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.refreshes = BatchLog(spark, f"{folder}/refreshes", _REFRESHES_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        started_at = datetime.now(UTC)
        update_start = time.monotonic()
        self._update(batch_df, batch_id)
        update_end = time.monotonic()
        self._build_panels(batch_id)
        panels_end = time.monotonic()

        feed = self.recent.check(batch_df.filter(F.col("topic") == schemas.FEED_TOPIC))
        counts = self.leaders.check(
            batch_df.filter(F.col("topic").isin(*schemas.COUNT_TOPICS))
        )
        checked_df = feed.select("topic", "reason").union(
            counts.select("topic", "reason")
        )
        message_counts = (
            checked_df.groupBy("topic")
            .agg(F.count("*"), F.count_if(F.isnull("reason")))
            .collect()
        )
        durations = (
            update_end - update_start,
            panels_end - update_end,
            panels_end - update_start,
        )
        rows = [
            (topic, batch_id, started_at, total, valid, *durations)
            for topic, total, valid in message_counts
        ]
        self.refreshes.append(
            create_small_df(self.spark, rows, _REFRESHES_SCHEMA), batch_id
        )

    def overruns(self) -> DataFrame:
        """Return each topic's message counts, refresh durations and number of refreshes that overran their period."""
        feed_period, counts_period = (
            limit.every.total_seconds()
            for limit in (FEED_RATE_LIMIT, COUNTS_RATE_LIMIT)
        )
        period = F.when(F.col("topic") == schemas.FEED_TOPIC, feed_period).otherwise(
            counts_period
        )
        return (
            self.refreshes.read()
            .groupBy("topic")
            .agg(
                F.sum("messages").alias("messages"),
                F.sum("valid_messages").alias("valid_messages"),
                F.count("*").alias("refreshes"),
                F.avg("seconds").alias("mean_seconds"),
                F.max("seconds").alias("max_seconds"),
                period.alias("period_seconds"),
                F.count_if(F.col("seconds") > period).alias("overruns"),
            )
        )


def dashboard_messages(
    enriched_messages: DataFrame, count_messages: DataFrame
) -> DataFrame:
    """Union the feed and count sources into the single five-topic stream that `Dashboard` consumes."""
    # A count message mislabeled with the feed topic must be rejected, not displayed.
    topic = F.when(F.col("topic") == schemas.FEED_TOPIC, "").otherwise(F.col("topic"))
    feed = enriched_messages.withColumn("topic", F.lit(schemas.FEED_TOPIC))
    return count_messages.withColumn("topic", topic).unionByName(feed)
