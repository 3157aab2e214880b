"""Queries that run a streaming job over an entire input table and return its stored output."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import schemas
from moodwire.functions.clock import floor_time
from moodwire.jobs.training import train_scoring_model
from moodwire.operators.envelopes import (
    INTERVAL,
    decode_envelopes,
    sum_counts,
    explode_envelopes,
)
from moodwire.operators.messages import parse_payloads
from moodwire.operators.validation import accepted
from moodwire.session import run_in_parallel
from moodwire.sources.folders import scratch_path
from moodwire.sources.tables import (
    lines_as_messages,
    read_input,
    replay_input,
    stream_input,
)
from moodwire.sources.topics import FileTopics
from moodwire.streaming.application import CountingPipeline, run_application
from moodwire.streaming.backfill import BackfilledTotals
from moodwire.streaming.counting import Enricher, FanOut, TimedFanOut
from moodwire.streaming.dashboard import (
    BoundedLeaderboards,
    Dashboard,
    RecentFeed,
    TimedDashboard,
    dashboard_messages,
)
from moodwire.streaming.pacing import COUNTS_RATE_LIMIT, FEED_RATE_LIMIT, drain_at_pace
from moodwire.streaming.producer import PUBLISHED_POST_SCHEMA, HourlyScores, Producer
from moodwire.streaming.totals import DeduplicatedTotals, RunningTotals
from moodwire.streaming.windows import FetchTimeCounts, SlidingSentiment


def score_and_publish_statuses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter and score the status feed, publish the posts, and read the published messages back."""
    job_dir = scratch_path(spark, "producer")
    topics = FileTopics(spark, f"{job_dir}/topics")
    train_scoring_model(
        read_input(spark, data_dir, "training_corpus"), f"{job_dir}/model"
    )
    job = Producer(spark, job_dir, topics, f"{job_dir}/model")
    job.drain(lines_as_messages(stream_input(spark, data_dir, "status_lines")))
    return parse_payloads(topics.read(schemas.POSTS_TOPIC), PUBLISHED_POST_SCHEMA)


def stream_enriched_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich post messages, publish them to the feed topic, and read the published messages back."""
    job_dir = scratch_path(spark, "enricher")
    topics = FileTopics(spark, f"{job_dir}/topics")
    Enricher(spark, job_dir, topics).drain(
        stream_input(spark, data_dir, "post_messages")
    )
    return parse_payloads(
        topics.read(schemas.FEED_TOPIC), schemas.ENRICHED_POST_SCHEMA, "message_id"
    )


def stream_fan_out_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts and enriched posts to five topics, and aggregate each topic per 0.8-second interval."""
    job_dir = scratch_path(spark, "fan-out")
    topics = FileTopics(spark, f"{job_dir}/topics")
    FanOut(spark, job_dir, topics).drain(stream_input(spark, data_dir, "post_messages"))
    counts_df = explode_envelopes(
        accepted(decode_envelopes(topics.read(*schemas.COUNT_TOPICS)))
    )
    posts_df = topics.read(schemas.FEED_TOPIC).selectExpr(
        "topic", "arrived_at", "string(NULL) AS item", "1L AS n"
    )
    published_df = posts_df.unionByName(counts_df.select(*posts_df.columns))
    return sum_counts(
        published_df.withColumn("interval_start", floor_time("arrived_at", INTERVAL)),
        "interval_start",
    )


def dashboard_leaderboards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all count messages and return the final bounded leaderboards."""
    job = BoundedLeaderboards(spark, scratch_path(spark, "leaderboards"))
    for messages_df in replay_input(spark, data_dir, "count_messages"):
        job.drain(messages_df)
    return job.boards.read()


def dashboard_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently received enriched posts, formatted for the feed."""
    job = RecentFeed(spark, scratch_path(spark, "feed"))
    job.drain(stream_input(spark, data_dir, "enriched_messages"))
    return job.feed.read().drop("arrived_at")


def dashboard_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the feed topic and the four count topics, and return the data for all dashboard panels."""
    job = Dashboard(spark, scratch_path(spark, "dashboard"))
    for counts_df in replay_input(spark, data_dir, "count_messages"):
        job.drain(
            dashboard_messages(
                stream_input(spark, data_dir, "enriched_messages"), counts_df
            )
        )
    return job.panels.read()


def dashboard_refresh_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dashboard refresh durations per topic and how often they exceed the refresh interval."""
    job = TimedDashboard(spark, scratch_path(spark, "dashboard"))
    for counts_df in replay_input(spark, data_dir, "count_messages"):
        job.drain(
            dashboard_messages(
                stream_input(spark, data_dir, "enriched_messages"), counts_df
            )
        )
    return job.overruns()


def backfill_then_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill totals from the post archive, then update them with live messages newer than the archive."""
    job = BackfilledTotals(
        spark, scratch_path(spark, "backfill"), read_input(spark, data_dir, "posts")
    )
    job.drain(stream_input(spark, data_dir, "post_messages"))
    return job.totals.read()


def messages_to_leaderboards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish count envelopes from post messages and aggregate them into exact leaderboards."""
    pipeline = CountingPipeline(spark, scratch_path(spark, "chain"))
    pipeline.drain(stream_input(spark, data_dir, "post_messages"))
    return pipeline.leaders.boards.read()


def statuses_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application end to end, including training, and return the leaderboards with the total post count."""
    messages_df = lines_as_messages(stream_input(spark, data_dir, "status_lines"))
    application = run_application(
        read_input(spark, data_dir, "training_corpus"),
        messages_df,
        scratch_path(spark, "app"),
    )
    total_posts = (
        application.topics.read(schemas.POSTS_TOPIC).select(F.count("*")).scalar()
    )
    return application.leaders.boards.read().withColumn("total_posts", total_posts)


def stream_event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items for the four count topics in 0.8-second fetch-time windows, dropping posts over ten minutes late."""
    job = FetchTimeCounts(spark, scratch_path(spark, "windows"))
    for posts_df in replay_input(spark, data_dir, "posts"):
        job.drain(posts_df)
    return job.counts()


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact running total of every item on the count topics."""
    job = RunningTotals(spark, scratch_path(spark, "totals"))
    job.drain(stream_input(spark, data_dir, "count_messages"))
    return job.totals.read()


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment over one-hour windows that slide every five minutes."""
    job = SlidingSentiment(spark, scratch_path(spark, "sliding"))
    for posts_df in replay_input(spark, data_dir, "posts"):
        job.drain(posts_df)
    return job.windows()


def stream_counts_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts and compute running totals for the four count topics."""
    job = DeduplicatedTotals(spark, scratch_path(spark, "first-deliveries"))
    for posts_df in replay_input(spark, data_dir, "posts"):
        job.drain(posts_df)
    return job.totals.read()


def stream_scored_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of tracked statuses with a saved model and aggregate sentiment by hour."""
    job_dir = scratch_path(spark, "hourly-scores")
    train_scoring_model(
        read_input(spark, data_dir, "training_corpus"), f"{job_dir}/model"
    )
    job = HourlyScores(spark, job_dir, f"{job_dir}/model")
    job.drain(stream_input(spark, data_dir, "statuses"))
    return job.hours()


def stream_paced_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the five dashboard topics at the dashboard's rate limits, returning one row per topic and refresh."""
    feed_df = read_input(spark, data_dir, "enriched_messages").withColumn(
        "topic", F.lit(schemas.FEED_TOPIC)
    )
    counts_df = read_input(spark, data_dir, "count_messages")
    backlogs = [
        (counts_df.filter(F.col("topic") == topic), COUNTS_RATE_LIMIT)
        for topic in schemas.COUNT_TOPICS
    ]
    backlogs.append((feed_df, FEED_RATE_LIMIT))
    tasks = [
        partial(drain_at_pace, df, scratch_path(spark, "intake"), rate_limit)
        for df, rate_limit in backlogs
    ]
    return reduce(DataFrame.unionByName, run_in_parallel(spark, tasks))


def stream_stage_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counting stage over all post messages and compare each batch's duration with the 0.8-second interval."""
    job_dir = scratch_path(spark, "timings")
    job = TimedFanOut(spark, job_dir, FileTopics(spark, f"{job_dir}/topics"))
    job.drain(stream_input(spark, data_dir, "post_messages"))
    return job.timings()
