"""Post-level queries for enrichment, feed display, search and latency monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.jobs.ingest import enrich_posts
from moodwire.operators.deliveries import find_fetch_gaps
from moodwire.operators.feed import get_latest_fetched, compute_stage_latency, search
from moodwire.sources.folders import scratch_path
from moodwire.sources.tables import read_input


def enriched_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid stored posts, enriched with length, sentiment and received timestamp."""
    return enrich_posts(
        read_input(spark, data_dir, "posts"), scratch_path(spark, "enriched")
    ).accepted


def latest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the display feed of the 50 most recently fetched posts from storage."""
    feed = get_latest_fetched(read_input(spark, data_dir, "posts"))
    return feed.select(
        "rank", "post_id", "tweet", "score", "fetched_time", "dashboard_time"
    )


def feed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts containing `vaccine` with a score of -0.5 or lower, ordered by lowest score, then newest first."""
    return search(
        read_input(spark, data_dir, "posts"),
        filters=["contains(tweet, 'vaccine')", "score <= -0.5"],
        order=[F.asc("score"), F.desc_nulls_last("fetched_at")],
    )


def stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute post latency to the counting stage and the dashboard."""
    return compute_stage_latency(read_input(spark, data_dir, "enriched_messages"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than five minutes in which the producer received no new statuses."""
    return find_fetch_gaps(read_input(spark, data_dir, "statuses"))
