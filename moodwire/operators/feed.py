"""Post enrichment, feed queries and pipeline latency metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.clock import (
    MINUTE,
    format_time_of_day,
    floor_time,
    micros_between,
    parse_stamp,
    precise_stamp,
    time_of_day,
)
from moodwire.functions.sentiment import sentiment_label, signed_score
from moodwire.functions.sql import ColumnOrName
from moodwire.operators.messages import with_columns_evaluated_once, with_payload_fields
from moodwire.operators.ranking import assign_row_numbers, top_k

FEED_SIZE = 50


def enrich_posts(
    posts: DataFrame, timestamp_col: ColumnOrName = "arrived_at"
) -> DataFrame:
    """Rename the raw text to `tweet` and add `length`, `sentiment` and `recv_time`.

    Using the arrival time as `timestamp_col` makes replays deterministic; `F.current_timestamp()` also works.
    """
    derived_cols = {
        "length": F.length("text"),
        "sentiment": sentiment_label("polarity"),
        "recv_time": precise_stamp(timestamp_col, separator=" "),
    }
    return posts.withColumns(derived_cols).withColumnRenamed("text", "tweet")


def with_display_columns(
    enriched: DataFrame, timestamp_col: ColumnOrName = "arrived_at"
) -> DataFrame:
    """Add the feed's display columns: the signed `score`, and the fetch and display times of day."""
    display_cols = {
        "score": signed_score("polarity"),
        "fetched_time": time_of_day("fetched_at"),
        "dashboard_time": format_time_of_day(timestamp_col),
    }
    return enriched.withColumns(display_cols)


def get_latest_received(messages: DataFrame, limit: int = FEED_SIZE) -> DataFrame:
    """Return the `limit` most recently received messages; the latest has rank 1."""
    return top_k(messages, limit, [F.desc("arrived_at"), F.desc("message_id")])


def get_latest_fetched(posts: DataFrame, limit: int = FEED_SIZE) -> DataFrame:
    """Build the feed from the `limit` most recently fetched stored posts that have all required display fields."""
    valid_posts = posts.filter(
        "text IS NOT NULL AND polarity IS NOT NULL AND fetched_at IS NOT NULL"
    )
    latest = top_k(
        valid_posts,
        limit,
        [F.desc("fetched_at"), F.desc("post_id"), F.desc("arrived_at")],
    )
    return with_display_columns(
        enrich_posts(latest).withColumn("fetched_at", precise_stamp("fetched_at"))
    )


def search(
    posts: DataFrame, filters: Sequence[Column | str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return all stored posts matching `filters`, ranked from 1 by `order`, then by post id and arrival time.

    Both arguments may reference the feed columns `post_id`, `tweet`, `score` and `fetched_at`. Filters may
    also reference `length`, `sentiment` and any other post column.
    """
    display_cols = ["post_id", "tweet", "score", "fetched_at"]
    matches = enrich_posts(posts).withColumn("score", signed_score("polarity"))
    for condition in filters:
        matches = matches.filter(condition)
    ranked = assign_row_numbers(
        matches.select(*display_cols, "arrived_at"),
        [*order, "post_id", "arrived_at"],
        name="rank",
        start=1,
    )
    return ranked.rows.select("rank", *display_cols)


def compute_stage_latency(enriched_messages: DataFrame) -> DataFrame:
    """Compute the count, mean and maximum of the latencies between pipeline stages, per minute of arrival.

    Every message with two parseable timestamps is included, even if the feed can't display it.
    """
    parsed = with_payload_fields(
        enriched_messages, "fetched_at string, recv_time string"
    )
    timestamp_cols = parse_stamp("fetched_at").alias("fetched"), parse_stamp(
        "recv_time"
    ).alias("received")
    latencies = (
        with_columns_evaluated_once(parsed, *timestamp_cols)
        .filter("fetched IS NOT NULL AND received IS NOT NULL")
        .select(
            floor_time("arrived_at", MINUTE).alias("minute_start"),
            micros_between("fetched", "received").alias("to_stream"),
            micros_between("received", "arrived_at").alias("to_dashboard"),
            micros_between("fetched", "arrived_at").alias("total"),
        )
    )
    return (
        latencies.unpivot("minute_start", None, "stage", "delay")
        .groupBy("minute_start", "stage")
        .agg(
            F.count("*").alias("n"),
            F.avg("delay").alias("mean_micros"),
            F.max("delay").alias("max_micros"),
        )
    )
