"""Deduplication of redelivered or updated posts, and detection of gaps between fetches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.clock import MINUTE, floor_time, to_micros, micros_between


def deduplicate_keep_latest(posts: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest record per `post_id` by arrival time, with any additional `aggregates`."""
    return _deduplicate_posts(
        posts, F.max_by(_non_key_struct(posts), "arrived_at"), aggregates
    )


def deduplicate_keep_earliest(posts: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the earliest record per `post_id` by arrival time, with any additional `aggregates`."""
    return _deduplicate_posts(
        posts, F.min_by(_non_key_struct(posts), "arrived_at"), aggregates
    )


def find_fetch_gaps(
    statuses: DataFrame, threshold: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find periods longer than `threshold` in which no new status `id` was fetched, with the ids before and after.

    Such a gap can't fit inside a time bucket of width `threshold`, so only the first and last fetch of each bucket
    need sorting. By default that is about 100,000 rows per year, regardless of the number of statuses.
    """
    first_fetches = statuses.groupBy("id").agg(F.min("fetched_at").alias("time"))
    bounds = F.min(F.struct("time", "id")).alias("first"), F.max(
        F.struct("time", "id")
    ).alias("last")
    buckets = first_fetches.groupBy(floor_time("time", threshold).alias("slot")).agg(
        *bounds
    )
    gaps = buckets.withColumn(
        "before", F.lag("last").over(Window.orderBy("slot"))
    ).select(
        F.col("before.time").alias("silent_from"),
        F.col("first.time").alias("silent_until"),
        micros_between("before.time", "first.time").alias("silent_micros"),
        F.col("before.id").alias("last_id"),
        F.col("first.id").alias("next_id"),
    )
    return gaps.filter(F.col("silent_micros") > to_micros(threshold))


def _non_key_struct(posts: DataFrame) -> Column:
    return F.struct(*(name for name in posts.columns if name != "post_id"))


def _deduplicate_posts(
    posts: DataFrame, record_agg: Column, aggregates: tuple[Column, ...]
) -> DataFrame:
    # Unlike a window function, an aggregate deduplicates map-side first, so bulk duplicates aren't shuffled.
    grouped = posts.groupBy("post_id").agg(record_agg.alias("_chosen"), *aggregates)
    aggregate_cols = grouped.columns[2:]
    record_cols = [
        f"_chosen.{name}"
        for name in posts.columns
        if name != "post_id" and name not in aggregate_cols
    ]
    return grouped.select("post_id", *record_cols, *aggregate_cols)
