"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.functions.clock import utc_date
from moodwire.operators.counts import tags
from moodwire.operators.sketches import (
    CountMinSketch,
    estimate_delay_percentiles,
    estimate_distinct_items,
)
from moodwire.sources.folders import scratch_path
from moodwire.sources.outputs import write_output
from moodwire.sources.tables import read_input, stream_input
from moodwire.streaming.totals import FrequentWordTracker


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with at least 0.1% frequency in the post stream, with counts accurate to 0.01% of the total."""
    job = FrequentWordTracker(spark, scratch_path(spark, "frequent-words"))
    job.drain(stream_input(spark, data_dir, "posts").select("text"))
    return job.report()


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word, hashtag and location counts, per day and overall."""
    return estimate_distinct_items(read_input(spark, data_dir, "posts"))


def approx_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily count-min sketches of the hashtags and use them to estimate each tag's count."""
    sketch = CountMinSketch()
    occurrences = tags(
        read_input(spark, data_dir, "posts"), utc_date("arrived_at").alias("day")
    )
    daily_sketches = write_output(
        sketch.summarize(occurrences, "tag", "day"),
        scratch_path(spark, "summaries"),
        partition_by="day",
    )
    return sketch.estimate(
        daily_sketches, occurrences.select("tag").distinct(), "tag"
    ).withColumnRenamed("total", "total_tags")


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delivery delay percentiles and the maximum delay per hour."""
    return estimate_delay_percentiles(read_input(spark, data_dir, "posts"))
