"""Bounded-size sketches with known error bounds, for when exact counts are too large to store."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.clock import HOUR, floor_time, micros_between, utc_date
from moodwire.operators.counts import (
    DEFAULT_EXCLUSIONS,
    CountExclusions,
    count_by,
    explode_topic_items,
)
from moodwire.operators.ranking import order_by_count, top_k
from moodwire.schemas import HASHTAGS_TOPIC, LOCATIONS_TOPIC, WORDS_TOPIC

FREQUENT_WORDS_SCHEMA = "word string, n bigint"
COUNT_MIN_SCHEMA = "cell int, n bigint"


@dataclass(frozen=True)
class FrequentWordsSketch:
    """A mergeable Misra-Gries summary (Agarwal et al., "Mergeable summaries", 2012).

    The summary is a `FREQUENT_WORDS_SCHEMA` DataFrame of at most `counters` words, plus a row with a null
    `word` that holds the exact total. Stored counts underestimate by at most total / (counters + 1).
    """

    counters: int = 10_000

    def add(self, summary: DataFrame, counts: DataFrame) -> DataFrame:
        """Merge exact `(word, n)` counts into `summary` and return the updated summary."""
        total = (
            summary.filter("word IS NULL")
            .unionByName(counts)
            .selectExpr("string(NULL) AS word", "sum(n) AS n")
        )
        merged = (
            summary.filter("word IS NOT NULL")
            .unionByName(counts)
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        cutoff_count = F.max(
            F.when(F.col("rank") > self.counters, F.col("n")).otherwise(0)
        )
        decremented = top_k(merged, self.counters + 1, order_by_count("word")).select(
            "word", (F.col("n") - cutoff_count.over(Window.partitionBy())).alias("n")
        )
        return decremented.unionByName(total).filter("n > 0")

    def report(self, summary: DataFrame, min_share: float = 0.001) -> DataFrame:
        """Return every word whose share of the total may reach `min_share`, with `estimate` and `total_words`."""
        if min_share * (self.counters + 1) <= 1:
            raise ValueError(
                f"{self.counters} counters can't find every word with a share of {min_share}"
            )
        with_totals = summary.selectExpr(
            "word",
            "n AS estimate",
            "sum(if(word IS NULL, n, 0)) OVER () AS total_words",
            "sum(if(word IS NULL, 0, n)) OVER () AS kept",
        )
        # Each decrement of a word also applies to at least `counters` other words, which bounds the undercount.
        max_undercount = F.floor(
            (F.col("total_words") - F.col("kept")) / (self.counters + 1)
        )
        is_candidate = (F.col("estimate") + max_undercount) / F.col(
            "total_words"
        ) >= min_share
        return with_totals.filter(F.isnotnull("word") & is_candidate).drop("kept")


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as `COUNT_MIN_SCHEMA` rows and merged by summing.

    It never underestimates. With probability `confidence`, it overestimates by at most
    `error` times the total count.
    """

    error: float = 0.0002
    confidence: float = 0.995

    @property
    def width(self) -> int:
        """The number of cells per hash function."""
        return math.ceil(math.e / self.error)

    @property
    def depth(self) -> int:
        """The number of hash functions."""
        return math.ceil(-math.log(1 - self.confidence))

    def summarize(
        self, occurrences: DataFrame, item_col: str, *group_cols: str
    ) -> DataFrame:
        """Build one sketch per group, each with at most depth * width rows."""
        return count_by(
            occurrences.select(
                *group_cols, F.explode(F.array(*self._cells(item_col))).alias("cell")
            ),
            *group_cols,
            "cell",
        )

    def estimate(
        self, sketches: DataFrame, items: DataFrame, item_col: str
    ) -> DataFrame:
        """Merge `sketches` and add each item's count `estimate` and the exact `total` to `items`."""
        merged = sketches.groupBy("cell").agg(F.sum("n").alias("n"))
        total = (
            sketches.filter(F.col("cell") < self.width)
            .select(F.coalesce(F.sum("n"), F.lit(0)))
            .scalar()
        )
        item_cells = items.withColumn(
            "cell", F.explode(F.array(*self._cells(item_col)))
        )
        return (
            item_cells.join(F.broadcast(merged), "cell", "left")
            .groupBy(*items.columns)
            .agg(F.expr("min(nvl(n, 0)) AS estimate"))
            .withColumn("total", total)
        )

    def _cells(self, item_col: str) -> list[Column]:
        buckets = (
            F.pmod(F.xxhash64(F.lit(row), item_col), F.lit(self.width))
            for row in range(self.depth)
        )
        return [
            bucket.cast("int") + row * self.width for row, bucket in enumerate(buckets)
        ]


def estimate_distinct_items(
    posts: DataFrame, precision: int = 14, rules: CountExclusions = DEFAULT_EXCLUSIONS
) -> DataFrame:
    """Estimate distinct word, tag and location counts per arrival date and overall (period `all`).

    Posts are scanned once to build daily HyperLogLog sketches with 2^`precision` registers, which are
    merged for the overall estimate. The default precision gives a standard error of 0.8%.
    """
    posts_with_day = posts.withColumn("day", utc_date("arrived_at"))
    items = explode_topic_items(
        posts_with_day,
        "day",
        topics=(WORDS_TOPIC, HASHTAGS_TOPIC, LOCATIONS_TOPIC),
        rules=rules,
    ).filter("item IS NOT NULL")
    # Hash the items first, because the sketch would otherwise ignore empty strings.
    daily_sketches = items.groupBy("day", "topic").agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(F.xxhash64("item"), precision).alias("sketch"),
    )
    period_sketches = (
        daily_sketches.selectExpr(
            "explode(array(string(day), 'all')) AS period", "topic", "n", "sketch"
        )
        .groupBy("period", "topic")
        .agg(F.sum("n").alias("occurrences"), F.hll_union_agg("sketch").alias("sketch"))
    )
    # Union the sketch with itself so that the estimate depends only on the registers, not on insertion order.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return period_sketches.select(
        "period", "topic", "occurrences", estimate.alias("distinct_estimate")
    )


def estimate_delay_percentiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute p50, p95, p99 and max delivery delay per arrival hour, with a rank error of at most n / `accuracy`."""
    delays = posts.filter("fetched_at IS NOT NULL").select(
        floor_time("arrived_at", HOUR).alias("hour_start"),
        micros_between("fetched_at", "arrived_at").alias("delay"),
    )
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], accuracy
    )
    return delays.groupBy("hour_start").agg(
        F.count("*").alias("n"),
        *(
            quantiles[i].alias(f"p{percentile}_micros")
            for i, percentile in enumerate(percentiles)
        ),
        F.max("delay").alias("max_micros"),
    )
