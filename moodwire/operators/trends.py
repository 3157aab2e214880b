"""Sentiment and hashtag trends by time, location and topic."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.clock import (
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from moodwire.functions.sentiment import SENTIMENT_LABELS, sentiment_label
from moodwire.operators.counts import (
    DEFAULT_EXCLUSIONS,
    CountExclusions,
    count_by,
    tags,
    words,
)
from moodwire.operators.lookup import LookupTable
from moodwire.operators.ranking import order_by_count, top_k
from moodwire.operators.statuses import filter_by_bounding_box
from moodwire.sources.folders import materialize

BREAKDOWN_COLUMNS = ("n", "n_negative", "n_positive", "n_neutral")
REPOST_PREFIX = "RT @"
_LONG_TAG_LIST_THRESHOLD = 100


def with_sentiment(posts: DataFrame) -> DataFrame:
    """Drop posts with null polarity and add a `sentiment` label."""
    return posts.filter("polarity IS NOT NULL").withColumn(
        "sentiment", sentiment_label("polarity")
    )


def breakdown_aggregates() -> list[Column]:
    """Return the aggregate expressions for `BREAKDOWN_COLUMNS`. Input rows must have a `sentiment`."""
    label_counts = (
        F.expr(f"count_if(sentiment = '{label}') AS n_{label.lower()}")
        for label in SENTIMENT_LABELS
    )
    return [F.count("*").alias("n"), *label_counts]


def combine_breakdowns(agg_func: Callable[[str], Column]) -> list[Column]:
    """Return expressions that merge stored sentiment breakdowns using `agg_func`, such as `F.sum`."""
    return [agg_func(name).alias(name) for name in BREAKDOWN_COLUMNS]


def with_negative_share(breakdowns: DataFrame) -> DataFrame:
    """Add `negative_share`, the fraction of negative posts in each breakdown."""
    return breakdowns.withColumn("negative_share", F.expr("n_negative / n"))


def aggregate_sentiment_by_hour(posts: DataFrame) -> DataFrame:
    """Compute the sentiment breakdown and cumulative negative share per fetch hour."""
    hourly = with_negative_share(
        _with_hour(with_sentiment(posts))
        .groupBy("hour_start")
        .agg(*breakdown_aggregates())
    )
    # An unpartitioned window is safe here: there is one row per hour, regardless of post volume.
    running_window = Window.orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return hourly.withColumn(
        "running_negative_share",
        F.sum("n_negative").over(running_window) / F.sum("n").over(running_window),
    )


def aggregate_sentiment_by_tag(
    posts: DataFrame, rules: CountExclusions = DEFAULT_EXCLUSIONS
) -> DataFrame:
    """Compute the sentiment breakdown and mean polarity per tag, counting each post once per tag."""
    with_distinct_tags = with_sentiment(posts).withColumn(
        "hashtags", F.array_distinct("hashtags")
    )
    return (
        tags(with_distinct_tags, "sentiment", "polarity", rules=rules)
        .groupBy("tag")
        .agg(*breakdown_aggregates(), _mean_polarity())
    )


def aggregate_sentiment_by_location(posts: DataFrame) -> DataFrame:
    """Compute the sentiment breakdown and mean polarity per fetch date and profile location."""
    timestamped = with_sentiment(posts).filter("fetched_at IS NOT NULL")
    grouped = timestamped.groupBy(
        utc_date("fetched_at").alias("fetched_day"), "user_location"
    )
    return with_negative_share(grouped.agg(*breakdown_aggregates(), _mean_polarity()))


def aggregate_sentiment_by_grid_cell(posts: DataFrame) -> DataFrame:
    """Compute the sentiment breakdown of geotagged posts per one-degree grid cell, keyed by its south-west corner."""
    cell_cols = [
        F.floor(axis).cast("int").alias(f"cell_{axis}") for axis in ("lon", "lat")
    ]
    return (
        filter_by_bounding_box(with_sentiment(posts))
        .groupBy(*cell_cols)
        .agg(*breakdown_aggregates())
    )


def get_hourly_top_tags(
    posts: DataFrame, k: int = 10, rules: CountExclusions = DEFAULT_EXCLUSIONS
) -> DataFrame:
    """Return the `k` most frequent tags per fetch hour."""
    return top_k(
        _count_tags_by_hour(posts, rules), k, order_by_count("tag"), by=["hour_start"]
    )


def get_rising_tags(
    posts: DataFrame, k: int = 10, rules: CountExclusions = DEFAULT_EXCLUSIONS
) -> DataFrame:
    """Return, for each hour, the `k` tags with the largest count increase over the previous clock hour."""
    # Each tag has at most one row per hour, so window partitions stay small even for hot tags.
    tag_window = Window.partitionBy("tag").orderBy("hour_start")
    is_consecutive_hour = micros_between(
        F.lag("hour_start").over(tag_window), "hour_start"
    ) == to_micros(HOUR)
    gains = (
        _count_tags_by_hour(posts, rules)
        .withColumn(
            "previous_n",
            F.when(is_consecutive_hour, F.lag("n").over(tag_window)).otherwise(0),
        )
        .withColumn("gain", F.expr("n - previous_n"))
    )
    return top_k(
        gains.filter("gain > 0"), k, order_by_count("tag", "gain"), by=["hour_start"]
    )


def get_top_tags_by_location(
    posts: DataFrame,
    num_locations: int = 100,
    k: int = 10,
    rules: CountExclusions = DEFAULT_EXCLUSIONS,
) -> DataFrame:
    """Return the top `k` tags for each of the top `num_locations` locations by post count. Null counts as a location."""
    top_locations = top_k(
        count_by(posts, "user_location"),
        num_locations,
        order_by_count("user_location"),
        rank="location_rank",
    )
    top_locations = top_locations.withColumnRenamed("n", "location_posts")
    location_tags = posts.select(F.col("user_location").alias("place"), "hashtags")
    joined = location_tags.join(
        F.broadcast(top_locations), F.expr("place <=> user_location")
    )
    counts = count_by(
        tags(joined, *top_locations.columns, rules=rules), *top_locations.columns, "tag"
    )
    return top_k(
        counts, k, order_by_count("tag"), by=top_locations.columns, rank="tag_rank"
    )


def get_top_words_by_sentiment(
    posts: DataFrame, k: int = 100, rules: CountExclusions = DEFAULT_EXCLUSIONS
) -> DataFrame:
    """Return the `k` most frequent words per sentiment, with that sentiment's share of each word's occurrences."""
    word_breakdowns = (
        words(with_sentiment(posts), "sentiment", rules=rules)
        .groupBy("word")
        .agg(*breakdown_aggregates())
    )
    sentiment_shares = (
        word_breakdowns.toDF("word", "uses", *SENTIMENT_LABELS)
        .unpivot(["word", "uses"], list(SENTIMENT_LABELS), "sentiment", "n")
        .filter("n > 0")
        .selectExpr("sentiment", "word", "n", "n / uses AS share_of_word")
    )
    return top_k(sentiment_shares, k, order_by_count("word"), by=["sentiment"])


def count_tag_cooccurrences(
    posts: DataFrame, rules: CountExclusions = DEFAULT_EXCLUSIONS
) -> DataFrame:
    """For each tag pair, count the posts containing both tags (`n`) and each individual tag (`n_a`, `n_b`).

    Pairs are generated only within a post's tag list. Posts are first aggregated by tag set, so
    each distinct set is expanded once, however often it is reposted. Very long tag lists are
    repartitioned to distribute pair generation across all tasks.
    """
    included_tags = F.array_except(
        F.array_compact("hashtags"), F.array(*map(F.lit, rules.excluded_tags))
    )
    tag_sets = materialize(
        count_by(
            posts.filter("size(hashtags) > 0"),
            F.sort_array(included_tags).alias("tags"),
        )
    )
    exploded = tag_sets.select("*", F.posexplode("tags").alias("place", "tag_a"))
    is_long = F.size("tags") > _LONG_TAG_LIST_THRESHOLD
    num_partitions = posts.sparkSession.sparkContext.defaultParallelism
    pairs = (
        exploded.filter(~is_long)
        .unionByName(
            exploded.filter(is_long).repartition(num_partitions, "tag_a", "place")
        )
        .selectExpr(
            "tag_a", "explode(slice(tags, place + 2, size(tags))) AS tag_b", "n"
        )
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("n").alias("n"))
    )
    posts_per_tag = (
        tag_sets.select(F.explode("tags").alias("tag"), "n")
        .groupBy("tag")
        .agg(F.sum("n").alias("posts"))
    )
    totals_lookup = LookupTable(materialize(posts_per_tag), ["tag"])
    for side in "ab":
        joined = totals_lookup.attach(pairs.withColumn("tag", F.col(f"tag_{side}")))
        pairs = joined.drop("tag").withColumnRenamed("posts", f"n_{side}")
    return pairs


def get_top_reposts(posts: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` repost texts by distinct post count, with location counts and first and last arrival times."""
    # Spark shuffles distinct counts by text *and* value, so a viral text is distributed across tasks without skew.
    repost_stats = (
        posts.filter(F.col("text").startswith(REPOST_PREFIX))
        .groupBy("text")
        .agg(
            F.count_distinct("post_id").alias("n_posts"),
            F.count_distinct("user_location").alias("n_locations"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    return top_k(repost_stats, k, order_by_count("text", "n_posts"))


def _with_hour(posts: DataFrame) -> DataFrame:
    return posts.filter("fetched_at IS NOT NULL").withColumn(
        "hour_start", floor_time("fetched_at", HOUR)
    )


def _count_tags_by_hour(posts: DataFrame, rules: CountExclusions) -> DataFrame:
    return count_by(
        tags(_with_hour(posts), "hour_start", rules=rules), "hour_start", "tag"
    )


def _mean_polarity() -> Column:
    return F.expr("avg(polarity) FILTER (WHERE NOT isnan(polarity)) AS mean_polarity")
