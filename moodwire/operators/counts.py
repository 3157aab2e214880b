"""Word, hashtag, location and sentiment counts for posts.

Every count is a `groupBy` with map-side partial aggregation, so hot keys don't skew the shuffle:
even an item that occurs in a third of all posts contributes only one row per task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.sentiment import sentiment_label
from moodwire.functions.sql import ColumnOrName, is_one_of
from moodwire.functions.text import STOP_WORDS, clean_for_counts, split_on_space
from moodwire.operators.terms import explode_term_counts
from moodwire.schemas import (
    COUNT_TOPICS,
    HASHTAGS_TOPIC,
    LOCATIONS_TOPIC,
    SENTIMENTS_TOPIC,
    WORDS_TOPIC,
)


@dataclass(frozen=True)
class CountExclusions:
    """Words and tags to exclude from counts. Matching is case-sensitive, so `The` and `covid19` are counted.

    The tracked tag is excluded because it appears on too many posts to be informative in a ranking.
    """

    stop_words: Sequence[str] = STOP_WORDS
    excluded_tags: Sequence[str] = ("COVID19",)


DEFAULT_EXCLUSIONS = CountExclusions()


def words(
    posts: DataFrame,
    *keep_cols: ColumnOrName,
    rules: CountExclusions = DEFAULT_EXCLUSIONS
) -> DataFrame:
    """Explode posts into one row per `word` occurrence. Case is preserved, and consecutive spaces yield empty tokens."""
    tokens = F.explode(split_on_space(clean_for_counts("text")))
    return posts.select(*keep_cols, tokens.alias("word")).filter(
        ~is_one_of("word", rules.stop_words)
    )


def tags(
    posts: DataFrame,
    *keep_cols: ColumnOrName,
    rules: CountExclusions = DEFAULT_EXCLUSIONS
) -> DataFrame:
    """Explode posts into one row per `tag` occurrence."""
    occurrences = posts.select(*keep_cols, F.explode("hashtags").alias("tag"))
    return occurrences.filter(
        F.isnotnull("tag") & ~is_one_of("tag", rules.excluded_tags)
    )


def explode_topic_items(
    posts: DataFrame,
    *keep_cols: str,
    topics: Sequence[str] = COUNT_TOPICS,
    rules: CountExclusions = DEFAULT_EXCLUSIONS
) -> DataFrame:
    """Explode posts into one row per `(topic, item)` occurrence, in a single pass.

    An unknown location is kept as a null item. Null tags and null sentiments (no polarity) are dropped.
    """
    items_by_topic = {
        WORDS_TOPIC: split_on_space(clean_for_counts("text")),
        HASHTAGS_TOPIC: F.col("hashtags"),
        LOCATIONS_TOPIC: F.array("user_location"),
        SENTIMENTS_TOPIC: F.array(sentiment_label("polarity")),
    }
    topic_structs = F.array(
        *(
            F.struct(F.lit(topic).alias("topic"), items_by_topic[topic].alias("items"))
            for topic in topics
        )
    )
    topic = F.col("topic")
    should_count = (
        F.when(topic == WORDS_TOPIC, ~is_one_of("item", rules.stop_words))
        .when(
            topic == HASHTAGS_TOPIC,
            F.isnotnull("item") & ~is_one_of("item", rules.excluded_tags),
        )
        .otherwise(F.isnotnull("item") | (topic == LOCATIONS_TOPIC))
    )
    return (
        posts.select(*keep_cols, F.inline(topic_structs))
        .select(*keep_cols, topic, F.explode("items").alias("item"))
        .filter(should_count)
    )


def count_by(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return the row count `n` per key, including null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def count_topic_items(
    posts: DataFrame, *group_cols: str, rules: CountExclusions = DEFAULT_EXCLUSIONS
) -> DataFrame:
    """Return `(*group_cols, topic, item, n)` counts for all four topics, with one scan and one shuffle."""
    return count_by(
        explode_topic_items(posts, *group_cols, rules=rules),
        *group_cols,
        "topic",
        "item"
    )


def count_with_share(df: DataFrame, category: ColumnOrName) -> DataFrame:
    """Return the count `n` and `share` per category. Only for low-cardinality columns, such as a label."""
    return count_by(df, category).withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy())
    )


def compute_sentiment_shares(posts: DataFrame) -> DataFrame:
    """Return the count and share of scored posts per sentiment."""
    return count_with_share(
        posts.filter("polarity IS NOT NULL"),
        sentiment_label("polarity").alias("sentiment"),
    )


def count_normalized_words(
    posts: DataFrame, rules: CountExclusions = DEFAULT_EXCLUSIONS
) -> DataFrame:
    """Return the total count `n` and document frequency `n_posts` of each lower-cased, non-empty word."""
    tokenized = posts.select(
        split_on_space(F.lower(clean_for_counts("text"))).alias("tokens")
    )
    term_counts = explode_term_counts(tokenized).filter(
        (F.col("term") != "") & ~is_one_of("term", rules.stop_words)
    )
    return term_counts.groupBy(F.col("term").alias("word")).agg(
        F.sum("n").alias("n"), F.count("*").alias("n_posts")
    )
