"""Queries that count the words, hashtags, locations and sentiments of the stored posts."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.functions.text import clean_for_counts
from moodwire.operators.counts import (
    count_by,
    count_normalized_words,
    compute_sentiment_shares,
    tags,
    count_topic_items,
    words,
)
from moodwire.operators.leaderboards import BOARD_SIZES, build_exact_boards
from moodwire.operators.panels import word_cloud
from moodwire.operators.ranking import order_by_count, top_k
from moodwire.schemas import HASHTAGS_TOPIC, WORDS_TOPIC
from moodwire.sources.tables import read_input


def clean_text_for_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip mentions, URLs, hash signs and repost markers from each post's text."""
    return read_input(spark, data_dir, "posts").select(
        "post_id", clean_for_counts("text").alias("cleaned")
    )


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word, using the same rules as the streaming job."""
    return count_by(words(read_input(spark, data_dir, "posts")), "word")


def normalized_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and posts per lowercased word, excluding empty strings."""
    return count_normalized_words(read_input(spark, data_dir, "posts"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each hashtag, excluding the tracked hashtag."""
    return count_by(tags(read_input(spark, data_dir, "posts")), "tag")


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per profile location, including null."""
    return count_by(read_input(spark, data_dir, "posts"), "user_location")


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of posts per sentiment."""
    return compute_sentiment_shares(read_input(spark, data_dir, "posts"))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most frequent hashtags, excluding the tracked hashtag."""
    return top_k(
        hashtag_counts(spark, data_dir),
        BOARD_SIZES[HASHTAGS_TOPIC],
        order_by_count("tag"),
    )


def word_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words with their word cloud font sizes and hover text."""
    return word_cloud(
        top_k(
            word_counts(spark, data_dir),
            BOARD_SIZES[WORDS_TOPIC],
            order_by_count("word"),
        ),
        "word",
    )


def archive_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four exact leaderboards in a single pass over the stored posts, ranked for bar charts."""
    return build_exact_boards(count_topic_items(read_input(spark, data_dir, "posts")))
