"""Queries that aggregate stored posts by time, location and topic."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators import trends
from moodwire.sources.tables import read_input


def hourly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly sentiment breakdown with the cumulative share of negative posts."""
    return trends.aggregate_sentiment_by_hour(read_input(spark, data_dir, "posts"))


def hourly_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hashtags per hour."""
    return trends.get_hourly_top_tags(read_input(spark, data_dir, "posts"))


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's ten hashtags with the largest count increase over the previous hour."""
    return trends.get_rising_tags(read_input(spark, data_dir, "posts"))


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post sentiment by hashtag."""
    return trends.aggregate_sentiment_by_tag(read_input(spark, data_dir, "posts"))


def sentiment_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post sentiment by profile location and day."""
    return trends.aggregate_sentiment_by_location(read_input(spark, data_dir, "posts"))


def top_hashtags_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags for each of the 100 locations with the most posts."""
    return trends.get_top_tags_by_location(read_input(spark, data_dir, "posts"))


def top_words_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words per sentiment, with that sentiment's share of each word's occurrences."""
    return trends.get_top_words_by_sentiment(read_input(spark, data_dir, "posts"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of hashtags co-occurs in a post."""
    return trends.count_tag_cooccurrences(read_input(spark, data_dir, "posts"))


def sentiment_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of geotagged posts by one-degree grid cell."""
    return trends.aggregate_sentiment_by_grid_cell(read_input(spark, data_dir, "posts"))


def most_reposted_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequently reposted texts."""
    return trends.get_top_reposts(read_input(spark, data_dir, "posts"))
