"""Build the dashboard panel data. All inputs are fixed-size leaderboards or feeds."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.schemas import HASHTAGS_TOPIC, SENTIMENTS_TOPIC, WORDS_TOPIC

PANELS_SCHEMA = "panel string, rank int, item string, n bigint, amount double"
MAX_FONT_SIZE = 1000


def word_cloud(leaderboard: DataFrame, word_col: str = "item") -> DataFrame:
    """Add `weight` (relative to the most frequent word), `font_size` and `hover_text` columns.

    Words too small to render are kept, with null `font_size` and `hover_text`.
    """
    font_size = F.col("weight") * MAX_FONT_SIZE
    return (
        leaderboard.withColumn(
            "weight", F.col("n") / F.max("n").over(Window.partitionBy())
        )
        .withColumn("font_size", F.when(font_size > 1, font_size))
        .withColumn("hover_text", F.concat(word_col, F.col("font_size").cast("string")))
    )


def build_dashboard_panels(feed: DataFrame, leaderboards: DataFrame) -> DataFrame:
    """Union the feed, word cloud, hashtag ranking and sentiment breakdown into one `PANELS_SCHEMA` DataFrame."""
    words, hashtags, sentiments = (
        leaderboards.filter(F.col("topic") == topic)
        for topic in (WORDS_TOPIC, HASHTAGS_TOPIC, SENTIMENTS_TOPIC)
    )
    panels = [
        feed.selectExpr(
            "'feed' AS panel",
            "rank",
            "tweet AS item",
            "bigint(NULL) AS n",
            "score AS amount",
        ),
        word_cloud(words).selectExpr("'word_cloud'", "rank", "item", "n", "font_size"),
        hashtags.selectExpr("'hashtags'", "rank", "item", "n", "double(NULL)"),
        sentiments.selectExpr("'sentiment'", "rank", "item", "n", "n / sum(n) OVER ()"),
    ]
    return reduce(DataFrame.union, panels)
