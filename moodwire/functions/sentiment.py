"""Sentiment labels and scores.

`polarity` is always the probability that a post is *negative*. The user-facing signed score
is inverted: +1 is most positive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.functions.sql import ColumnOrName, as_column

NEGATIVE, POSITIVE, NEUTRAL = SENTIMENT_LABELS = ("Negative", "Positive", "Neutral")


def sentiment_label(polarity: ColumnOrName) -> Column:
    """Map polarity to `Negative` above 0.5, `Positive` below, or `Neutral` for 0.5 or NaN. Nulls are preserved."""
    polarity = as_column(polarity)
    # Spark treats NaN as greater than any number, so check for it first.
    return (
        F.when(F.isnan(polarity) | (polarity == 0.5), NEUTRAL)
        .when(polarity > 0.5, NEGATIVE)
        .when(polarity < 0.5, POSITIVE)
    )


def signed_score(polarity: ColumnOrName) -> Column:
    """Map polarity to [-1, 1], rounded to two decimals. NaN is preserved and -0.0 is normalized to 0.0."""
    score = (0.5 - as_column(polarity)) / 0.5
    # format_number rounds the exact binary value; bround would use its shortest decimal
    # representation and round 0.99499999... to 1.0.
    rounded_score = F.call_function("format_number", score, F.lit("0.00")).try_cast(
        "double"
    )
    return F.coalesce(rounded_score, score) + 0.0


def fold_category(category: ColumnOrName) -> Column:
    """Fold `very positive` and `very negative` into their base label; others pass through."""
    category = as_column(category)
    return (
        F.when(category == "very positive", "positive")
        .when(category == "very negative", "negative")
        .otherwise(category)
    )


def class_label(category: ColumnOrName) -> Column:
    """Return the binary training label: 1 for exactly `negative`, 0 for anything else, including null."""
    return as_column(category).eqNullSafe("negative").cast("int")
