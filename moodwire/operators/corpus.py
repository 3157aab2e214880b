"""Labelled corpus preprocessing, train/test splitting and cross-validation fold assignment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.sentiment import class_label, fold_category
from moodwire.functions.text import clean_for_training
from moodwire.operators.counts import count_with_share
from moodwire.operators.ranking import assign_row_numbers

NUM_FOLDS = 5
_HASH_BUCKETS = 1_000_000


def clean_corpus(raw_corpus: DataFrame, *keep_cols: str) -> DataFrame:
    """Drop null-text and neutral rows, and select `row_id`, cleaned text, normalized category and `keep_cols`."""
    return raw_corpus.filter(
        "text IS NOT NULL AND NOT sentiment_category <=> 'neutral'"
    ).select(
        "row_id",
        clean_for_training("text").alias("text"),
        fold_category("sentiment_category").alias("sentiment_category"),
        *keep_cols,
    )


def with_label(corpus: DataFrame) -> DataFrame:
    """Add `label`, which is 1 for negative and 0 otherwise."""
    return corpus.withColumn("label", class_label("sentiment_category"))


def compute_class_balance(corpus: DataFrame) -> DataFrame:
    """Return the row count and share of each class."""
    return count_with_share(with_label(corpus), "label")


def preview(corpus: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows, ordered by `row_id`."""
    return corpus.orderBy("row_id").limit(num_rows)


def with_split(
    corpus: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a `split` column with the value `train` or `test`.

    The assignment is based on a hash of the seed and row id, so it needs no shuffle and is stable
    across task retries, corpus growth and changes in storage layout.
    """
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), F.col("row_id").cast("bigint")), F.lit(_HASH_BUCKETS)
    )
    return corpus.withColumn(
        "split",
        F.when(bucket < test_fraction * _HASH_BUCKETS, "test").otherwise("train"),
    )


def with_folds(labelled: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add a stratified `fold`, assigned round-robin in hash order within each label; sizes differ by at most one."""
    numbered = assign_row_numbers(
        labelled, ["label", F.xxhash64("row_id"), "row_id"], name="fold"
    ).rows
    return numbered.withColumn("fold", (F.col("fold") % num_folds).cast("int"))
