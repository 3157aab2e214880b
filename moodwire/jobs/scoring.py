"""Batch scoring of stored posts with a probabilistic classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.sentiment import fold_category, sentiment_label
from moodwire.models.base import Model
from moodwire.models.evaluation import accuracy
from moodwire.operators.corpus import clean_corpus, with_label
from moodwire.operators.deliveries import deduplicate_keep_latest
from moodwire.sources.outputs import write_output

_CATEGORIES = ("negative", "neutral", "positive")


def rescore_posts(posts_df: DataFrame, model: Model, output_path: str) -> DataFrame:
    """Rescore the latest version of each post and overwrite the table at `output_path` with old and new scores."""
    latest_df = deduplicate_keep_latest(
        posts_df.selectExpr("post_id", "arrived_at", "text", "polarity AS old_polarity")
    )
    flagged_df = latest_df.withColumn("has_text", F.isnotnull("text"))
    new_polarity = F.expr("if(has_text, polarity, NULL)")
    scores_df = model.score(
        flagged_df, key="post_id", drop=["text", "arrived_at"]
    ).select(
        "post_id",
        "old_polarity",
        sentiment_label("old_polarity").alias("old_sentiment"),
        new_polarity.alias("new_polarity"),
        sentiment_label(new_polarity).alias("new_sentiment"),
    )
    return write_output(scores_df, output_path)


def score_raw_and_clean(
    labelled_posts_df: DataFrame, model: Model, output_dir: str
) -> DataFrame:
    """Score the raw and cleaned text of labelled posts to measure how skipping cleaning affects accuracy.

    Writes and returns the `scores` table. Also writes the `accuracy` table, with one row per `way` (raw or clean).
    """
    prepared_df = with_label(
        clean_corpus(
            labelled_posts_df.withColumn("raw_text", F.col("text")), "raw_text"
        )
    )
    clean_scores_df = model.score(prepared_df.drop("raw_text")).select(
        "row_id", "label", F.col("polarity").alias("clean_polarity")
    )
    raw_text_df = prepared_df.select("row_id", "raw_text")
    raw_scores_df = model.score(raw_text_df, text="raw_text").select(
        "row_id", F.col("polarity").alias("raw_polarity")
    )
    scores_df = clean_scores_df.join(raw_scores_df, "row_id").selectExpr(
        "row_id",
        "label",
        "raw_polarity",
        "clean_polarity",
        "(raw_polarity > 0.5) != (clean_polarity > 0.5) AS flipped",
    )
    saved_scores_df = write_output(scores_df, f"{output_dir}/scores")
    predictions_df = saved_scores_df.selectExpr(
        "label", "int(raw_polarity > 0.5) AS raw", "int(clean_polarity > 0.5) AS clean"
    )
    write_output(
        accuracy(predictions_df.unpivot("label", None, "way", "prediction"), "way"),
        f"{output_dir}/accuracy",
    )
    return saved_scores_df


def compute_calibration_bins(
    labelled_posts_df: DataFrame, model: Model, num_bins: int = 10
) -> DataFrame:
    """Score the raw posts and return label counts and mean polarity for each equal-width polarity bin.

    For a well-calibrated model, `negative_share` is close to `mean_polarity`. Both exclude neutral posts.
    """
    labelled_df = labelled_posts_df.select(
        "row_id", "text", fold_category("sentiment_category").alias("category")
    )
    scored_df = model.score(
        labelled_df.filter(F.isnotnull("text") & F.col("category").isin(*_CATEGORIES))
    )
    binned_df = scored_df.selectExpr(
        f"int(least(floor(polarity * {num_bins}), {num_bins - 1})) AS band",
        "category",
        "polarity",
    )
    all_bins_df = labelled_posts_df.sparkSession.range(
        num_bins, numPartitions=1
    ).selectExpr("int(id) AS band")
    bin_stats_df = (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy("band")
        .agg(
            F.count("category").alias("n"),
            *(
                F.expr(f"count_if(category = '{category}') AS n_{category}")
                for category in _CATEGORIES
            ),
            F.expr(
                "avg(polarity) FILTER (WHERE category != 'neutral') AS mean_polarity"
            ),
        )
    )
    negative_share_sql = (
        "try_divide(n_negative, n_negative + n_positive) AS negative_share"
    )
    return bin_stats_df.selectExpr(
        "*", negative_share_sql, "sum(n) OVER () AS total_rows"
    )
