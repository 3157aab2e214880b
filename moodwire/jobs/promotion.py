"""Retrain the scoring model and promote it only if it outperforms the serving model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.jobs.training import train_scoring_model
from moodwire.models.storage import has_model, load_polarity_model, save_model
from moodwire.operators.corpus import clean_corpus, with_label, with_split
from moodwire.sources.outputs import write_output


def retrain_and_promote(
    corpus_df: DataFrame, labelled_posts_df: DataFrame, registry_dir: str
) -> DataFrame:
    """Train on the corpus plus 80% of the newly labelled posts, and promote the model if holdout accuracy improves.

    `<registry_dir>/serving` stores the serving model versions, the latest being current. A new registry is
    initialized with a model trained on `corpus_df` alone. `<registry_dir>/candidates` stores every retrained model,
    and `scores` and `decision` store the evaluation results.
    Versions are published atomically, so readers always see a complete model and an interrupted run can be retried.
    Returns the posts with their polarity under the old, new and currently serving models.
    """
    spark = corpus_df.sparkSession
    serving_path = f"{registry_dir}/serving"
    if not has_model(spark, serving_path):
        train_scoring_model(corpus_df, serving_path)
    posts_df = with_split(with_label(clean_corpus(labelled_posts_df)))
    # The two tables have independent ids, so prefix them to avoid collisions.
    train_dfs = [
        df.selectExpr(
            f"concat('{prefix}', row_id) AS row_id", "text", "sentiment_category"
        )
        for prefix, df in (
            ("corpus ", corpus_df),
            ("post ", posts_df.filter("split = 'train'")),
        )
    ]
    old_model = load_polarity_model(spark, serving_path)
    new_model = train_scoring_model(
        train_dfs[0].union(train_dfs[1]), f"{registry_dir}/candidates"
    )

    scored_df = new_model.score(
        old_model.score(posts_df).withColumnRenamed("polarity", "old_polarity")
    )
    saved_scores_df = write_output(
        scored_df.withColumnRenamed("polarity", "new_polarity"),
        f"{registry_dir}/scores",
    )
    accuracy_exprs = (
        f"avg(int(int({version}_polarity > 0.5) = label)) AS {version}_accuracy"
        for version in ("old", "new")
    )
    metrics_df = saved_scores_df.filter("split = 'test'").selectExpr(
        "count(*) AS test_rows", *accuracy_exprs
    )
    decision_df = metrics_df.withColumn(
        "promoted", F.expr("nvl(new_accuracy > old_accuracy, false)")
    )
    promoted = write_output(decision_df, f"{registry_dir}/decision").first().promoted
    if promoted:
        save_model(spark, new_model, serving_path)
    served_df = (
        load_polarity_model(spark, serving_path)
        .score(saved_scores_df)
        .withColumn("promoted", F.lit(promoted))
    )
    output_columns = (
        "row_id",
        "label",
        "split",
        "old_polarity",
        "new_polarity",
        "promoted",
        "polarity AS served_polarity",
    )
    return served_df.selectExpr(*output_columns)
