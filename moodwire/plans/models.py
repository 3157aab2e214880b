"""Queries that train, tune, compare and apply sentiment models."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs import training
from moodwire.jobs.promotion import retrain_and_promote
from moodwire.jobs.scoring import (
    compute_calibration_bins,
    rescore_posts,
    score_raw_and_clean,
)
from moodwire.models.base import Model
from moodwire.models.linear import Logistic
from moodwire.models.matrix import Features
from moodwire.models.search import CASED_TFIDF, DEFAULT_CANDIDATES, GRIDS, Candidate
from moodwire.models.svm import SupportVectorClassifier
from moodwire.operators.corpus import with_label
from moodwire.sources.corpus_csv import parse_raw_records
from moodwire.sources.folders import scratch_path
from moodwire.sources.tables import read_input


def logistic_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scoring model on the full corpus, save it, and return its weights."""
    return _train_scoring_model(spark, data_dir).weight_table()


def sparse_logistic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms with nonzero weights in an L1-regularized logistic regression."""
    model = Candidate(Features(), Logistic("l1")).fit(
        with_label(_read_corpus(spark, data_dir))
    )
    return model.weight_table().filter("weight != 0 OR term IS NULL")


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the training split and score the full corpus."""
    return training.hold_out_and_score(
        _read_corpus(spark, data_dir), DEFAULT_CANDIDATES["logistic"]
    )


def linear_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM on the training split and score the full corpus."""
    return training.hold_out_and_score(
        _read_corpus(spark, data_dir), DEFAULT_CANDIDATES["svm"]
    )


def rbf_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVM with an RBF kernel on the training split and score the full corpus."""
    return training.hold_out_and_score(
        _read_corpus(spark, data_dir),
        Candidate(CASED_TFIDF, SupportVectorClassifier("rbf")),
    )


def polynomial_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVM with a cubic polynomial kernel on the training split and score the full corpus."""
    return training.hold_out_and_score(
        _read_corpus(spark, data_dir),
        Candidate(CASED_TFIDF, SupportVectorClassifier("poly")),
    )


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training split and score the full corpus."""
    return training.hold_out_and_score(
        _read_corpus(spark, data_dir), DEFAULT_CANDIDATES["forest"]
    )


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores from five-fold cross-validation of logistic regression on raw term counts."""
    candidate = Candidate(Features("counts"), Logistic())
    return training.run_cross_validation(
        _read_corpus(spark, data_dir), scratch_path(spark, "validation"), candidate
    )


def logistic_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 48 logistic regressions by five-fold CV accuracy and evaluate the best on the test split."""
    return _run_grid_search(spark, data_dir, "logistic", "penalty", "int(c) AS c")


def svm_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 72 SVMs by five-fold CV accuracy and evaluate the best on the test split."""
    return _run_grid_search(spark, data_dir, "svm", "kernel", "int(c) AS c")


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 72 random forests by five-fold CV accuracy and evaluate the best on the test split."""
    return _run_grid_search(
        spark, data_dir, "forest", "int(trees) AS trees", "int(max_depth) AS max_depth"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report train and test errors and accuracy for the three model families, with the majority-class baseline."""
    return training.compare_candidates(_read_corpus(spark, data_dir))


def train_and_compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full grid search for all three model families, then save, evaluate and compare the best of each."""
    return training.train_and_compare(
        _read_corpus(spark, data_dir), scratch_path(spark, "training")
    )


def corpus_to_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model from raw CSV records, and return its score for each retained record."""
    records_df = parse_raw_records(read_input(spark, data_dir, "corpus_records"))
    return training.train_from_raw_records(
        records_df, scratch_path(spark, "training")
    ).withColumnRenamed("row_id", "record_id")


def rescore_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore every stored post with a newly trained model and return the old and new scores."""
    posts_df = read_input(spark, data_dir, "posts")
    return rescore_posts(
        posts_df, _train_scoring_model(spark, data_dir), scratch_path(spark, "scores")
    )


def raw_versus_clean_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew when a model trained on cleaned text scores raw text, as on the live feed."""
    labelled_df = read_input(spark, data_dir, "labelled_posts")
    return score_raw_and_clean(
        labelled_df,
        _train_scoring_model(spark, data_dir),
        scratch_path(spark, "raw-and-clean"),
    )


def polarity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the scores to assess probability calibration and the score distribution of neutral posts."""
    return compute_calibration_bins(
        read_input(spark, data_dir, "labelled_posts"),
        _train_scoring_model(spark, data_dir),
    )


def retrain_and_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the scoring model with newly labelled posts and promote it only if test performance improves."""
    labelled_df = read_input(spark, data_dir, "labelled_posts")
    return retrain_and_promote(
        _read_corpus(spark, data_dir), labelled_df, scratch_path(spark, "models")
    )


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "training_corpus")


def _train_scoring_model(spark: SparkSession, data_dir: str) -> Model:
    return training.train_scoring_model(
        _read_corpus(spark, data_dir), scratch_path(spark, "model")
    )


def _run_grid_search(
    spark: SparkSession, data_dir: str, family: str, *settings: str
) -> DataFrame:
    trials_df = training.search_grid(
        _read_corpus(spark, data_dir), scratch_path(spark, "search"), GRIDS[family]
    )
    result_columns = [
        "corpus_rows",
        "fold_accuracies",
        "cv_accuracy",
        "is_best",
        "test_accuracy",
    ]
    return trials_df.selectExpr(
        "weighting", "drop_stop_words", "stemmed", *settings, *result_columns
    )
