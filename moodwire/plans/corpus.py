"""Queries that prepare labelled corpora and extract text features."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs.corpus import write_clean_corpus
from moodwire.operators.corpus import (
    clean_corpus,
    compute_class_balance,
    preview,
    with_folds,
    with_label,
    with_split,
)
from moodwire.operators.deliveries import deduplicate_keep_latest
from moodwire.operators.terms import (
    Tokenizer,
    compute_daily_coverage,
    fit_vocabulary,
    tfidf,
    with_term_index,
)
from moodwire.sources.corpus_csv import (
    parse_raw_records,
    read_corpus_csv,
    write_corpus_csv,
)
from moodwire.sources.folders import scratch_path
from moodwire.sources.tables import read_input


def clean_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw labelled CSV records, write the resulting corpus and read it back."""
    records = parse_raw_records(read_input(spark, data_dir, "corpus_records"))
    output = write_clean_corpus(records, scratch_path(spark, "corpus"))
    return output.accepted.withColumnRenamed("row_id", "record_id")


def prepare_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the text and binarize the labels of a corpus that is already in tabular form."""
    return with_label(clean_corpus(read_input(spark, data_dir, "labelled_posts")))


def corpus_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training corpus to CSV and read it back, preserving all values."""
    return read_corpus_csv(
        spark,
        write_corpus_csv(_read_corpus(spark, data_dir), scratch_path(spark, "csv")),
    )


def corpus_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the training corpus with their class labels."""
    return preview(with_label(_read_corpus(spark, data_dir)))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and share of each class in the training corpus."""
    return compute_class_balance(_read_corpus(spark, data_dir))


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign corpus rows to a reproducible random 80/20 train/test split."""
    return with_split(
        with_label(_read_corpus(spark, data_dir)).select("row_id", "label")
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign corpus rows to five folds, stratified by label."""
    return with_folds(
        with_label(_read_corpus(spark, data_dir)).select("row_id", "label")
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case-sensitive term frequencies for each corpus document, excluding stop words."""
    return Tokenizer(lowercase=False, drop_stop_words=True).term_counts(
        _read_corpus(spark, data_dir), "row_id"
    )


def stemmed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each corpus document to an array of stems, removing stop words after stemming."""
    stems = Tokenizer(stemmed=True, drop_stop_words=True).term_lists(
        _read_corpus(spark, data_dir), "row_id"
    )
    return stems.withColumnRenamed("terms", "stems")


def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus vocabulary with each term's index, frequencies and inverse document frequency."""
    vocabulary = with_term_index(fit_vocabulary(_read_corpus(spark, data_dir)))
    return vocabulary.select("term", "term_index", "occurrences", "doc_freq", "idf")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each corpus document."""
    corpus = _read_corpus(spark, data_dir)
    return tfidf(corpus, "row_id", fit_vocabulary(corpus))


def tfidf_for_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the latest version of each post, using the corpus vocabulary."""
    posts = deduplicate_keep_latest(
        read_input(spark, data_dir, "posts").select("post_id", "arrived_at", "text")
    )
    return tfidf(posts, "post_id", fit_vocabulary(_read_corpus(spark, data_dir)))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily out-of-vocabulary rate of posts against the corpus, as a signal for retraining."""
    return compute_daily_coverage(
        read_input(spark, data_dir, "posts"),
        fit_vocabulary(_read_corpus(spark, data_dir)),
    )


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "training_corpus")
