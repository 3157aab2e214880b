"""Queries that run each operator on a full standard table, given a SparkSession and a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.decontamination import Decontaminator
from moodwire.llm.language import LanguageModel
from moodwire.llm.licenses import scan_licenses
from moodwire.llm.line_dedup import remove_repeated_lines
from moodwire.llm.mixing import SourceMixer
from moodwire.llm.near_dedup import MinHashDedup
from moodwire.llm.pitman_yor import PitmanYor
from moodwire.llm.quality import QualityModel
from moodwire.llm.warc import extract_page_captures, read_records, write_pages
from moodwire.sources.folders import scratch_path

STANDARD_MIX = SourceMixer(weights=(3, 1, 2), budget=1.5, max_copies=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding 25% of the documents out of training for evaluation."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions = LanguageModel.fit(documents.filter("NOT held_out")).identify(
        documents
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's named licenses (`base_labels`), all detected licenses (`labels`) and their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(mentions) AS long) AS n_base",
        "array_min(mentions.first_word) AS first_word",
        "array_max(mentions.first_word) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(mentions.label, licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.coverage), 0) AS score",
        "to_json(licenses) AS spans",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor model trained on 80% of the corpus, alongside a unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = PitmanYor().fit(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.training_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram, and the benchmark items matched."""
    decontaminator = Decontaminator(read_table(spark, data_dir, "benchmark"))
    return decontaminator.annotate(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS long) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at Jaccard similarity >= 0.85, flagging the first of each as `kept`."""
    return MinHashDedup(threshold=0.85).components(
        read_table(spark, data_dir, "documents")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with heuristic rules and a classifier trained on the quality labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        QualityModel.fit(documents, read_table(spark, data_dir, "labels"))
        .assess(documents)
        .drop("text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix of 150% of the corpus with source weights 3, 1, 2."""
    mix_plan = STANDARD_MIX.plan(read_table(spark, data_dir, "documents"))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, using revisit records for duplicate payloads, and read the captures back."""
    archive_dir = scratch_path(spark, "archives")
    write_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return extract_page_captures(read_records(spark, archive_dir)).drop("payload")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
