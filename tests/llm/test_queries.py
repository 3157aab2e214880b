"""Test the named queries on the sample tables."""

import zlib
from collections import Counter

import numpy as np
import pytest

from moodwire.llm import queries, queries_sql
from tests.helpers import assert_same_rows, read_table, records, run_sql


def hash_bucket(row, num_buckets):
    return zlib.crc32(str(row["doc_id"]).encode()) % num_buckets


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.document_licenses, queries_sql.LICENSE_MENTIONS),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    expected = run_sql(sql, sample_dir)
    assert_same_rows(
        records(query(spark, sample_dir).select(expected.column_names)),
        expected.to_pylist(),
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")
    }
    actual = records(queries.document_languages(spark, sample_dir))
    assert len(actual) == len(languages) and all(
        row["held_out"] == (hash_bucket(row, 4) == 2) for row in actual
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == languages[row["doc_id"]]
                for row in actual
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_held_out_likelihood_beats_unigram_baseline(spark, sample_dir):
    actual = records(queries.document_likelihoods(spark, sample_dir))
    assert all(row["held_out"] == (hash_bucket(row, 5) == 1) for row in actual)
    assert {row["train_tokens"] for row in actual} == {
        sum(row["n_known"] for row in actual if not row["held_out"])
    }
    assert (
        np.mean([row["score"] > row["base_score"] for row in actual if row["held_out"]])
        > 0.95
    )


def test_quality_predictions_match_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")}
    predictions = [
        row
        for row in records(queries.document_quality(spark, sample_dir))
        if not row["base_failed"]
    ]
    assert (
        np.mean(
            [
                row["kept"] == labels[row["doc_id"]]
                for row in predictions
                if row["doc_id"] in labels
            ]
        )
        > 0.98
    )


def test_source_mix_is_within_tolerance_of_targets(spark, sample_dir):
    sampled_sizes = Counter()
    for row in records(queries.source_mix(spark, sample_dir)):
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[row["source_size"], row["target"]] += row["taken"]
    assert list(sampled_sizes.values()) == pytest.approx(
        [target for _, target in sampled_sizes], rel=0.05
    )


def test_every_page_is_archived(spark, sample_dir):
    sizes = {
        row["page_id"]: len(row["html"].encode())
        for row in read_table(sample_dir, "pages")
    }
    assert {
        row["page_id"]: row["payload_bytes"]
        for row in records(queries.archived_pages(spark, sample_dir))
    } == sizes
