"""Tests for the physical plan properties that determine how the hot paths scale."""

import re

import pytest
from moodwire.models.forest import COUNTS, find_best_splits
from moodwire.models.linear import LinearModel
from moodwire.models.matrix import Features
from moodwire.operators.messages import decode_posts
from moodwire.operators.validation import accepted
from moodwire.plans import corpus, counts, feed, trends
from moodwire.sources.tables import read_input
from tests.helpers import at, create_df


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(counts.top_hashtags(spark, sample_dir))
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(trends.rising_hashtags(spark, sample_dir)),
    )


def test_linear_scoring_uses_one_scan_and_one_shuffle(spark, sample_dir, plan_of):
    terms_df = create_df(
        spark,
        [{"term": "sad", "idf": 1.0, "weight": 2.0}],
        "term string, idf double, weight double",
    )
    model = LinearModel(Features(), "polarity", terms_df, 0.0)
    plan = plan_of(model.score(read_input(spark, sample_dir, "training_corpus")))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1


def test_tfidf_shuffles_documents_before_exploding_terms(spark, sample_dir, plan_of):
    after_shuffle, before_shuffle = plan_of(
        corpus.tfidf_weights(spark, sample_dir)
    ).split("Exchange hashpartitioning")
    assert "Generate" in after_shuffle and "Generate" not in before_shuffle


def test_forest_partially_aggregates_counts_before_shuffle(spark, plan_of):
    plan = plan_of(find_best_splits(create_df(spark, [{"problem": 0}] * 9, COUNTS)))
    assert "partial_sum(n0" in plan.rsplit("Exchange ", 1)[1]


def test_payload_is_parsed_once_for_validation_and_decoding(spark, sample_dir, plan_of):
    assert (
        plan_of(
            accepted(decode_posts(read_input(spark, sample_dir, "post_messages")))
        ).count("from_json")
        == 1
    )
