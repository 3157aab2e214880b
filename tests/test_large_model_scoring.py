"""Tests that scoring shuffles one narrow row per text when the vocabulary is too large to broadcast."""

import json
from dataclasses import replace

import pytest

from moodwire import schemas
from moodwire.jobs import scoring, training
from moodwire.models.linear import LinearModel
from moodwire.models.matrix import WEIGHTINGS, Features
from moodwire.models.search import DEFAULT_CANDIDATES
from moodwire.operators.lookup import LookupTable
from moodwire.sources.tables import lines_as_messages, stream_input
from moodwire.streaming import producer
from tests.brute_force import make_small_corpus
from tests.helpers import at, create_df, records, write_table


@pytest.fixture
def model(spark):
    terms = [
        {"term": "sad", "idf": 1.3, "weight": 2.1},
        {"term": "glad", "idf": 2.7, "weight": -3.3},
    ]
    return LinearModel(
        Features(),
        "polarity",
        create_df(spark, terms, "term string, idf double, weight double"),
        0.1,
    )


@pytest.fixture
def carried(setting, monkeypatch):
    """Disable automatic broadcast joins and record the pass-through columns shuffled by each scoring call."""
    shuffled_columns = []
    original_parts_by_text = LinearModel._parts_by_text

    def record_columns(self, texts):
        shuffled_columns.append(set(texts.select("row.*").columns))
        return original_parts_by_text(self, texts)

    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(LinearModel, "_parts_by_text", record_columns)
    return shuffled_columns


@pytest.fixture
def lines(spark, tmp_path):
    # Synthetic status payload.
    payload = json.dumps({"id": 1, "text": "sad covid19", "lang": "en"})
    write_table(
        tmp_path,
        "status_lines",
        [{"line_id": 1, "fetched_at": at(hours=1), "payload": payload}],
    )
    return lines_as_messages(stream_input(spark, str(tmp_path), "status_lines"))


@pytest.mark.parametrize("weighting", WEIGHTINGS)
def test_scores_match_broadcast_without_per_term_join(
    spark, model, setting, monkeypatch, weighting
):
    texts = [
        (1, "Sad sad\tglad 😷"),
        (2, None),
        (3, " "),
        (4, "unknown"),
        (None, "glad"),
        (5, "sad"),
        (5, "sad"),
    ]
    rows = [
        {"row_id": row_id, "text": text, "seen": {"times": [at(hours=1), None]}}
        for row_id, text in texts
    ]
    docs = create_df(
        spark, rows, "row_id bigint, text string, seen struct<times: array<timestamp>>"
    )

    def collect_scores(df):
        return records(
            replace(model, features=Features(weighting)).score(df).orderBy("row_id")
        )

    broadcast_scores = (
        collect_scores(docs),
        collect_scores(docs.filter("row_id = 4")),
        [],
    )
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.delattr(LookupTable, "attach")
    assert (
        collect_scores(docs),
        collect_scores(docs.filter("row_id = 4")),
        collect_scores(docs.limit(0)),
    ) == broadcast_scores


def test_raw_and_clean_scoring_each_shuffle_one_text_column(
    spark, model, carried, folder
):
    post = {"row_id": 1, "text": "#glad", "sentiment_category": "positive"}
    posts_df = create_df(spark, [post], schemas.TABLE_SCHEMAS["labelled_posts"])
    assert [
        row["flipped"]
        for row in records(scoring.score_raw_and_clean(posts_df, model, folder))
    ] == [True]
    assert [columns & {"text", "raw_text"} for columns in carried] == [
        {"text"},
        {"raw_text"},
    ]


def test_rescoring_prunes_text_column_before_shuffle(spark, model, carried, folder):
    versions = [(1, "glad"), (1, "sad"), (2, None)]
    posts = [
        {"post_id": post_id, "arrived_at": at(hours=n), "text": text}
        for n, (post_id, text) in enumerate(versions)
    ]
    rescored_df = scoring.rescore_posts(
        create_df(spark, posts, schemas.TABLE_SCHEMAS["posts"]), model, folder
    ).orderBy("post_id")
    assert [row["new_sentiment"] for row in records(rescored_df)] == ["Negative", None]
    assert carried == [{"post_id", "old_polarity", "has_text"}]


def test_model_comparison_prunes_text_column_before_shuffle(spark, carried):
    corpus = create_df(spark, make_small_corpus(), schemas.CORPUS)
    comparison_df = training.compare_candidates(
        corpus, {"logistic": DEFAULT_CANDIDATES["logistic"]}
    )
    assert sum(row["n"] for row in records(comparison_df)) == corpus.count()
    assert carried == [{"row_id", "label", "split"}]


def test_scoring_plan_has_no_redundant_aggregate(spark, model, carried, capsys):
    model.score(
        create_df(spark, [{"row_id": 1, "text": "sad"}], "row_id bigint, text string")
    ).explain()
    assert carried and "Aggregate" not in capsys.readouterr().out
