"""Tests for the named model queries on the sample tables, checked against exact optima or held-out accuracy."""

import json
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from moodwire import schemas
from moodwire.jobs.promotion import retrain_and_promote
from moodwire.models.matrix import build_term_matrix
from moodwire.models.objective import INTERCEPT_INDEX, Objective
from moodwire.models.solver import fit_weights
from moodwire.operators.corpus import with_label
from moodwire.operators.terms import Tokenizer
from moodwire.plans import corpus as corpus_plans
from moodwire.plans import corpus_sql, ingest_sql, models, shared_sql, streams
from moodwire.sources.tables import read_input
from tests import brute_force
from tests.brute_force import (
    Vectorizer,
    compute_accuracy,
    compute_auc,
    fit_logistic_scorer,
    get_signed_labels,
    get_texts,
)
from tests.helpers import assert_same_rows, create_df, read_table, records, run_sql

KEYWORD = re.compile(r"\bcovid19\b", re.ASCII | re.IGNORECASE)


@pytest.fixture(scope="module")
def corpus(sample_dir):
    return read_table(sample_dir, "training_corpus")


@pytest.fixture(scope="module")
def polarities(corpus):
    """Return a reference text scorer using the exact logistic regression optimum for the full corpus."""
    return fit_logistic_scorer(corpus)


@pytest.fixture(scope="module")
def tracked_lines(sample_dir):
    return [
        row
        for row in run_sql(ingest_sql.READ_LANDED_STATUSES, sample_dir).to_pylist()
        if is_tracked(row)
    ]


def is_tracked(status):
    return status["lang"] == "en" and KEYWORD.search(status["text"] or "")


def collect_by_key(df, key):
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def held_out(rows):
    return [row for row in rows if row["split"] == "test"]


@pytest.mark.parametrize(
    ("query", "penalty"),
    [(models.logistic_term_weights, "l2"), (models.sparse_logistic_terms, "l1")],
)
def test_term_weights_minimize_objective(spark, sample_dir, corpus, query, penalty):
    actual = collect_by_key(query(spark, sample_dir), "term")
    intercept = actual.pop(None)["weight"]
    vectorizer = Vectorizer(get_texts(corpus))
    x = vectorizer.matrix(get_texts(corpus))
    y = get_signed_labels(corpus)
    weights = np.array(
        [actual[term]["weight"] if term in actual else 0 for term in vectorizer.terms]
    )
    optimal_loss = brute_force.objective(
        x, y, *brute_force.solve_logistic_regression(x, y, penalty), penalty=penalty
    )
    assert brute_force.objective(
        x, y, weights, intercept, penalty=penalty
    ) == pytest.approx(optimal_loss, rel=1e-5)
    assert all(
        row["doc_freq"] == vectorizer.doc_freq[term] for term, row in actual.items()
    )
    assert (
        len(actual) == len(weights)
        if penalty == "l2"
        else len(actual) < len(weights) / 10
    )


def test_logistic_scores_match_reference_fit_on_training_split(
    spark, sample_dir, corpus
):
    actual = collect_by_key(models.logistic_scores(spark, sample_dir), "row_id")
    splits = collect_by_key(
        corpus_plans.train_test_assignment(spark, sample_dir), "row_id"
    )
    assert {key: row["split"] for key, row in actual.items()} == {
        key: row["split"] for key, row in splits.items()
    }
    expected = fit_logistic_scorer(
        [row for row in corpus if actual[row["row_id"]]["split"] == "train"]
    )(get_texts(corpus))
    np.testing.assert_allclose(
        [actual[row["row_id"]]["polarity"] for row in corpus], expected, atol=2e-3
    )
    assert compute_accuracy(held_out(actual.values())) >= 0.72


@pytest.mark.parametrize(
    ("query", "score", "least_accuracy", "least_area"),
    [
        (models.linear_svm_scores, "margin", 0.72, 0.8),
        (models.rbf_svm_scores, "margin", 0.72, 0.8),
        (models.polynomial_svm_scores, "margin", 0.5, 0.7),
        (models.forest_scores, "polarity", 0.65, 0.8),
    ],
)
def test_held_out_accuracy_and_auc_meet_thresholds(
    spark, sample_dir, corpus, query, score, least_accuracy, least_area
):
    actual = collect_by_key(query(spark, sample_dir), "row_id")
    assert len(actual) == len(corpus)
    assert compute_accuracy(held_out(actual.values())) >= least_accuracy
    assert compute_auc(held_out(actual.values()), score) >= least_area
    assert len({(row["text"], actual[row["row_id"]][score]) for row in corpus}) == len(
        set(get_texts(corpus))
    )


def test_polynomial_svm_beats_majority_class_baseline(spark, data_root):
    test_rows = held_out(
        records(models.polynomial_svm_scores(spark, str(data_root / "sf0.1")))
    )
    assert (
        compute_accuracy(test_rows)
        >= max(Counter(row["label"] for row in test_rows).values()) / len(test_rows)
        + 0.07
    )


def test_batched_hinge_fits_are_within_one_percent_of_optimum(
    spark, sample_dir, corpus
):
    objectives = [Objective("hinge", "l2", c) for c in (1, 10, 100)]
    examples = with_label(read_input(spark, sample_dir, "training_corpus"))
    matrix = build_term_matrix(
        examples, [Tokenizer(lowercase=False), Tokenizer()]
    ).weighted("tfidf")
    x = Vectorizer(get_texts(corpus), lowercase=False).matrix(get_texts(corpus))
    y = get_signed_labels(corpus)
    fitted_weights = np.zeros((len(objectives), x.shape[1] + 1))
    for row in records(fit_weights(matrix, objectives).filter("problem = 0")):
        fitted_weights[row["setting"], row["index"]] = row["weight"]
    for objective, weights in zip(objectives, fitted_weights):
        actual_loss = brute_force.objective(
            x, y, weights[:INTERCEPT_INDEX], weights[INTERCEPT_INDEX], *objective
        )
        assert actual_loss == pytest.approx(
            brute_force.compute_optimal_objective(x, y, *objective), rel=0.01
        )


def test_cross_validated_scores_are_out_of_fold(spark, sample_dir, corpus):
    actual = collect_by_key(models.cross_validated_scores(spark, sample_dir), "row_id")
    folds = collect_by_key(corpus_plans.stratified_folds(spark, sample_dir), "row_id")
    assert {key: row["fold"] for key, row in actual.items()} == {
        key: row["fold"] for key, row in folds.items()
    }
    validation_rows, train_rows = (
        [row for row in corpus if (actual[row["row_id"]]["fold"] == 2) == is_held_out]
        for is_held_out in (True, False)
    )
    expected = fit_logistic_scorer(train_rows, "counts")(get_texts(validation_rows))
    assert (
        np.quantile(
            np.abs(
                [actual[row["row_id"]]["polarity"] for row in validation_rows]
                - expected
            ),
            0.99,
        )
        < 0.02
    )
    assert compute_accuracy(actual.values()) >= 0.72


@pytest.mark.slow
@pytest.mark.parametrize(
    ("query", "candidates", "least_accuracy"),
    [
        (models.logistic_grid_search, 48, 0.72),
        (models.svm_grid_search, 72, 0.72),
        (models.forest_grid_search, 72, 0.65),
    ],
)
def test_grid_search_evaluates_only_best_candidate_on_test_split(
    spark, sample_dir, corpus, query, candidates, least_accuracy
):
    rows = records(query(spark, sample_dir))
    (best,) = (row for row in rows if row["is_best"])
    assert len({tuple(row.values())[:5] for row in rows}) == len(rows) == candidates
    assert (
        best["cv_accuracy"] == max(row["cv_accuracy"] for row in rows) >= least_accuracy
    )
    assert best["test_accuracy"] >= least_accuracy
    for row in rows:
        assert (row["corpus_rows"], len(row["fold_accuracies"])) == (len(corpus), 5)
        assert row["cv_accuracy"] == pytest.approx(np.mean(row["fold_accuracies"]))
        assert (row["test_accuracy"] is not None) == row["is_best"]


@pytest.mark.slow
def test_full_search_compares_best_model_per_family(spark, data_root):
    actual = collect_by_key(
        models.train_and_compare_models_job(spark, str(data_root / "sf0.001")), "family"
    )
    assert {family: row["candidates"] for family, row in actual.items()} == {
        "logistic": 48,
        "svm": 72,
        "forest": 72,
    }
    assert {row["corpus_rows"] for row in actual.values()} == {
        len(read_table(data_root / "sf0.001", "training_corpus"))
    }
    assert all(
        0.5 < row["cv_accuracy"] <= 1 and 0 < row["test_accuracy"] <= 1
        for row in actual.values()
    )


def test_calibration_bands_cover_all_labelled_posts(spark, sample_dir, polarities):
    labels = {"negative", "very negative", "neutral", "positive", "very positive"}
    posts = [
        row
        for row in read_table(sample_dir, "labelled_posts")
        if row["sentiment_category"] in labels
    ]
    posts = [row for row in posts if row["text"] is not None]
    actual = collect_by_key(models.polarity_calibration(spark, sample_dir), "band")
    expected_counts = np.bincount(
        (10 * polarities(get_texts(posts))).astype(int), minlength=10
    )
    np.testing.assert_allclose(
        [actual[band]["n"] for band in range(10)], expected_counts, atol=2
    )
    for category, count in Counter(
        row["sentiment_category"].removeprefix("very ") for row in posts
    ).items():
        assert sum(row[f"n_{category}"] for row in actual.values()) == count
    for band, row in actual.items():
        assert (
            row["total_rows"] == len(posts)
            and int(10 * (row["mean_polarity"] or band / 10 + 0.05)) == band
        )


def test_only_a_better_model_is_promoted(spark, folder):
    corpus = create_df(spark, brute_force.make_small_corpus(), schemas.CORPUS)
    slang = [("bummer", "very negative"), ("stoked", "positive")] * 40
    posts = [
        {"row_id": n, "text": text, "sentiment_category": label}
        for n, (text, label) in enumerate(slang)
    ]
    first_run, second_run = (
        records(
            retrain_and_promote(corpus, create_df(spark, posts, schemas.CORPUS), folder)
        )
        for _ in "12"
    )
    assert len(first_run) == len(posts) and all(row["promoted"] for row in first_run)
    assert all(
        row["served_polarity"] == row["new_polarity"] != row["old_polarity"]
        for row in first_run
    )
    assert not any(row["promoted"] for row in second_run)
    assert {row["served_polarity"] for row in second_run} == {
        row["new_polarity"] for row in first_run
    }


def test_model_comparison_metrics_are_consistent(spark, sample_dir, corpus):
    rows = records(models.model_comparison(spark, sample_dir))
    splits = records(corpus_plans.train_test_assignment(spark, sample_dir))
    expected_counts = Counter((row["split"], row["label"]) for row in splits)
    assert len({(row["model"], row["split"]) for row in rows}) == len(rows) == 6
    for row in rows:
        class_counts = [
            row[f"right_{label}"] + row[f"wrong_{label}"] for label in (0, 1)
        ]
        assert class_counts == [
            expected_counts[row["split"], label] for label in (0, 1)
        ]
        assert (row["corpus_rows"], row["n"]) == (len(corpus), sum(class_counts))
        assert row["accuracy"] == (row["right_0"] + row["right_1"]) / row["n"]
        assert row["accuracy"] > row["majority_share"] == max(class_counts) / row["n"]


def test_corpus_to_model_job_trains_from_raw_records(spark, sample_dir):
    rows = records(models.corpus_to_model_job(spark, sample_dir))
    cleaned_rows = run_sql(corpus_sql.CLEAN_CORPUS_JOB, sample_dir).to_pylist()
    expected = {
        (row["record_id"], row["text"], row["sentiment_category"] == "negative")
        for row in cleaned_rows
    }
    assert {(row["record_id"], row["text"], row["label"]) for row in rows} == expected
    assert all(row["prediction"] == (row["polarity"] > 0.5) for row in rows)
    assert compute_accuracy(held_out(rows)) >= 0.68


def test_rescoring_uses_latest_version_of_each_post(spark, sample_dir, polarities):
    actual = collect_by_key(models.rescore_post_archive(spark, sample_dir), "post_id")
    latest = {
        row["post_id"]: row
        for row in sorted(
            read_table(sample_dir, "posts"), key=lambda row: row["arrived_at"]
        )
    }
    assert actual.keys() == latest.keys()
    for post, expected in zip(latest.values(), polarities(get_texts(latest.values()))):
        row = actual[post["post_id"]]
        assert repr(row["old_polarity"]) == repr(post["polarity"])
        assert row["new_polarity"] == (
            None if post["text"] is None else pytest.approx(expected, abs=2e-3)
        )
        assert (row["new_sentiment"] is None) == (post["text"] is None)


def test_raw_and_clean_text_are_scored_by_the_same_model(spark, sample_dir, polarities):
    actual = collect_by_key(
        models.raw_versus_clean_scoring(spark, sample_dir), "row_id"
    )
    raw = {
        row["row_id"]: row["text"] for row in read_table(sample_dir, "labelled_posts")
    }
    clean = {
        row["row_id"]: row["text"]
        for row in run_sql(corpus_sql.PREPARE_LABELLED_POSTS, sample_dir).to_pylist()
    }
    assert actual.keys() == clean.keys()
    for column, texts in (("raw_polarity", raw), ("clean_polarity", clean)):
        expected = polarities([texts[key] for key in actual])
        np.testing.assert_allclose(
            [row[column] for row in actual.values()], expected, atol=2e-3
        )
    for row in actual.values():
        assert row["flipped"] == (
            (row["raw_polarity"] > 0.5) != (row["clean_polarity"] > 0.5)
        )


def test_producer_publishes_all_tracked_lines_with_scores(
    spark, sample_dir, tracked_lines, polarities
):
    actual = collect_by_key(
        streams.score_and_publish_statuses_job(spark, sample_dir), "line_id"
    )
    payloads = {
        row["line_id"]: row["payload"] for row in read_table(sample_dir, "status_lines")
    }
    assert len(actual) == len(tracked_lines)
    for line, expected_polarity in zip(
        tracked_lines, polarities(get_texts(tracked_lines))
    ):
        status = json.loads(payloads[line["line_id"]])
        assert actual[line["line_id"]] == {
            "line_id": line["line_id"],
            "text": status["text"],
            "created_at": line["created_at"] and str(line["created_at"]),
            "fetched_at": line["fetched_at"].isoformat(),
            "geo": status["geo"] and status["geo"]["coordinates"],
            "coordinates": status["coordinates"],
            "hashtags": line["hashtags"],
            "user_location": line["user_location"],
            "polarity": pytest.approx(expected_polarity, abs=2e-3),
        }


def test_end_to_end_dashboard_counts_match_tracked_lines(
    spark, sample_dir, tracked_lines, polarities
):
    rows = records(streams.statuses_to_dashboard_job(spark, sample_dir))
    assert {row.pop("total_posts") for row in rows} == {len(tracked_lines)}
    keyword_filter = shared_sql.contains_keyword("'covid19'")
    posts_sql = f"""(
        SELECT *, NULL::DOUBLE AS polarity FROM ({ingest_sql.READ_LANDED_STATUSES}) WHERE lang = 'en' AND {keyword_filter}
    )"""
    leaderboard_sql = shared_sql.leaders(
        f"(SELECT topic, item, count(*) AS n FROM {shared_sql.items(posts_sql)} GROUP BY ALL)"
    )
    non_sentiment_rows = [row for row in rows if row["topic"] != "sentiment_counts"]
    assert_same_rows(
        non_sentiment_rows, run_sql(leaderboard_sql, sample_dir).to_pylist()
    )

    sentiment_counts = {
        row["item"]: row["n"] for row in rows if row["topic"] == "sentiment_counts"
    }
    expected = polarities(get_texts(tracked_lines))
    assert sum(sentiment_counts.values()) == len(tracked_lines)
    assert (
        (expected > 0.502).sum()
        <= sentiment_counts["Negative"]
        <= (expected > 0.498).sum()
    )


def test_streaming_scores_match_batch_reference(spark, sample_dir, polarities):
    actual = collect_by_key(
        streams.stream_scored_sentiment(spark, sample_dir), "hour_start"
    )
    statuses = [row for row in read_table(sample_dir, "statuses") if is_tracked(row)]
    polarities_by_hour = defaultdict(list)
    for status, polarity in zip(statuses, polarities(get_texts(statuses))):
        polarities_by_hour[
            status["fetched_at"].replace(minute=0, second=0, microsecond=0)
        ].append(polarity)
    assert actual.keys() == polarities_by_hour.keys()
    for hour, row in actual.items():
        expected = np.array(polarities_by_hour[hour])
        assert (
            row["n"]
            == len(expected)
            == row["n_negative"] + row["n_positive"] + row["n_neutral"]
        )
        assert (expected > 0.502).sum() <= row["n_negative"] <= (expected > 0.498).sum()
        assert row["mean_polarity"] == pytest.approx(expected.mean(), abs=2e-3)
