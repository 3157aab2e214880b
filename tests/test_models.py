"""Tests comparing the classifiers with brute-force reference implementations on a small synthetic corpus."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from moodwire import schemas
from moodwire.jobs.training import hold_out_and_score, train_and_compare
from moodwire.models import forest, kernels, solver, trees
from moodwire.models.blocks import to_sparse_block
from moodwire.models.forest import Forest
from moodwire.models.linear import Logistic
from moodwire.models.matrix import Features, group_problems_by_size, build_term_matrix
from moodwire.models.objective import INTERCEPT_INDEX, Objective
from moodwire.models.search import (
    CASED_TFIDF,
    DEFAULT_CANDIDATES,
    GRIDS,
    Candidate,
    score_out_of_fold,
)
from moodwire.models.solver import (
    BLOCK_ENTRIES_SETTING,
    TOLERANCES,
    ConvergenceError,
    fit_weights,
)
from moodwire.models.svm import KERNELS, SupportVectorClassifier
from moodwire.operators.corpus import with_folds, with_label
from moodwire.operators.terms import Tokenizer
from tests import brute_force
from tests.brute_force import (
    Vectorizer,
    get_signed_labels,
    make_small_corpus,
    get_texts,
)
from tests.helpers import create_df, records

ROWS = make_small_corpus()
SMALL_FOREST = Forest(trees=8, max_depth=3)
CANDIDATES_BY_MODEL = {
    "logistic": Candidate(
        Features("counts", Tokenizer(stemmed=True, drop_stop_words=True)), Logistic()
    ),
    "svm": Candidate(CASED_TFIDF, SupportVectorClassifier("rbf")),
    "forest": Candidate(CASED_TFIDF, SMALL_FOREST),
}


@pytest.fixture(scope="module")
def examples(spark):
    return with_label(create_df(spark, ROWS, schemas.CORPUS))


def collect_scores(model, docs):
    return np.array(
        [row[model.score_name] for row in records(model.score(docs).orderBy("row_id"))]
    )


def to_dense_matrix(rows, num_features):
    matrix = np.zeros((len(rows), num_features))
    for row_index, row in enumerate(rows):
        matrix[row_index, row["indices"]] = row["values"]
    return matrix


def objective_gap(model, weighting, penalty, c):
    vectorizer = Vectorizer(get_texts(ROWS), weighting=weighting)
    x = vectorizer.matrix(get_texts(ROWS))
    y = get_signed_labels(ROWS)
    weights = {row["term"]: row["weight"] for row in records(model.weight_table())}
    fitted_params = (
        np.array([weights[term] for term in vectorizer.terms]),
        weights[None],
    )
    optimal_params = brute_force.solve_logistic_regression(x, y, penalty, c, steps=5000)
    actual_loss, optimal_loss = (
        brute_force.objective(x, y, *params, penalty=penalty, c=c)
        for params in (fitted_params, optimal_params)
    )
    return actual_loss / optimal_loss - 1


@pytest.mark.parametrize("weighting", ["tfidf", "counts"])
def test_each_fold_matrix_is_fitted_on_its_training_rows(examples, weighting):
    folds_df = with_folds(examples, 3)
    fold_by_row_id = {row["row_id"]: row["fold"] for row in records(folds_df)}
    matrix = build_term_matrix(
        folds_df, [Tokenizer(), Tokenizer(lowercase=False)], 3
    ).weighted(weighting)
    matrix_rows = records(matrix.rows.orderBy("row_id"))
    for problem, shape in matrix.shapes.items():
        train_rows = [
            row for row in ROWS if fold_by_row_id[row["row_id"]] != problem % 3
        ]
        expected = Vectorizer(get_texts(train_rows), problem < 3, weighting).matrix(
            get_texts(ROWS)
        )
        problem_rows = [row for row in matrix_rows if row["problem"] == problem]
        assert shape == (len(train_rows), expected.shape[1])
        assert [row["row_id"] for row in problem_rows if not row["held_out"]] == [
            row["row_id"] for row in train_rows
        ]
        np.testing.assert_allclose(
            to_dense_matrix(problem_rows, shape.width), expected, atol=1e-12
        )


@pytest.mark.parametrize(
    ("weighting", "penalty", "c"),
    [("tfidf", "l2", 1), ("counts", "l2", 100), ("tfidf", "l1", 10)],
)
def test_logistic_regression_converges_to_optimum(examples, weighting, penalty, c):
    model = Candidate(Features(weighting), Logistic(penalty, c)).fit(examples)
    assert abs(objective_gap(model, weighting, penalty, c)) < 1e-4


@pytest.mark.parametrize(
    "block_entries", [10**6, 400], ids=["one block", "several blocks"]
)
def test_objectives_converge_within_tolerance_regardless_of_block_size(
    examples, setting, block_entries
):
    setting(BLOCK_ENTRIES_SETTING, block_entries)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    objectives = [
        Objective("logistic", "l2", 1),
        Objective("logistic", "l1", 1),
        Objective("hinge", "l2", 10),
    ]
    matrix = build_term_matrix(examples, [Tokenizer()]).stored().weighted("tfidf")
    x = Vectorizer(get_texts(ROWS)).matrix(get_texts(ROWS))
    y = get_signed_labels(ROWS)
    fitted_weights = np.zeros((len(objectives), x.shape[1] + 1))
    for row in records(fit_weights(matrix, objectives)):
        fitted_weights[row["setting"], row["index"]] = row["weight"]
    for objective, weights in zip(objectives, fitted_weights):
        actual_loss = brute_force.objective(
            x, y, weights[:INTERCEPT_INDEX], weights[INTERCEPT_INDEX], *objective
        )
        assert actual_loss * (
            1 - TOLERANCES[objective[:2]]
        ) <= brute_force.compute_optimal_objective(x, y, *objective), objective


def test_fit_raises_convergence_error_after_max_rounds(examples, setting, monkeypatch):
    setting(BLOCK_ENTRIES_SETTING, 400)
    monkeypatch.setattr(solver, "MAX_ROUNDS", 1)
    with pytest.raises(ConvergenceError):
        DEFAULT_CANDIDATES["svm"].fit(examples)


def test_problems_are_grouped_by_size_limit():
    assert list(group_problems_by_size({0: 4, 1: 5, 2: 20, 3: 1, 4: 9}, 10)) == [
        [0, 1],
        [2],
        [3, 4],
    ]


@pytest.fixture(scope="module")
def svm_margins(examples):
    """Map each kernel to its fitted margins and the reference margins from an exact kernel SVM."""
    x = Vectorizer(get_texts(ROWS), lowercase=False).matrix(get_texts(ROWS))

    def compute_margins(kernel):
        gram = brute_force.kernel_matrix(kernel, 1 / (x.shape[1] * x.var()), x, x)
        duals, intercept = brute_force.solve_svm_dual(gram, get_signed_labels(ROWS))
        model = Candidate(CASED_TFIDF, SupportVectorClassifier(kernel)).fit(examples)
        return collect_scores(model, examples), gram @ duals + intercept

    return {kernel: compute_margins(kernel) for kernel in KERNELS}


@pytest.mark.parametrize("kernel", KERNELS)
def test_svm_margins_approximate_exact_kernel_svm(svm_margins, kernel):
    actual, expected = svm_margins[kernel]
    assert np.abs(actual - expected).mean() < 0.03


@pytest.mark.parametrize("kernel", KERNELS)
def test_svm_predictions_agree_with_exact_kernel_svm(svm_margins, kernel):
    actual, expected = svm_margins[kernel]
    assert np.mean((actual > 0) == (expected > 0)) >= 0.98


def test_linear_svm_fit_is_within_one_percent_of_optimum(examples):
    vectorizer = Vectorizer(get_texts(ROWS), lowercase=False)
    x = vectorizer.matrix(get_texts(ROWS))
    y = get_signed_labels(ROWS)
    duals, intercept = brute_force.solve_svm_dual(x @ x.T, y)
    weights = {
        row["term"]: row["weight"]
        for row in records(DEFAULT_CANDIDATES["svm"].fit(examples).weight_table())
    }
    fitted_weights = np.array([weights[term] for term in vectorizer.terms])
    actual_loss = brute_force.objective(x, y, fitted_weights, weights[None], "hinge")
    assert actual_loss == pytest.approx(
        brute_force.objective(x, y, x.T @ duals, intercept, "hinge"), rel=0.01
    )


def approximate_kernel_matrix(kernel_map, x):
    table = pa.table(
        {
            "indices": [np.flatnonzero(row) for row in x],
            "values": [row[row != 0] for row in x],
        }
    )
    row_indices, feature_indices, values = kernel_map.entries(to_sparse_block(table))
    features, column_indices = np.unique(feature_indices, return_inverse=True)
    feature_matrix = np.zeros((len(x), len(features)))
    feature_matrix[row_indices, column_indices] = values
    return feature_matrix @ feature_matrix.T


@pytest.mark.parametrize("weighting", ["tfidf", "counts"])
def test_polynomial_kernel_map_is_exact_for_identical_texts_or_at_most_two_shared_terms(
    weighting,
):
    x = Vectorizer(get_texts(ROWS), weighting=weighting).matrix(get_texts(ROWS))
    actual = approximate_kernel_matrix(
        kernels.KernelMap("poly", 0.7, range(x.shape[1])), x
    )
    exact_mask = (np.sign(x) @ np.sign(x).T <= 2) | (x[:, None] == x).all(axis=2)
    np.testing.assert_allclose(
        actual[exact_mask],
        brute_force.kernel_matrix("poly", 0.7, x, x)[exact_mask],
        atol=1e-9,
    )


def test_rbf_kernel_map_is_exact_for_identical_texts_and_has_third_order_error():
    x = Vectorizer(get_texts(ROWS)).matrix(get_texts(ROWS))
    actual = approximate_kernel_matrix(
        kernels.KernelMap("rbf", 0.7, range(x.shape[1])), x
    )
    exact = brute_force.kernel_matrix("rbf", 0.7, x, x)
    scaled_dots = 1.4 * x @ x.T
    np.testing.assert_allclose(actual[(x[:, None] == x).all(axis=2)], 1)
    assert np.all(actual <= exact + 1e-9) and np.all(
        actual
        >= exact * np.exp(-scaled_dots) * (1 + scaled_dots + scaled_dots**2 / 2) - 1e-9
    )


def test_kernel_map_includes_all_terms_of_long_text():
    x = np.vstack([np.linspace(0.01, 1, 400), np.eye(400)])
    actual = approximate_kernel_matrix(kernels.KernelMap("poly", 1, [0]), x)
    np.testing.assert_allclose(actual[0], brute_force.kernel_matrix("poly", 1, x, x)[0])


def test_forest_trained_in_batches_matches_single_pass(examples, monkeypatch):
    candidate = Candidate(Features(), Forest(trees=5, max_depth=2))
    single_pass_scores = collect_scores(candidate.fit(examples), examples)
    monkeypatch.setattr(forest, "MAX_NODES", 12)
    batched_model = candidate.fit(examples)
    assert batched_model.nodes.select("grove").distinct().count() == 2
    assert list(collect_scores(batched_model, examples)) == list(single_pass_scores)


def test_forest_splits_minimize_impurity_over_candidate_terms(examples):
    model = Candidate(Features("counts"), SMALL_FOREST).fit(examples.repartition(5))
    nodes = records(model.nodes.orderBy("node"))
    x = Vectorizer(get_texts(ROWS), weighting="counts").matrix(get_texts(ROWS))
    labels = get_signed_labels(ROWS) > 0
    hashes = (
        examples.orderBy("row_id")
        .selectExpr("xxhash64(row_id)")
        .toArrow()[0]
        .to_numpy()
    )
    bootstrap_counts = trees.bootstrap(
        hashes, range(SMALL_FOREST.trees), SMALL_FOREST.seed
    ).astype(int)

    def compute_impurity(sample_weights, *masks):
        class_counts = [
            (sample_weights[mask & ~labels].sum(), sample_weights[mask & labels].sum())
            for mask in masks
        ]
        return sum(n0 * n1 / max(n0 + n1, 1) for n0, n1 in class_counts)

    expected_polarity = np.zeros(len(x))
    for tree, sample_weights in enumerate(bootstrap_counts):
        node_ids = np.full(len(x), tree)
        for depth in range(1, SMALL_FOREST.max_depth + 1):
            candidate_terms = trees.sample_candidate_terms(
                range(SMALL_FOREST.trees), x.shape[1], depth, SMALL_FOREST.seed
            )[tree]
            child_by_parent = {
                node["parent"]: node for node in nodes if node["depth"] == depth
            }
            for parent in set(node_ids):
                in_parent, in_child = node_ids == parent, np.zeros(len(x), bool)
                if parent in child_by_parent:
                    child = child_by_parent[parent]
                    assert child["index"] in candidate_terms
                    in_child = in_parent & (
                        x[:, child["index"]]
                        >= 2 ** ((child["cut"] + 1) / trees.BINS_PER_DOUBLING)
                    )
                    node_ids[in_child] = child["node"]
                candidate_splits = (
                    x[:, term] > count for term in candidate_terms for count in range(9)
                )
                min_impurity = min(
                    compute_impurity(
                        sample_weights, in_parent & mask, in_parent & ~mask
                    )
                    for mask in candidate_splits
                )
                assert compute_impurity(
                    sample_weights, in_child, in_parent & ~in_child
                ) == pytest.approx(min_impurity)
        expected_polarity += [
            np.average(
                labels[node_ids == leaf], weights=sample_weights[node_ids == leaf]
            )
            / len(bootstrap_counts)
            for leaf in node_ids
        ]
    np.testing.assert_allclose(collect_scores(model, examples), expected_polarity)


def test_bootstrap_draws_are_poisson_and_independent_between_trees():
    bootstrap_counts = trees.bootstrap(
        np.random.default_rng(0).integers(-(2**63), 2**63, 50_000), range(4), seed=1
    )
    np.testing.assert_allclose(bootstrap_counts.mean(axis=1), 1, atol=0.03)
    np.testing.assert_allclose(np.cov(bootstrap_counts), np.eye(4), atol=0.04)


def test_batched_candidate_scores_match_individual_fits(examples):
    tolerances = {
        Candidate(CASED_TFIDF, Logistic("l1", 10)): 0.01,
        CANDIDATES_BY_MODEL["logistic"]: 0.002,
        Candidate(CASED_TFIDF, SupportVectorClassifier("poly")): 0.03,
        Candidate(CASED_TFIDF, Forest(trees=3, max_depth=2)): 1e-12,
    }
    other_candidates = [
        DEFAULT_CANDIDATES["logistic"],
        DEFAULT_CANDIDATES["svm"],
        Candidate(Features(), SMALL_FOREST),
    ]
    batched_rows = records(
        score_out_of_fold(examples, [*tolerances, *other_candidates], folds=3).orderBy(
            "row_id"
        )
    )
    assert len(batched_rows) == len(ROWS) * (len(tolerances) + len(other_candidates))
    folds_df = with_folds(examples, 3)
    for candidate_index, (candidate, tolerance) in enumerate(tolerances.items()):
        individual_scores = collect_scores(
            candidate.fit(folds_df.filter("fold != 1")), folds_df.filter("fold = 1")
        )
        batched_scores = [
            row["score"]
            for row in batched_rows
            if (row["candidate"], row["fold"]) == (candidate_index, 1)
        ]
        assert np.abs(individual_scores - batched_scores).mean() < tolerance, candidate


def test_held_out_rows_do_not_leak_into_training(spark, examples):
    before = records(
        hold_out_and_score(examples, DEFAULT_CANDIDATES["logistic"]).orderBy("row_id")
    )
    modified_rows = [
        (
            row
            if scored["split"] == "train"
            else {**row, "text": "sad novel", "sentiment_category": "positive"}
        )
        for row, scored in zip(ROWS, before)
    ]
    after = records(
        hold_out_and_score(
            create_df(spark, modified_rows, schemas.CORPUS),
            DEFAULT_CANDIDATES["logistic"],
        ).orderBy("row_id")
    )
    old_scores, new_scores = (
        [row["polarity"] for row in rows if row["split"] == "train"]
        for rows in (before, after)
    )
    assert new_scores == pytest.approx(old_scores, abs=1e-8)


@pytest.mark.parametrize("family", CANDIDATES_BY_MODEL)
@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, "negative"), (" ", "negative"), ("", "positive")],
        [("glad", "positive"), ("glad", None)],
    ],
    ids=["no rows", "no terms", "one label"],
)
def test_degenerate_corpus_produces_finite_scores(spark, examples, family, rows):
    corpus = [
        {"row_id": n, "text": text, "sentiment_category": category}
        for n, (text, category) in enumerate(rows)
    ]
    model = CANDIDATES_BY_MODEL[family].fit(
        with_label(create_df(spark, corpus, schemas.CORPUS))
    )
    assert np.isfinite(collect_scores(model, examples)).all()


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (Logistic, ["l3"]),
        (Logistic, ["l2", 0]),
        (SupportVectorClassifier, ["sigmoid"]),
        (Forest, [0]),
        (Features, ["binary"]),
    ],
)
def test_invalid_hyperparameters_raise_value_error(kind, settings):
    with pytest.raises(ValueError):
        kind(*settings)


def test_search_grids_have_distinct_candidates():
    assert {family: len(set(grid)) for family, grid in GRIDS.items()} == {
        "logistic": 48,
        "svm": 72,
        "forest": 72,
    }
