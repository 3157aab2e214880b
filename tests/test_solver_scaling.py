"""Tests for solver convergence and resource usage when the training data spans many blocks."""

import numpy as np
import pytest

from moodwire.models import block_solver, solver
from moodwire.models.kernels import KernelMap
from moodwire.models.matrix import Matrix, MatrixShape
from moodwire.models.objective import Objective
from moodwire.models.placement import placed
from moodwire.sources.folders import Folder, scratch_path
from tests import brute_force
from tests.helpers import create_df, records

ROW_SCHEMA = "problem int, row_id bigint, label int, held_out boolean, indices array<bigint>, `values` array<double>"


def make_matrix(spark, x, labels):
    sparse_vectors = (
        {"indices": np.flatnonzero(row), "values": row[row != 0]} for row in x
    )
    rows = [
        dict(vector, problem=0, row_id=n, label=int(labels[n]), held_out=False)
        for n, vector in enumerate(sparse_vectors)
    ]
    return Matrix(create_df(spark, rows, ROW_SCHEMA), {0: MatrixShape(*x.shape)})


def test_large_blocks_converge_quickly_on_common_terms(spark, setting, monkeypatch):
    rng = np.random.default_rng(0)
    x = 1.0 * (rng.random((20_000, 10)) < 0.5)
    labels = rng.logistic(size=len(x)) < x @ np.linspace(-0.3, 0.5, 10)
    setting(solver.BLOCK_ENTRIES_SETTING, 70_000)
    monkeypatch.setattr(solver, "MAX_ROUNDS", 20)
    weights = np.zeros(11)
    for row in records(
        solver.fit_weights(
            make_matrix(spark, x, labels), [Objective("logistic", "l2", 1)]
        )
    ):
        weights[row["index"]] = row["weight"]
    residuals = 1 / (1 + np.exp(-x @ weights[:-1] - weights[-1])) - labels
    assert np.abs(
        [*(residuals @ x + weights[:-1]), residuals.sum()]
    ).max() < 5e-4 * len(x)


def test_kernel_features_count_toward_block_size_but_are_not_stored(spark):
    x = np.random.default_rng(0).random((300, 40)) / 5
    with placed(
        make_matrix(spark, x, x[:, 0] > 0.1).rows,
        200_000,
        {0: KernelMap("poly", 1, range(40))},
    ) as placement:
        stored_bytes = placement.parts.selectExpr("sum(length(packed))").first()[0]
        assert placement.blocks == {0: 3} and stored_bytes < 30 * x.size
        assert placement.columns().count() == 3 * (1 + 40 * 40) + len(x)


def test_scratch_space_is_bounded_per_kernel_feature_and_freed_after_fit(
    spark, setting, monkeypatch
):
    rng = np.random.default_rng(0)
    scratch_sizes = []
    original_totals = solver._totals
    x = rng.random((400, 60)) / 5
    scratch = Folder(spark, scratch_path(spark, "rounds"))
    monkeypatch.setattr(
        solver, "scratch_path", lambda _, purpose: scratch.child(f"fit/{purpose}")
    )
    monkeypatch.setattr(
        solver,
        "_totals",
        lambda state: scratch_sizes.append(scratch.size("fit"))
        or original_totals(state),
    )
    setting(solver.BLOCK_ENTRIES_SETTING, 400_000)
    kernel_maps = {0: KernelMap("rbf", 1, range(60))}
    num_blocks = 4
    num_features = 3 * 60 + 60 * 59 // 2
    solver.fit_weights(
        make_matrix(spark, x, x[:, 0] > 0.1),
        [Objective("hinge", "l2", 1)],
        maps=kernel_maps,
    )
    assert (
        len(scratch_sizes) > 1 and max(scratch_sizes) < 100 * num_blocks * num_features
    )
    assert scratch.size("fit") == 0


def test_blocks_converge_quickly_on_near_constant_feature(spark, setting, monkeypatch):
    rng = np.random.default_rng(0)
    is_outlier = rng.random(20_000) < 0.004
    signal = rng.random(20_000) < 0.5
    x = np.column_stack([np.where(is_outlier, 1, 0.6), signal & ~is_outlier])
    labels = is_outlier | (signal ^ (rng.random(20_000) < 0.1))
    setting(solver.BLOCK_ENTRIES_SETTING, 30_000)
    monkeypatch.setattr(solver, "MAX_ROUNDS", 40)
    weights = np.zeros(3)
    for row in records(
        solver.fit_weights(make_matrix(spark, x, labels), [Objective("hinge", "l2", 1)])
    ):
        weights[row["index"]] = row["weight"]
    assert (x[is_outlier] @ weights[:-1] + weights[-1] > 0.5).all()


@pytest.mark.parametrize("offset", [-1e-4, 1e-4])
def test_near_optimal_fit_passes_convergence_check_with_slightly_unbalanced_duals(
    spark, monkeypatch, offset
):
    rng = np.random.default_rng(0)
    x = 1.0 * (rng.random((300, 10)) < 0.3)
    labels = rng.logistic(size=len(x)) < x @ np.linspace(-3, 3, 10)
    optimal_weights, intercept = brute_force.solve_logistic_regression(
        x, 2.0 * labels - 1, "l2", 1, steps=5000
    )

    def fake_minimize(fit, *_):
        weights = np.array(
            [
                intercept + offset + fit.design.centre[1:] @ optimal_weights,
                *optimal_weights,
            ]
        )
        return weights, 1 / (1 + np.exp(fit.design.by_row(weights)))

    monkeypatch.setattr(solver, "minimize", fake_minimize)
    monkeypatch.setattr(solver, "MAX_ROUNDS", 1)
    matrix = make_matrix(spark, x, labels)
    objectives = [Objective("logistic", "l2", 1)]
    assert solver.fit_weights(matrix, objectives).count() == 11
    actual_loss, min_loss = (
        brute_force.objective(x, 2.0 * labels - 1, optimal_weights, intercept + delta)
        for delta in (offset, 0)
    )
    with pytest.raises(solver.ConvergenceError):
        solver.fit_weights(
            matrix,
            objectives,
            {("logistic", "l2"): 0.99 * (1 - min_loss / actual_loss)},
        )


def test_blocks_converge_quickly_on_raw_counts_of_highly_correlated_terms(
    spark, setting, monkeypatch
):
    rng = np.random.default_rng(0)
    x = 1.0 * (
        (rng.random((20_000, 3)) < 0.4).repeat(2, axis=1)
        ^ (rng.random((20_000, 6)) < 0.003)
    )
    labels = rng.logistic(size=len(x)) < x @ [2, -1, 0, -1, 1, -1]
    setting(solver.BLOCK_ENTRIES_SETTING, 40_000)
    monkeypatch.setattr(solver, "MAX_ROUNDS", 30)
    weights = np.zeros(7)
    for row in records(
        solver.fit_weights(
            make_matrix(spark, x, labels), [Objective("logistic", "l2", 1)]
        )
    ):
        weights[row["index"]] = row["weight"]
    residuals = 1 / (1 + np.exp(-x @ weights[:-1] - weights[-1])) - labels
    assert np.abs(
        [*(residuals @ x + weights[:-1]), residuals.sum()]
    ).max() < 2e-4 * len(x)


def test_block_is_packed_per_arrow_batch_without_changing_scores(spark, setting):
    rng = np.random.default_rng(0)
    x = rng.random((100, 300)) * (rng.random((100, 300)) < 0.01)
    matrix_df = make_matrix(spark, x, np.arange(100) % 2).rows
    weights = rng.normal(size=300)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    with placed(matrix_df, 10**6) as placement:
        assert placement.blocks == {0: 1} and placement.parts.count() == 10
    weight_rows = [
        {"setting": 0, "problem": 0, "index": n, "weight": weight}
        for n, weight in enumerate(weights)
    ]
    scored_df = solver.compute_margins(
        matrix_df,
        create_df(
            spark, weight_rows, "setting int, problem int, index bigint, weight double"
        ),
    )
    assert [
        row["score"] for row in records(scored_df.orderBy("row_id"))
    ] == pytest.approx(x @ weights, abs=1e-8)


def test_blocks_converge_quickly_on_l1_fit_with_many_rare_terms(
    spark, setting, monkeypatch
):
    rng = np.random.default_rng(0)
    x = 0.3 * (rng.random((3000, 1000)) < 1 / np.arange(2, 1002))
    labels = rng.logistic(size=len(x)) < x @ rng.normal(0, 12, 1000)
    setting(solver.BLOCK_ENTRIES_SETTING, 3000)
    monkeypatch.setattr(solver, "MAX_ROUNDS", 20)
    weights = np.zeros(1001)
    for row in records(
        solver.fit_weights(
            make_matrix(spark, x, labels), [Objective("logistic", "l1", 1)]
        )
    ):
        weights[row["index"]] = row["weight"]
    residuals = 1 / (1 + np.exp(-x @ weights[:-1] - weights[-1])) - labels
    assert np.abs(residuals @ x).max() < 1.1


@pytest.mark.parametrize(("is_l1", "steps"), [(False, 200), (True, 1000)])
def test_weakly_regularized_logistic_fit_converges_quickly_on_raw_counts(
    monkeypatch, is_l1, steps
):
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [np.ones(4000), rng.poisson(2 / np.arange(2, 1502), (4000, 1500))]
    )
    labels, (row_indices, col_indices), is_term = (
        rng.logistic(size=len(x)) < x @ rng.normal(size=1501),
        x.nonzero(),
        np.ones(1501),
    )
    is_term[0] = 0
    design = block_solver.DesignMatrix(
        labels,
        np.arange(-1, 1500),
        [(np.bincount(row_indices), col_indices, x[row_indices, col_indices])],
    )
    design.centre = is_term * design.mean_row()
    penalty = block_solver.Penalty(
        is_term * (not is_l1), is_term * is_l1, np.zeros(1501)
    )
    checks = []
    original_feasible = block_solver._feasible
    monkeypatch.setattr(
        block_solver,
        "_feasible",
        lambda *args: checks.append(1) or original_feasible(*args),
    )
    tolerance = solver.TOLERANCES["logistic", "l1" if is_l1 else "l2"]
    block_solver.minimize(
        block_solver.LogisticFit(design, penalty, 100),
        np.zeros(1501),
        np.zeros(len(x)),
        tolerance,
    )
    assert len(checks) * block_solver._STEPS_PER_CHECK <= steps


def test_l2_duals_are_made_feasible_without_scanning_block(monkeypatch):
    design = block_solver.DesignMatrix(
        np.arange(2), np.arange(-1, 1), [(np.full(2, 2), np.arange(4) % 2, np.ones(4))]
    )
    fit = block_solver.HingeFit(
        design, block_solver.Penalty(np.arange(2.0), np.zeros(2), np.zeros(2)), 1
    )
    monkeypatch.delattr(block_solver.DesignMatrix, "by_column")
    assert block_solver._feasible(fit, np.array([0.5, 1])).tolist() == [0.5, 0.5]


def test_smooth_fit_starts_mixing_iterates_once_near_optimum(
    spark, setting, monkeypatch
):
    rng = np.random.default_rng(0)
    mix_sizes = []
    original_mix = solver._mix
    x = 0.3 * (rng.random((3000, 300)) < 1 / np.arange(2, 302))
    labels = rng.logistic(size=len(x)) < x @ rng.normal(0, 12, 300)
    setting(solver.BLOCK_ENTRIES_SETTING, 6000)
    monkeypatch.setattr(
        solver,
        "_mix",
        lambda totals: mix_sizes.append(len(original_mix(totals)))
        or original_mix(totals),
    )
    weights = np.zeros(301)
    for row in records(
        solver.fit_weights(
            make_matrix(spark, x, labels), [Objective("logistic", "l2", 1)]
        )
    ):
        weights[row["index"]] = row["weight"]
    optimal_params = brute_force.solve_logistic_regression(
        x, 2.0 * labels - 1, "l2", 1, steps=2000
    )
    actual_loss, min_loss = (
        brute_force.objective(x, 2.0 * labels - 1, *params)
        for params in ((weights[:-1], weights[-1]), optimal_params)
    )
    assert max(mix_sizes[:8]) > 1 and actual_loss <= min_loss * (1 + 1e-7)
