"""Fit linear models with consensus ADMM over blocks of rows (Boyd et al., 2011, section 7.2).

Each problem's rows are partitioned into blocks once. In every round, each block minimizes its local objective plus a
penalty for deviating from the consensus weights of the terms it shares with other blocks. Spark then groups the local
updates by term shard and averages them within each shard. Weights stay in a DataFrame throughout, so vocabulary size
is unbounded. A single-block problem has no shared terms and usually converges in one round.

Each term's ADMM penalty scales with the curvature of its loss, and rows are centred to decouple the intercept from
frequent terms. Co-occurring terms would still converge slowly, so logistic fits start each round from the combination
of recent iterates that minimizes the combined residual (Anderson acceleration; Walker and Ni, 2011).

All fits use the same stopping criterion: the duality gap, computed over all blocks, must be within tolerance.
"""

import math
import pickle
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire.models.block_solver import (
    DesignMatrix,
    Fit,
    HingeFit,
    LogisticFit,
    Penalty,
    minimize,
)
from moodwire.models.matrix import Matrix
from moodwire.models.objective import INTERCEPT_INDEX, Objective
from moodwire.models.placement import KernelMaps, Placement, placed
from moodwire.session import dropping_shuffle_files
from moodwire.sources.folders import Folder, materialize, scratch_path
from moodwire.sources.tables import create_empty_df, create_small_df

# Each task holds one block in memory, at about 60 bytes per non-zero entry.
BLOCK_ENTRIES_SETTING = "spark.moodwire.entriesPerBlock"
DEFAULT_BLOCK_ENTRIES = 2**22
# Maximum relative duality gap at convergence, by loss and penalty.
TOLERANCES = {("logistic", "l2"): 1e-7, ("logistic", "l1"): 1e-3, ("hinge", "l2"): 2e-3}
MAX_ROUNDS = 1000

_OVER_RELAXATION = 1.6
# Local subproblems are solved to a tolerance this many times tighter than the current global duality gap.
_BLOCK_LEAD = 30
# Coefficients of a term's curvature and its square root in the ADMM penalty (rho). They were tuned empirically and only
# affect the number of rounds. With `l1`, all curvature comes from the loss, so rare terms need a small rho.
_PULLS = {
    ("logistic", "l2"): (0.25, 0.7),
    ("logistic", "l1"): (0.15, 0.12),
    ("hinge", "l2"): (0.25, 2),
}
# Adapt rho to the curvature for this many rounds. Convergence is only guaranteed once rho is fixed.
_ADAPTING_ROUNDS = 8
# Smooth fits stop adapting early within this gap: the curvature has stabilized, and Anderson acceleration helps more.
_SETTLED_GAP = 1e-2
_MIXED_ROUNDS = 6
_MIN_SHARDS = 16
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_STORAGE = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
_FIT = ["setting", "problem"]
# Per shared term, a block sends its weighted update (`vote`), rho (`say`) and dual-weighted column sum per class
# (`force_*`). The reply has the consensus weight (`agreed`), block count (`holders`) and an owner flag (`lists`).
_BALLOT = np.dtype(
    [
        ("index", "i8"),
        ("vote", "f8"),
        ("say", "f4"),
        ("force_0", "f8"),
        ("force_1", "f8"),
    ]
)
_REPLY = np.dtype([("agreed", "f8"), ("holders", "i4"), ("lists", "?")])
# Duality gap metrics. Blocks report on their rows and own terms; shards report the dual-weighted sums of shared terms.
_OF_CLASSES = "mass", "value", "slope", "bend"
_SUMS = ["loss", "l1", "l2", "shift", "net_squares"]
_SUMS += [
    f"{name}_{label}"
    for name in (*_OF_CLASSES, "squares", "along_net")
    for label in (0, 1)
]
# Gram matrix of the recent residuals (per-round changes in `vote`), newest first.
_OVERLAPS = [f"overlap_{i}_{j}" for i, j in product(range(_MIXED_ROUNDS), repeat=2)]
_SUMS += _OVERLAPS
_PEAKS = ["net_most", "gross_most"]
# One row per block and term shard, with the block's updates (`ballots`) or the shard's `replies`, plus a chunk each of
# the block's state (`memory`) and the evaluated `weights`. Metrics are stored in the first row of each block or shard.
_STATE = f"""
    setting int, problem int, block int, shard int, ballots binary, replies binary, memory binary,
    weights array<struct<index: bigint, weight: double>>, {", ".join(f"{name} double" for name in _SUMS + _PEAKS)}
"""
FitKeys = Collection[tuple[int, int]]


class ConvergenceError(ArithmeticError):
    """Raised when a fit's duality gap does not reach the required tolerance."""


class _ObjectiveWithTolerance(NamedTuple):
    """An `Objective` with its convergence tolerance."""

    loss: str
    penalty: str
    c: float
    tolerance: float


def fit_weights(
    matrix: Matrix,
    objectives: Sequence[Objective],
    tolerances: Mapping = TOLERANCES,
    maps: KernelMaps = None,
) -> DataFrame:
    """Fit every objective on every problem and return `(setting, problem, index, weight)`, omitting zero term weights.

    If `maps` is given, the weights apply to each problem's kernel features.
    """
    spark = matrix.rows.sparkSession
    rows = matrix.training_rows
    solver_objectives = [
        _ObjectiveWithTolerance(
            *objective, tolerances[objective.loss, objective.penalty]
        )
        for objective in objectives
    ]
    with _partition_into_blocks(
        rows.select("problem", "row_id", "label", "indices", "values"), maps
    ) as placement:
        block_counts = placement.blocks
        weight_dfs = (
            _run_consensus_rounds(placement, solver_objectives) if block_counts else []
        )
    empty_fits = product(range(len(objectives)), matrix.shapes.keys() - block_counts)
    zero_intercepts = [
        (setting, problem, INTERCEPT_INDEX, 0.0) for setting, problem in empty_fits
    ]
    zero_intercepts_df = create_small_df(
        spark, zero_intercepts, "setting int, problem int, index bigint, weight double"
    )
    return reduce(DataFrame.unionByName, weight_dfs, zero_intercepts_df)


def compute_margins(
    rows: DataFrame, weights: DataFrame, maps: KernelMaps = None
) -> DataFrame:
    """Score each matrix row once per `setting`, replacing its entries with the decision value `score`.

    Each block fetches a column's weight only once, regardless of how many of its rows use that column.
    """
    schema = (
        rows.drop("indices", "values")
        .selectExpr("0 AS setting", "*", "0D AS score")
        .schema.toNullable()
    )
    with _partition_into_blocks(rows, maps) as placement:
        block_weights = (
            placement.columns()
            .join(weights, ["problem", "index"])
            .select("block", "setting", "index", "weight")
        )
        return materialize(placement.meet(block_weights, _score_block, schema))


@contextmanager
def _partition_into_blocks(rows: DataFrame, maps: KernelMaps) -> Iterator[Placement]:
    block_entries = int(
        rows.sparkSession.conf.get(BLOCK_ENTRIES_SETTING, str(DEFAULT_BLOCK_ENTRIES))
    )
    with placed(rows, block_entries, maps) as placement, dropping_shuffle_files(
        rows.sparkSession
    ):
        yield placement


def _score_block(design: DesignMatrix, rows: pa.Table, weights: pa.Table) -> pa.Table:
    scored_tables = []
    for setting in pc.unique(weights["setting"]):
        setting_weights = weights.filter(pc.field("setting") == setting)
        dense_weights = np.zeros(len(design.indices))
        dense_weights[design.places(setting_weights["index"])] = setting_weights[
            "weight"
        ].to_numpy()
        setting_rows = rows.drop_columns("block").add_column(
            0, "setting", pa.repeat(setting, len(rows))
        )
        scored_tables.append(
            setting_rows.append_column(
                "score", pa.array(design.steady_margins(dense_weights))
            )
        )
    return pa.concat_tables(scored_tables)


def _run_consensus_rounds(
    placement: Placement, objectives: Sequence[_ObjectiveWithTolerance]
) -> list[DataFrame]:
    """Run ADMM until all fits converge and return their weights. State is checkpointed to survive executor loss."""
    spark = placement.parts.sparkSession
    schema = StructType.fromDDL(_STATE)
    weight_dfs = []
    folder = Folder(spark, scratch_path(spark, "weights"))
    arrow_schema = to_arrow_schema(schema)
    gaps = {
        (setting, problem): 1.0
        for setting in range(len(objectives))
        for problem in placement.blocks
    }
    multi_block_problems = [
        problem for problem, num_blocks in placement.blocks.items() if num_blocks > 1
    ]
    shards = max(_MIN_SHARDS, *placement.blocks.values())

    def checkpoint(rows: DataFrame, name: str, number: int) -> DataFrame:
        folder.publish(f"{name}-{number}", rows.write.options(**_STORAGE).parquet)
        folder.retire(f"{name}-{number - 1}")
        return spark.read.schema(schema).parquet(folder.child(f"{name}-{number}"))

    def run_consensus_step(rows: DataFrame, number: int) -> DataFrame:
        state = checkpoint(rows, "state", number)
        updates = state.where("ballots IS NOT NULL").select(
            *_FIT, "block", "shard", "ballots"
        )
        replies = updates.groupBy(*_FIT, "shard").applyInArrow(
            lambda shard: _average_shard_updates(shard, arrow_schema), schema
        )
        return (
            state.union(checkpoint(replies, "replies", number))
            if multi_block_problems
            else state
        )

    state, mixing_coeffs = create_empty_df(spark, schema), dict.fromkeys(
        gaps, np.ones(1)
    )
    if multi_block_problems:
        init_func = partial(_initialize_block, shards, arrow_schema)
        state = run_consensus_step(
            placement.only(multi_block_problems).meet(state, init_func, schema), -1
        ).where("replies IS NOT NULL")
        state = state.withColumn(
            "setting", F.expr(f"explode(sequence(0, {len(objectives) - 1}))")
        )
    for iteration in range(MAX_ROUNDS):
        active_state = state.where(_is_in_fits(gaps)).select(
            "setting", "block", "shard", "replies", "memory"
        )
        update_func = partial(
            _update_block,
            objectives,
            gaps,
            mixing_coeffs,
            iteration,
            shards,
            arrow_schema,
        )
        state = run_consensus_step(
            placement.only({problem for _, problem in gaps}).meet(
                active_state, update_func, schema
            ),
            iteration,
        )
        totals = {(row.setting, row.problem): row for row in _totals(state)}
        all_gaps = {
            fit: _relative_duality_gap(row, objectives[row.setting])
            for fit, row in totals.items()
        }
        gaps = {
            fit: gap
            for fit, gap in all_gaps.items()
            if not gap <= objectives[fit[0]].tolerance
        }
        if len(gaps) < len(all_gaps):
            weight_dfs.append(
                materialize(
                    _extract_uncentred_weights(
                        state,
                        {fit: totals[fit].shift for fit in all_gaps.keys() - gaps},
                    )
                )
            )
        if not gaps:
            folder.retire(f"state-{iteration}")
            folder.retire(f"replies-{iteration}")
            return weight_dfs
        mixing_coeffs = {fit: _mix(totals[fit]) for fit in gaps}
    raise ConvergenceError(
        f"after {MAX_ROUNDS} rounds, a fit may still lie {max(gaps.values()):.2g} above its minimum"
    )


def _is_in_fits(fits: FitKeys) -> Column:
    keys_sql = ", ".join(f"'{setting} {problem}'" for setting, problem in fits)
    return (
        F.expr(f"concat(setting, ' ', problem) IN ({keys_sql})")
        if fits
        else F.lit(False)
    )


def _extract_uncentred_weights(
    state: DataFrame, shifts: Mapping[tuple[int, int], float]
) -> DataFrame:
    """Return weights for uncentred rows. `shifts` maps each fit to extract to the margin of its centring vector."""
    shifts_sql = ", ".join(
        f"'{setting} {problem}', {shift!r}D"
        for (setting, problem), shift in shifts.items()
    )
    weight_expr = f"weight - if(index = {INTERCEPT_INDEX}, map({shifts_sql})[concat(setting, ' ', problem)], 0) AS weight"
    return (
        state.where(_is_in_fits(shifts))
        .selectExpr(*_FIT, "inline(weights)")
        .selectExpr(*_FIT, "index", weight_expr)
    )


def _totals(state: DataFrame) -> list[Row]:
    """Aggregate and collect the scalar metrics needed to compute each fit's duality gap."""
    aggregates = [f"sum({name}) AS {name}" for name in _SUMS] + [
        f"max({name}) AS {name}" for name in _PEAKS
    ]
    return state.groupBy(*_FIT).agg(*map(F.expr, aggregates)).collect()


def _relative_duality_gap(totals: Row, objective: _ObjectiveWithTolerance) -> float:
    """Return an upper bound on the objective's relative suboptimality.

    The dual objective is a lower bound on the minimum if both classes' dual variables have the same sum and, for `l1`,
    no term's net dual-weighted sum exceeds one in magnitude. The dual variables are scaled down to be feasible. Near
    the optimum, the resulting changes in dual value and column sums nearly cancel, so both are tracked to second order.
    """
    min_label, max_label = sorted((0, 1), key=lambda label: totals[f"mass_{label}"])
    shrinkage = (
        1 - totals[f"mass_{min_label}"] / totals[f"mass_{max_label}"]
        if totals[f"mass_{max_label}"]
        else 0
    )
    if objective.penalty == "l1":
        scale = 1 / max(1, totals.net_most + shrinkage * totals.gross_most)
        squared_norm = 0
    else:
        correction = (
            2 * totals[f"along_net_{max_label}"]
            - shrinkage * totals[f"squares_{max_label}"]
        )
        scale = 1
        squared_norm = totals.net_squares - shrinkage * correction
    dual = (
        _scaled_dual_lower_bound(totals, min_label, scale)
        + _scaled_dual_lower_bound(totals, max_label, scale * (1 - shrinkage))
        - squared_norm / 2
    )
    primal = totals.loss + totals[objective.penalty]
    return (primal - dual) / max(primal, 1)


def _scaled_dual_lower_bound(totals: Row, label: int, scale: float) -> float:
    """Return a lower bound on a class's concave dual value after its dual variables are scaled down."""
    value, slope, curvature = (
        totals[f"{name}_{label}"] for name in ("value", "slope", "bend")
    )
    return (
        max(
            scale * value,
            value - (1 - scale) * slope - (1 - scale) ** 2 / (2 * scale) * curvature,
        )
        if scale
        else 0
    )


def _mix(totals: Row) -> np.ndarray:
    """Compute Anderson mixing coefficients, newest first, over the latest run of rounds with decreasing residuals."""
    gram = np.array([totals[name] or 0.0 for name in _OVERLAPS]).reshape(
        _MIXED_ROUNDS, -1
    )
    squared_norms, depth = gram.diagonal(), 1
    while depth < _MIXED_ROUNDS and 0 < squared_norms[depth - 1] < squared_norms[depth]:
        depth += 1
    if depth == 1:
        return np.ones(1)
    coeffs = np.linalg.solve(
        gram[:depth, :depth] + 1e-6 * np.diag(squared_norms[:depth]), np.ones(depth)
    )
    return coeffs / coeffs.sum()


def _average_shard_updates(shard: pa.Table, schema: pa.Schema) -> pa.Table:
    """Average the local updates for a shard's terms, and reply to each block in the order of its updates."""
    shard = shard.sort_by("block")
    block_updates = [
        np.frombuffer(payload.as_buffer(), _BALLOT) for payload in shard["ballots"]
    ]
    updates = np.concatenate(block_updates)
    indices, first_positions, term_ids = np.unique(
        updates["index"], return_index=True, return_inverse=True
    )
    update_sum, rho_sum, *dual_sums = (
        np.bincount(term_ids, updates[name]) for name in _BALLOT.names[1:]
    )
    is_owner = first_positions[term_ids] == np.arange(len(term_ids))
    replies = np.rec.fromarrays(
        [(update_sum / rho_sum)[term_ids], np.bincount(term_ids)[term_ids], is_owner],
        _REPLY,
    )
    rows = shard.drop_columns("ballots").to_pylist()
    for row, block_replies in zip(
        rows, np.split(replies, np.cumsum(list(map(len, block_updates))))
    ):
        row["replies"] = block_replies.tobytes()
    rows[0] |= _compute_force_metrics(
        *(dual_sum[indices != INTERCEPT_INDEX] for dual_sum in dual_sums)
    )
    return pa.Table.from_pylist(rows, schema)


def _compute_force_metrics(
    dual_sum_0: np.ndarray, dual_sum_1: np.ndarray
) -> dict[str, float]:
    net = dual_sum_1 - dual_sum_0
    max_abs = np.maximum(np.abs(dual_sum_0), np.abs(dual_sum_1))
    max_norms = {
        "net_most": np.abs(net).max(initial=0),
        "gross_most": max_abs.max(initial=0),
    }
    squared_norms = {
        "net_squares": net @ net,
        "squares_0": dual_sum_0 @ dual_sum_0,
        "squares_1": dual_sum_1 @ dual_sum_1,
    }
    return (
        max_norms
        | squared_norms
        | {"along_net_0": -dual_sum_0 @ net, "along_net_1": dual_sum_1 @ net}
    )


def _partition_by_shard(
    indices: np.ndarray, mask: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns selected by `mask`, sorted by shard, and the start offset of each shard after the first."""
    columns = np.flatnonzero(mask)
    hashes = indices[columns].view(np.uint64) * np.uint64(_GOLDEN_RATIO) >> np.uint64(
        32
    )
    shard_ids = (hashes % np.uint64(shards)).astype(np.min_scalar_type(shards))
    return (
        columns[np.argsort(shard_ids, kind="stable")],
        np.cumsum(np.bincount(shard_ids, minlength=shards))[:-1],
    )


def _serialize_votes(offsets: np.ndarray, *fields) -> list[bytes | None]:
    return [
        chunk.tobytes() or None
        for chunk in np.split(
            np.rec.fromarrays(np.broadcast_arrays(*fields), _BALLOT), offsets
        )
    ]


def _build_state_table(
    setting: int, rows: pa.Table, columns: dict, schema: pa.Schema
) -> pa.Table:
    shards = len(columns["ballots"])
    keys = {
        "setting": setting,
        "problem": rows["problem"][0].as_py(),
        "block": rows["block"][0].as_py(),
    }
    default_cols = {name: [keys.get(name)] * shards for name in schema.names}
    return pa.table(default_cols | columns | {"shard": range(shards)}, schema)


def _initialize_block(
    shards: int, schema: pa.Schema, design: DesignMatrix, rows: pa.Table, _: pa.Table
) -> pa.Table:
    """Build a block's initial updates, whose replies give each term's block count and mean before the first round."""
    columns, offsets = _partition_by_shard(
        design.indices, np.ones(len(design.indices), bool), shards
    )
    updates = _serialize_votes(
        offsets,
        design.indices[columns],
        design.mean_row()[columns] * len(rows),
        len(rows),
        0,
        0,
    )
    return _build_state_table(0, rows, {"ballots": updates}, schema)


def _update_block(
    objectives: Sequence[_ObjectiveWithTolerance],
    gaps: Mapping,
    mixes: Mapping,
    number: int,
    shards: int,
    schema: pa.Schema,
    design: DesignMatrix,
    rows: pa.Table,
    carried: pa.Table,
) -> pa.Table:
    """Run one ADMM round on a block for every fit that has not converged."""
    problem, states = rows["problem"][0].as_py(), []
    for setting in (setting for setting, fit_problem in gaps if fit_problem == problem):
        state_rows = carried.filter(pc.field("setting") == setting).sort_by("shard")
        fit_state, consensus = _restore_fit_state(design, state_rows, shards)
        if "changes" in fit_state:
            coeffs = mixes[setting, problem]
            fit_state["outcomes"] = [
                (fit_state["vote"], consensus),
                *fit_state.get("outcomes", []),
            ][: len(coeffs)]
            fit_state["vote"], consensus = np.tensordot(
                coeffs, fit_state["outcomes"], 1
            )
            fit_state["changes"] = fit_state["changes"][: len(coeffs)]
        columns = _update_fit(
            design,
            objectives[setting],
            fit_state,
            consensus,
            gaps[setting, problem],
            number,
            shards,
        )
        states.append(_build_state_table(setting, rows, columns, schema))
    return pa.concat_tables(states)


def _restore_fit_state(
    design: DesignMatrix, carried: pa.Table, shards: int
) -> tuple[dict, np.ndarray]:
    """Load or initialize a block's fit state and shared-term consensus weights. Terms in every block are centred."""
    serialized, replies = (
        b"".join(carried[name].drop_null().to_pylist())
        for name in ("memory", "replies")
    )
    replies, num_cols = np.frombuffer(replies, _REPLY), len(design.indices)
    if serialized:
        return pickle.loads(serialized), replies["agreed"].copy()
    block_counts = np.ones(num_cols, np.int32)
    is_owner = np.ones(num_cols, bool)
    centre = design.mean_row()
    if len(replies):
        columns, _ = _partition_by_shard(design.indices, is_owner, shards)
        centre[columns], block_counts[columns], is_owner[columns] = (
            replies[name] for name in _REPLY.names
        )
    centre *= (block_counts == block_counts[0]) & (design.indices != INTERCEPT_INDEX)
    shared_zeros = np.zeros(np.count_nonzero(block_counts > 1))
    row_zeros = np.zeros(len(design.signs))
    initial_state = {
        "vote": shared_zeros,
        "say": shared_zeros,
        "duals": row_zeros,
        "agreements": row_zeros,
    }
    return (
        initial_state | {"holders": block_counts, "lists": is_owner, "centre": centre},
        shared_zeros,
    )


def _update_fit(
    design: DesignMatrix,
    objective: _ObjectiveWithTolerance,
    memory: dict,
    consensus: np.ndarray,
    gap: float,
    number: int,
    shards: int,
) -> dict:
    block_counts, design.centre, is_term = (
        memory["holders"],
        memory["centre"],
        design.indices != INTERCEPT_INDEX,
    )
    shared, offsets = _partition_by_shard(design.indices, block_counts > 1, shards)
    fit_cls = HingeFit if objective.loss == "hinge" else LogisticFit
    rho = memory["say"]
    multiplier = memory["vote"] - rho * consensus
    reg_scale = is_term / block_counts
    is_l1 = objective.penalty == "l1"
    margins = memory.pop("agreements", None)
    adapt_rho = margins is not None and (
        fit_cls is HingeFit or is_l1 or gap > _SETTLED_GAP
    )
    if adapt_rho:
        linear_coeff, sqrt_coeff = _PULLS[objective.loss, objective.penalty]
        curvature = (
            objective.c * design.spread_by_column(fit_cls.curvatures(margins))[shared]
        )
        rho = (
            linear_coeff * curvature + sqrt_coeff * np.sqrt(curvature + 1e-2)
        ).astype(_BALLOT["say"])
    penalty = Penalty(
        square=reg_scale * (not is_l1),
        absolute=reg_scale * is_l1,
        pull=np.zeros(len(reg_scale)),
    )
    penalty.square[shared] += rho
    penalty.pull[shared] = rho * consensus - multiplier
    fit = fit_cls(design, penalty, objective.c)
    initial_weights = memory.get("local", np.zeros(len(reg_scale)))
    local_weights, duals = minimize(
        fit,
        initial_weights,
        memory["duals"],
        gap / _BLOCK_LEAD if len(shared) else objective.tolerance / 2,
    )

    update = multiplier + rho * (
        consensus + _OVER_RELAXATION * (local_weights[shared] - consensus)
    )
    use_anderson = fit_cls is LogisticFit and not adapt_rho
    metrics = (
        _record_vote_delta(memory, (update - memory["vote"]) / np.sqrt(rho))
        if use_anderson
        else {}
    )
    # Hinge fits don't store local weights, since these can be derived from the dual variables.
    memory |= {"vote": update, "say": rho, "duals": duals} | (
        {"local": local_weights} if fit_cls is LogisticFit else {}
    )
    if adapt_rho and number + 1 < _ADAPTING_ROUNDS:
        memory["agreements"] = design.by_row(local_weights)
    weight = local_weights.copy()
    is_positive = design.signs > 0
    weight[shared] = consensus
    dual_sums = np.array(
        [-design.by_column(duals * ~is_positive), design.by_column(duals * is_positive)]
    )
    metrics |= _compute_block_metrics(fit, weight, duals, memory["lists"] & is_term)
    metrics |= _compute_force_metrics(*dual_sums[:, is_term & (block_counts == 1)])
    output_cols = np.flatnonzero(memory["lists"] & ((weight != 0) | ~is_term))
    weights = pa.StructArray.from_arrays(
        [design.indices[output_cols], weight[output_cols]], ["index", "weight"]
    )
    return {
        "ballots": _serialize_votes(
            offsets, design.indices[shared], update, rho, *dual_sums[:, shared]
        ),
        "memory": [
            chunk.tobytes()
            for chunk in np.array_split(
                np.frombuffer(pickle.dumps(memory), np.uint8), shards
            )
        ],
        "weights": pa.ListArray.from_arrays(
            np.arange(shards + 1) * len(output_cols) // shards, weights
        ),
        **{
            name: [float(value), *[None] * (shards - 1)]
            for name, value in metrics.items()
        },
    }


def _record_vote_delta(memory: dict, residual: np.ndarray) -> dict[str, float]:
    """Add this round's residual to the block's history and return the Gram matrix entries of the recent residuals."""
    memory["changes"] = [residual.astype(np.float32), *memory.get("changes", [])][
        :_MIXED_ROUNDS
    ]
    residuals = np.array(memory["changes"], np.float64)
    return dict(
        zip(
            _OVERLAPS,
            np.pad(residuals @ residuals.T, (0, _MIXED_ROUNDS - len(residuals))).flat,
        )
    )


def _compute_block_metrics(
    fit: Fit, weight: np.ndarray, duals: np.ndarray, terms: np.ndarray
) -> dict[str, float]:
    """Compute partial sums of the duality gap metrics over a block's rows and the `terms` it owns."""
    design, owned_weights = fit.design, weight[terms]
    metrics = {
        "l1": np.abs(owned_weights).sum(),
        "l2": owned_weights @ owned_weights / 2,
        "shift": design.centre[terms] @ owned_weights,
    }
    for name, row_values in zip(
        _OF_CLASSES, (duals, fit.dual_values(duals), *fit.dual_derivatives(duals))
    ):
        metrics[f"{name}_0"], metrics[f"{name}_1"] = np.bincount(
            design.signs > 0, row_values, 2
        )
    return metrics | {"loss": fit.losses(design.by_row(weight)).sum()}
