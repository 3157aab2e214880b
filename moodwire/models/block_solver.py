"""Local solvers that minimize one block's subproblem within a task, once per round of `solver`.

The logistic loss uses L-BFGS on the weights, orthant-wise (OWL-QN) under `l1` (Andrew and Gao, 2007).
The unsmoothed hinge loss uses accelerated proximal gradient (FISTA) with adaptive restarts on the dual variables
(Beck and Teboulle, 2009; O'Donoghue and Candes, 2015).
"""

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEPS_PER_ROUND = 20_000
_STEPS_PER_CHECK = 10
_REMEMBERED_STEPS = 8
_STEP_LENGTHS = 3.0 ** -np.arange(20)
_FLAT = 1e-12
# Approximate number of entries multiplied per chunk, sized to fit in the CPU cache.
_ENTRIES_AT_ONCE = 2**15


class DesignMatrix:
    """A block's sparse design matrix over its occupied columns: each row minus `centre`, times its label sign.

    Column 0 is the intercept. It absorbs any centring offset, and is far easier to fit if `centre` is near the mean.
    """

    def __init__(self, labels, indices, batches):
        """Each batch holds row sizes, entry columns (positions in the sorted `indices`) and entry values."""
        self.signs = 2.0 * labels - 1
        self.indices = indices
        self.centre = np.zeros(len(indices))
        self._strips, offset = [], 0
        for sizes, column, value in batches:
            # `add.at` is fast only for NumPy's canonical dtype instance, which unpickled arrays lack.
            indptr = np.concatenate([[0], np.cumsum(sizes)])
            value = value.view(np.float64)
            bounds = np.unique(
                [
                    *np.searchsorted(indptr, range(0, indptr[-1], _ENTRIES_AT_ONCE)),
                    len(sizes),
                ]
            )
            for lo, hi in pairwise(bounds):
                rows = slice(offset + lo, offset + hi)
                span = slice(indptr[lo], indptr[hi])
                self._strips.append(
                    (
                        rows,
                        sizes[lo:hi],
                        indptr[lo:hi] - span.start,
                        column[span],
                        value[span],
                    )
                )
            offset += len(sizes)

    def places(self, indices: pa.ChunkedArray) -> np.ndarray:
        """Return the column position of each feature index."""
        return pc.index_in(indices, pa.array(self.indices)).to_numpy()

    def mean_row(self) -> np.ndarray:
        """Return the mean of the raw (uncentred, unsigned) rows."""
        return self._column_sums(np.ones(len(self.signs))) / len(self.signs)

    def steady_margins(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the raw rows by `weights`, rounding addends as in `deterministic_sum`."""
        return (
            self._row_sums(
                weights, lambda factors, value: np.rint(factors * value * 2**32)
            )
            / 2**32
        )

    def by_row(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one value per column."""
        return self.signs * (self._row_sums(weights) - self.centre @ weights)

    def by_column(self, duals: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per row."""
        signed = self.signs * duals
        return self._column_sums(signed) - self.centre * signed.sum()

    def squares_by_row(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's weighted sum of squared entries, before centring."""
        return self._row_sums(weights, _times_square)

    def squares_by_column(self, duals: np.ndarray) -> np.ndarray:
        """Return each column's sum of `entry ** 2 + centre ** 2`, weighted by `duals`."""
        return self._column_sums(duals, _times_square) + self.centre**2 * duals.sum()

    def spread_by_column(self, duals: np.ndarray) -> np.ndarray:
        """Return each column's weighted sum of squared centred entries, which is small for a near-constant column."""
        correction = self.centre * (
            2 * self._column_sums(duals) - self.centre * duals.sum()
        )
        return np.maximum(self._column_sums(duals, _times_square) - correction, 0)

    def _row_sums(self, factors: np.ndarray, product=np.multiply) -> np.ndarray:
        sums = np.empty(len(self.signs))
        for rows, _, starts, column, value in self._strips:
            np.add.reduceat(
                product(factors.take(column, mode="clip"), value),
                starts,
                out=sums[rows],
            )
        return sums

    def _column_sums(self, factors: np.ndarray, product=np.multiply) -> np.ndarray:
        sums = np.zeros(len(self.indices))
        for rows, sizes, _, column, value in self._strips:
            np.add.at(sums, column, product(factors[rows].repeat(sizes), value))
        return sums


def _times_square(factors: np.ndarray, value: np.ndarray) -> np.ndarray:
    return factors * value * value


class Penalty(NamedTuple):
    """Coefficients of the per-weight penalty `square * w ** 2 / 2 + absolute * abs(w) - pull * w`."""

    square: np.ndarray
    absolute: np.ndarray
    pull: np.ndarray

    def cost(self, weights: np.ndarray) -> float:
        """Return the total penalty over all weights."""
        return (
            self.square * weights / 2 - self.pull
        ) @ weights + self.absolute @ np.abs(weights)


class LogisticFit(NamedTuple):
    """Primal solver for the logistic loss. Iterates on the weights and tracks `agreements`, the signed margins."""

    design: DesignMatrix
    penalty: Penalty
    c: float

    def losses(self, agreements):
        """Return each row's contribution to the primal objective."""
        return self.c * (
            np.log1p(np.exp(-np.abs(agreements))) + np.maximum(-agreements, 0)
        )

    def dual_values(self, duals):
        """Return each row's contribution to the dual objective."""
        probs = np.clip(duals / self.c, 1e-300, 1 - 1e-16)
        return -self.c * (probs * np.log(probs) + (1 - probs) * np.log1p(-probs))

    def dual_derivatives(self, duals):
        """Return the first and negated second derivatives of `dual_values(t * duals)` at `t = 1`."""
        probs = np.clip(duals / self.c, 1e-300, 1 - 1e-16)
        return duals * (np.log1p(-probs) - np.log(probs)), duals / (1 - probs)

    @staticmethod
    def curvatures(agreements):
        """Return the second derivative of each row's loss, without the factor `c`."""
        odds = np.exp(-np.abs(agreements))
        return odds / (1 + odds) ** 2

    def iterates(self, weights, duals) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield successive weights, with a running average of the duals chosen to minimize the gradient norm."""
        design, (l2, l1, linear), history = (
            self.design,
            self.penalty,
            deque(maxlen=_REMEMBERED_STEPS),
        )

        def evaluate(weights):
            agreements = design.by_row(weights)
            return agreements, self.losses(agreements).sum() + self.penalty.cost(
                weights
            )

        def compute_duals_and_correlation(agreements):
            duals = self.c / (1 + np.exp(np.minimum(agreements, 700)))
            return duals, design.by_column(duals) + linear

        def pseudo_gradient(weights, corr):
            return np.where(
                weights == 0,
                -_soft_threshold(corr, l1),
                l2 * weights - corr + l1 * orthant,
            )

        agreements, objective = evaluate(weights)
        avg_duals, avg_corr = _, corr = compute_duals_and_correlation(agreements)
        orthant = np.sign(weights)
        grad = pseudo_gradient(weights, corr)
        # A smooth subproblem with a consensus penalty converges quickly, so run its first convergence check early.
        check_early = l2[0] > 0 and not l1.any()
        for num_steps in chain(
            [_STEPS_PER_CHECK // 2] if check_early else [], repeat(_STEPS_PER_CHECK)
        ):
            hessian_diag = (
                self.c * design.squares_by_column(self.curvatures(agreements))
                + l2
                + _FLAT
            )
            for _ in range(num_steps):
                # Damp by the gradient magnitude to bound the step where the curvature is near zero.
                direction = _newton_step(
                    grad, (grad != 0) / (hessian_diag + np.abs(grad) / 2), history
                )
                orthant = np.sign(np.where(weights == 0, -grad, weights))
                for step_size in _STEP_LENGTHS:
                    trial = weights - step_size * direction
                    trial[(l1 > 0) & (trial * orthant <= 0)] = 0
                    step, (trial_agreements, trial_objective) = (
                        trial - weights,
                        evaluate(trial),
                    )
                    if trial_objective <= objective + 1e-4 * (
                        grad @ step
                    ) + 1e-14 * abs(objective):
                        break
                else:
                    history.clear()
                    continue
                weights, agreements, objective, prev_corr = (
                    trial,
                    trial_agreements,
                    trial_objective,
                    corr,
                )
                duals, corr = compute_duals_and_correlation(agreements)
                grad = pseudo_gradient(weights, corr)
                grad_diff = (l2 * step + prev_corr - corr) * (step != 0)
                if step @ grad_diff > _FLAT**2:
                    history.append((step, grad_diff, step @ grad_diff))
                delta = pseudo_gradient(weights, avg_corr) - grad
                decay = np.clip(-(grad @ delta) / (delta @ delta + _FLAT**2), 0, 0.98)
                avg_duals = duals + decay * (avg_duals - duals)
                avg_corr = corr + decay * (avg_corr - corr)
            yield weights, avg_duals


class HingeFit(NamedTuple):
    """Dual solver for the hinge loss. Iterates on the duals and tracks their correlation with each column."""

    design: DesignMatrix
    penalty: Penalty
    c: float

    def losses(self, agreements):
        """Return each row's contribution to the primal objective."""
        return self.c * np.maximum(1 - agreements, 0)

    def dual_values(self, duals):
        """Return each row's contribution to the dual objective."""
        return duals

    def dual_derivatives(self, duals):
        """Return the first and negated second derivatives of `dual_values(t * duals)` in `t`. The second is zero."""
        return duals, np.zeros(len(duals))

    @staticmethod
    def curvatures(agreements):
        """Return the second derivative of a smoothed hinge loss for each row, without the factor `c`."""
        return np.exp(-2 * np.abs(1 - agreements))

    def iterates(self, weights, duals) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield successive weights and duals. An unpenalized intercept requires equal dual sums in both classes."""
        l2, signs = self.penalty.square, self.design.signs
        inv_l2 = np.divide(1, l2, out=np.zeros_like(l2), where=l2 > 0)
        is_intercept_free = l2[0] == 0
        hessian_diag = np.maximum(self.design.squares_by_row(inv_l2), 1 / self.c)

        def prox_step(duals, corr, inv_step):
            updated = (
                duals
                + (1 - self.design.by_row(inv_l2 * (corr + self.penalty.pull)))
                / inv_step
            )
            return (
                _project_duals(updated, signs, inv_step, self.c)
                if is_intercept_free
                else np.clip(updated, 0, self.c)
            )

        def curvature(before, after):
            delta = after - before
            return inv_l2 @ np.square(delta, out=delta)

        for duals, corr in _iter_accelerated_steps(
            duals, self.design.by_column, hessian_diag, prox_step, curvature
        ):
            weights = inv_l2 * (corr + self.penalty.pull)
            if is_intercept_free:
                # With k positive rows, the total hinge loss is minimal between the k-th and (k + 1)-th breakpoints.
                breakpoints = np.sort(signs * (1 - self.design.by_row(weights)))
                rank = np.count_nonzero(signs > 0)
                weights[0] = breakpoints[max(rank - 1, 0) : rank + 1].mean()
            yield weights, duals


Fit = LogisticFit | HingeFit


def minimize(
    fit: Fit, weights: np.ndarray, duals: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until the relative duality gap is within `tolerance` or the round's step limit is reached."""
    has_l2 = fit.penalty.square > 0
    for weights, duals in islice(
        fit.iterates(weights, duals), STEPS_PER_ROUND // _STEPS_PER_CHECK
    ):
        duals = _feasible(fit, duals)
        (l2, l1, linear), loss = (
            fit.penalty,
            fit.losses(fit.design.by_row(weights)).sum(),
        )
        excess = _soft_threshold(fit.design.by_column(duals) + linear, l1)
        dual_value = fit.dual_values(duals).sum()
        upper = loss + fit.penalty.cost(weights)
        lower = dual_value - np.sum(excess[has_l2] ** 2 / l2[has_l2]) / 2
        # Near the minimum, this mean is at most the objective without its linear term.
        if upper - lower <= tolerance * max((loss + dual_value) / 2, 1):
            break
    return weights, duals


def _newton_step(
    grad: np.ndarray, inv_hessian: np.ndarray, steps: Sequence[tuple]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to `grad`, using the diagonal `inv_hessian` and the history in `steps`."""
    direction, alphas = grad.copy(), []
    for step, grad_diff, curvature in reversed(steps):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_diff
    direction *= inv_hessian * (
        steps[-1][2] / (inv_hessian @ steps[-1][1] ** 2 + _FLAT**2) if steps else 0.5
    )
    for (step, grad_diff, curvature), alpha in zip(steps, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / curvature) * step
    return direction


def _iter_accelerated_steps(
    x, matvec, hessian_diag, step, curvature
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run accelerated proximal gradient steps, periodically yielding the iterate `x` and `matvec(x)`.

    The inverse step size is `hessian_diag` times a scale, which backtracking adapts to the curvature along the step.
    """
    ax = matvec(x)
    prev_x = x
    prev_ax = ax
    since_restart = 0
    scale = 1.0
    while True:
        for _ in range(_STEPS_PER_CHECK):
            momentum = since_restart / (since_restart + 3)
            lookahead_x = x + momentum * (x - prev_x)
            lookahead_ax = ax + momentum * (ax - prev_ax)
            prev_x = x
            prev_ax = ax
            scale = max(0.9 * scale, 0.1)
            while True:
                x = step(lookahead_x, lookahead_ax, scale * hessian_diag)
                ax = matvec(x)
                weighted_step = hessian_diag * (x - lookahead_x)
                if (
                    not curvature(lookahead_ax, ax)
                    > scale * (weighted_step @ (x - lookahead_x)) + _FLAT**2
                ):
                    break
                scale *= 2
            since_restart = (
                since_restart + 1 if weighted_step @ (x - prev_x) >= 0 else 0
            )
        yield x, ax


def _soft_threshold(values: np.ndarray, by: np.ndarray) -> np.ndarray:
    return values - np.minimum(np.maximum(values, -by), by)


def _project_duals(
    duals: np.ndarray, signs: np.ndarray, inv_step: np.ndarray, c: float
) -> np.ndarray:
    """Project the duals onto `[0, c]` with equal sums in both classes, using a safeguarded Newton search."""
    bound = np.max((np.abs(duals) + c) * inv_step)
    low = -bound
    high = bound
    shift = 0.0
    slopes = signs / inv_step
    while True:
        shifted = duals - shift * slopes
        clipped = np.minimum(np.maximum(shifted, 0), c)
        residual = signs @ clipped
        if abs(residual) <= 1e-10 * clipped.sum() or high - low <= 1e-14 * max(
            1, abs(shift)
        ):
            return clipped
        low, high = (shift, high) if residual > 0 else (low, shift)
        shift += residual / max((shifted == clipped) @ np.abs(slopes), _FLAT)
        shift = shift if low < shift < high else (low + high) / 2


def _feasible(fit: Fit, duals: np.ndarray) -> np.ndarray:
    """Scale the duals down to satisfy the dual feasibility constraints of weights without an L2 penalty."""
    no_l2 = fit.penalty.square == 0
    if no_l2[0]:
        classes = (fit.design.signs > 0).astype(np.intp)
        totals = np.bincount(classes, duals, 2)
        duals = duals * (totals.min() / np.maximum(totals, 1e-300))[classes]
        no_l2[0] = False
    if not no_l2.any():
        return duals
    return duals / np.max(
        np.abs(fit.design.by_column(duals)[no_l2]) / fit.penalty.absolute[no_l2],
        initial=1,
    )
