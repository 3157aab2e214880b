"""Sample per-dish table counts in the Chinese restaurant representation of a Pitman-Yor process.

The total weight of all seating arrangements of `c` customers at `t` tables is the generalized Stirling number
`S(c, t)` (Teh, 2006). With an additional weight of `rate` per table, the probability of `t` is proportional to
`S(c, t) * rate ** t`. Sampling `t` updates all customers of a dish in one step. Predictions don't depend on
individual table assignments.
"""

from dataclasses import dataclass

import numpy as np

_MAX_TABULATED_COUNT = 128


@dataclass(frozen=True)
class RestaurantParams:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float = 0.75
    strength: float = 1.0

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError("discount must lie between 0 and 1, and strength above 0")

    def draw_opening_weight(self, table_counts, rng: np.random.Generator):
        """Sample each restaurant's new-table weight. Its dishes are conditionally independent given this weight."""
        return self.discount * rng.gamma(self.strength / self.discount + table_counts)

    def draw_tables(
        self, customers: np.ndarray, rate: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a table count per dish, using tabulated Stirling numbers or, for large counts, their asymptotics."""
        table_counts = np.ones(len(customers), np.int64)
        rate = np.maximum(rate, np.finfo(float).tiny)
        log_stirling = log_stirling_numbers(self.discount, _MAX_TABULATED_COUNT)
        for count in np.unique(
            customers[(customers > 1) & (customers <= _MAX_TABULATED_COUNT)]
        ):
            dish_idx = np.flatnonzero(customers == count)
            log_weights = log_stirling[count, 1 : count + 1, None] + np.outer(
                np.arange(count), np.log(rate[dish_idx])
            )
            cum_weights = np.exp(
                np.maximum(log_weights - log_weights.max(axis=0), -50)
            ).cumsum(axis=0)
            table_counts[dish_idx] = 1 + np.sum(
                cum_weights < rng.random(len(dish_idx)) * cum_weights[-1], axis=0
            )
        is_large = customers > _MAX_TABULATED_COUNT
        table_counts[is_large] = self._draw_at_saddle_point(
            customers[is_large], rate[is_large], rng
        )
        return table_counts

    def _draw_at_saddle_point(
        self, customers: np.ndarray, rate: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a binomial matching the mean and variance at saddle point `z` of the Stirling generating function."""
        d = self.discount
        target = np.log(customers) - np.log(rate)
        logit_z = np.zeros(len(customers))
        while True:
            log_z = -np.logaddexp(0, -logit_z)
            log1m_z = -np.logaddexp(0, logit_z)
            residual = log_z - (1 - d) * log1m_z - target
            if np.all(np.abs(residual) < 1e-9):
                break
            logit_z -= residual / (1 - d * np.exp(log_z))
        mean = -rate * np.expm1(d * log1m_z) / d
        prob = customers * np.exp(log1m_z) / (1 - d * np.exp(log_z)) / mean
        # Correct the mean upward by the next term of the expansion, or by one if a table has nearly all customers.
        next_term = np.exp(log_z) * (1 - d) / (2 * (1 - d * np.exp(log_z)) ** 2)
        large_tables = rate * np.exp(d * log1m_z)
        correction = 1 + (next_term - 1) * large_tables / (large_tables + 1)
        extra_tables = np.clip(mean + correction - 1, 1e-300, customers - 1)
        trials = np.maximum(
            np.rint(extra_tables / np.maximum(prob, 1e-6)),
            np.ceil(extra_tables) + (prob < 0.5),
        )
        return np.minimum(
            1 + rng.binomial(trials.astype(np.int64), extra_tables / trials), customers
        )


def log_stirling_numbers(discount: float, max_count: int) -> np.ndarray:
    """Return a lookup table of `log S(c, t)` for `c` and `t` up to `max_count`."""
    table = np.full((max_count + 1, max_count + 1), -np.inf)
    table[1, 1] = 0
    for c in range(1, max_count):
        table[c + 1, 1 : c + 1] = table[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        table[c + 1, 2 : c + 2] = np.logaddexp(
            table[c + 1, 2 : c + 2], table[c, 1 : c + 1]
        )
    return table
