"""Sparse feature maps whose dot products approximate a kernel, so that a linear model can replace a kernel model.

Both kernels are power series in the dot product, so their exact features are products of term weights (Chang et
al., 2010). Short texts share few terms, and mostly frequent ones. The map therefore includes the powers of every
term, and its interactions with the most frequent terms (`partners`). Their number sets the size of the
approximation. Texts are never truncated: a text's feature count grows linearly with its term count.

The residual of a text's self-similarity goes into one extra feature, which only identical texts share. Without it,
the model could not distinguish a text from its neighbours, and would be biased towards the majority class.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwire.models.blocks import SparseBlock, to_sparse_block
from moodwire.models.matrix import Matrix
from moodwire.operators.ranking import top_k

# Per kernel: the degrees of the single-term features, and a term's exponent in its interaction features.
_POWERS = {"poly": (3,), "rbf": (1, 2, 3)}
_POWER_WITH_PARTNER = {"poly": 2, "rbf": 1}
_ROW_FEATURES_OFFSET = 2**62
_ROWS_PER_BATCH = 1024
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class KernelMap:
    """The feature map of one problem for the `rbf` or `poly` kernel. `partners` are sorted term indices."""

    kernel: str
    gamma: float
    partners: Sequence[int]

    def entries(self, block: SparseBlock) -> Entries:
        """Apply the feature map to `block` and return the row, index and value of each non-zero entry."""
        row, index, value = map(np.concatenate, zip(*self._products(block)))
        scaled_sq_norms = self.gamma * block.squared_lengths()
        value = value * np.exp(-scaled_sq_norms)[row] if self.kernel == "rbf" else value
        residual = (1 if self.kernel == "rbf" else scaled_sq_norms**3) - np.bincount(
            row, value**2, block.size
        )
        row_features = (
            np.arange(block.size),
            _ROW_FEATURES_OFFSET + _hash_rows(block),
            np.sqrt(np.maximum(residual, 0)),
        )
        row, index, value = map(np.concatenate, zip((row, index, value), row_features))
        return row[value != 0], index[value != 0], value[value != 0]

    def row_entries(self, rows: pa.Table) -> Entries:
        """Return each row's mapped feature count, and the flattened indices and values in row-major order."""
        batches = []
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            block = to_sparse_block(rows.slice(start, _ROWS_PER_BATCH))
            row, index, value = self.entries(block)
            order = np.argsort(row.astype(np.int16), kind="stable")
            batches.append(
                (np.bincount(row, minlength=block.size), index[order], value[order])
            )
        return tuple(map(np.concatenate, zip(*batches)))

    def _products(self, block: SparseBlock) -> Iterator[Entries]:
        """Yield the product features. Index 0 is the constant; each term then has a slot per power and per partner."""
        powers = _POWERS[self.kernel]
        power = _POWER_WITH_PARTNER[self.kernel]
        first_slot = 1 + block.index * (len(powers) + len(self.partners))
        yield np.arange(block.size), np.zeros(block.size, np.int64), np.full(
            block.size, self._coefficient(0)
        )
        for slot, degree in enumerate(powers):
            yield block.row, first_slot + slot, math.sqrt(
                self._coefficient(degree)
            ) * block.value**degree

        partner, entry = block.entries_of(np.array(self.partners, np.int64))
        row_order = np.argsort(block.row[entry], kind="stable")
        row_partners = SparseBlock(
            len(self.partners),
            partner[row_order],
            block.row[entry][row_order],
            entry[row_order],
        )
        left, matches = row_partners.entries_of(block.row)
        right = row_partners.value[matches]
        # At power 1 the product of two partners is symmetric, so deduplicate those pairs.
        distinct = (left != right) & ~(
            (power == 1) & (left > right) & np.isin(left, entry)
        )
        value = (
            math.sqrt((power + 1) * self._coefficient(power + 1))
            * block.value[left] ** power
            * block.value[right]
        )
        slot = first_slot[left] + len(powers) + row_partners.row[matches]
        yield block.row[left][distinct], slot[distinct], value[distinct]

    def _coefficient(self, degree: int) -> float:
        """Return the coefficient for `degree` in the kernel's power series in the dot product."""
        if self.kernel == "poly":
            return self.gamma**3 * (degree == 3)
        return (2 * self.gamma) ** degree / math.factorial(degree)


def commonest_terms(matrix: Matrix, count: int) -> dict[int, list[int]]:
    """Return each problem's top `count` term indices, by descending document frequency in the training rows."""
    doc_freqs = (
        matrix.training_rows.selectExpr("problem", "explode(indices) AS term")
        .groupBy("problem", "term")
        .count()
    )
    terms = {problem: [] for problem in matrix.shapes}
    for row in sorted(
        top_k(doc_freqs, count, [F.desc("count"), "term"], by=["problem"]).collect()
    ):
        terms[row.problem].append(row.term)
    return terms


def scale_gammas(matrix: Matrix) -> dict[int, float]:
    """Return each problem's gamma: 1 / (columns * variance of training entries, zeros included), or 1 if constant."""
    entries = matrix.training_rows.select("problem", F.explode("values").alias("value"))
    gammas = dict.fromkeys(matrix.shapes, 1.0)
    moments = entries.groupBy("problem").agg(
        F.sum("value"), F.expr("sum(value * value)")
    )
    for problem, total, sum_squares in moments.collect():
        num_rows, width = matrix.shapes[problem]
        variance = sum_squares / (num_rows * width) - (total / (num_rows * width)) ** 2
        if variance > 1e-9 * sum_squares / (num_rows * width):
            gammas[problem] = 1 / (width * variance)
    return gammas


def max_mapped_features(maps: Mapping[int, KernelMap]) -> Column:
    """Return a column with an upper bound on each row's feature count under its problem's kernel map."""
    when_clauses = (
        f"WHEN {problem} THEN {len(_POWERS[kernel_map.kernel])}"
        f" + size(filter(indices, term -> term IN ({', '.join(f'{term}L' for term in kernel_map.partners) or 'NULL'})))"
        for problem, kernel_map in maps.items()
    )
    return F.expr(
        f"2 + bigint(size(indices)) * CASE problem {' '.join(when_clauses)} END"
    )


def _hash_rows(block: SparseBlock) -> np.ndarray:
    """Return a 56-bit hash of each row's entries."""
    row_order = np.argsort(block.row, kind="stable")
    entries = np.column_stack([block.index, block.value])[row_order]
    rows = np.split(
        entries, np.searchsorted(block.row[row_order], np.arange(1, block.size))
    )
    return np.array(
        [
            int.from_bytes(hashlib.blake2b(row.tobytes(), digest_size=7).digest())
            for row in rows
        ]
    )
