"""Helpers for processing a feature matrix partition in a Python task, one Arrow batch at a time."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class SparseBlock(NamedTuple):
    """The non-zero entries of `size` rows in coordinate (COO) format, sorted by term index."""

    size: int
    row: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def entries_of(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the entries whose term is in `indices`, and return their positions in `indices` and in this block."""
        starts = np.searchsorted(self.index, indices, side="left")
        counts = np.searchsorted(self.index, indices, side="right") - starts
        positions = np.repeat(np.arange(len(indices)), counts)
        return positions, np.arange(len(positions)) + np.repeat(
            starts - (np.cumsum(counts) - counts), counts
        )

    def squared_lengths(self) -> np.ndarray:
        """Return the squared L2 norm of each row."""
        return np.bincount(self.row, self.value**2, minlength=self.size)


def row_entries(
    rows: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entry count of each matrix row, and the flattened indices and values in row-major order."""
    index, value = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("indices", "values")
    )
    return pc.list_value_length(rows["indices"]).to_numpy(), index, value


def to_sparse_block(rows: pa.RecordBatch | pa.Table) -> SparseBlock:
    """Convert the `indices` and `values` columns of matrix rows to a `SparseBlock`."""
    sizes, index, value = row_entries(rows)
    order = np.argsort(index, kind="stable")
    return SparseBlock(
        len(rows),
        np.repeat(np.arange(len(rows)), sizes)[order],
        index[order],
        value[order],
    )


def split_by_problem(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch of matrix rows by its `problem` column, yielding `(problem, batch)` pairs."""
    for batch in batches:
        for problem in pc.unique(batch["problem"]):
            yield problem.as_py(), batch.filter(pc.equal(batch["problem"], problem))
