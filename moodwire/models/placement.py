"""Partition matrix rows into blocks of bounded size, each processed by a single task.

Kernel features outnumber their source terms several times over, so they are computed within each block's task and
are never stored or shuffled row by row.
"""

import math
import pickle
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodwire.models.block_solver import DesignMatrix
from moodwire.models.blocks import row_entries
from moodwire.models.kernels import KernelMap, max_mapped_features
from moodwire.models.matrix import look_up_by_problem
from moodwire.models.objective import INTERCEPT_INDEX
from moodwire.session import cached

# Serialized blocks are split into parts of this size so that Spark never holds an oversized row.
_PART_BYTES = 2**20
_PARTS_SCHEMA = "problem int, block int, batch bigint, part bigint, packed binary"
_ENTRY_COLUMNS = ["indices", "values"]
KernelMaps = Mapping[int, KernelMap] | None


class Placement(NamedTuple):
    """The cached `parts` of all serialized blocks, with each problem's block count, row count and kernel map."""

    parts: DataFrame
    blocks: Mapping[int, int]
    rows: Mapping[int, int]
    maps: KernelMaps

    def only(self, problems: Collection[int]) -> "Placement":
        """Filter to the blocks of the given problems without repartitioning."""
        return self._replace(
            parts=self.parts.filter(f"problem IN ({', '.join(map(str, problems))})")
        )

    def columns(self) -> DataFrame:
        """Return the `index` and sum (`total`) of each matrix column present in each `problem` and `block`."""
        maps = self.maps

        def sum_block_columns(parts: pa.Table) -> pa.Table:
            design, rows = _unpack_design_matrix(maps, parts)
            key_cols = {
                name: pa.repeat(rows[name][0], len(design.indices))
                for name in ("problem", "block")
            }
            return pa.table(
                {
                    **key_cols,
                    "index": design.indices,
                    "total": design.mean_row() * len(rows),
                }
            )

        return self.parts.groupBy("block").applyInArrow(
            sum_block_columns, "problem int, block int, index bigint, total double"
        )

    def meet(
        self, facts: DataFrame, work: Callable[..., pa.Table], schema: StructType
    ) -> DataFrame:
        """Cogroup the blocks with `facts` and call `work(design, rows, facts)` on each. Only `facts` is shuffled."""
        partitioned_df = facts.repartitionById(
            max(1, sum(self.blocks.values())), "block"
        )
        cogrouped = self.parts.groupBy("block").cogroup(partitioned_df.groupBy("block"))
        return cogrouped.applyInArrow(
            partial(_apply_with_design_matrix, self.maps, work), schema
        )


@contextmanager
def placed(
    rows: DataFrame, block_entries: int, maps: KernelMaps = None
) -> Iterator[Placement]:
    """Hash-partition matrix rows into blocks by `row_id`. Block IDs are consecutive across all problems."""
    entries_per_row = (max_mapped_features(maps) if maps else F.size("indices")) + 1

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Serialize the task's single block, holding one batch in memory at a time."""
        for batch_id, batch in enumerate(map(pa.table, batches)):
            payload = (
                (None, batch)
                if maps
                else (
                    _encode_entries(*row_entries(batch)),
                    batch.drop_columns(_ENTRY_COLUMNS),
                )
            )
            serialized = pickle.dumps(payload, protocol=5)
            parts = [
                serialized[start : start + _PART_BYTES]
                for start in range(0, len(serialized), _PART_BYTES)
            ]
            key_cols = {
                name: pa.repeat(batch[name][0], len(parts))
                for name in ("problem", "block")
            }
            order_cols = {
                "batch": np.full(len(parts), batch_id),
                "part": np.arange(len(parts)),
            }
            yield pa.record_batch({**key_cols, **order_cols, "packed": parts})

    with ExitStack() as stack:
        with cached(rows):
            problem_stats = sorted(
                rows.groupBy("problem")
                .agg(F.sum(entries_per_row), F.count("*"))
                .collect()
            )
            blocks = {
                problem: math.ceil(num_entries / block_entries)
                for problem, num_entries, _ in problem_stats
            }
            block_counts = blocks or {0: 1}
            num_tasks = max(1, sum(blocks.values()))
            offset = look_up_by_problem(
                dict(zip(block_counts, accumulate(block_counts.values(), initial=0)))
            )
            block_id = (
                offset
                + F.pmod(
                    F.xxhash64(F.lit("block"), "row_id"),
                    look_up_by_problem(block_counts),
                )
            ).cast("int")
            partitioned_df = rows.withColumn("block", block_id).repartitionById(
                num_tasks, "block"
            )
            # Sort the rows so that task retries are deterministic.
            parts = partitioned_df.sortWithinPartitions("row_id").mapInArrow(
                serialize_batches, _PARTS_SCHEMA
            )
            parts = stack.enter_context(
                cached(parts.repartitionById(num_tasks, "block"))
            )
            parts.count()
        yield Placement(
            parts, blocks, {problem: count for problem, _, count in problem_stats}, maps
        )


def _encode_entries(
    row_sizes: np.ndarray, feature_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Encode entries for `DesignMatrix`: prepend the intercept to each row and dictionary-encode the columns."""
    row_offsets = np.cumsum(row_sizes) - row_sizes
    encoded = pa.array(
        np.insert(feature_indices, row_offsets, INTERCEPT_INDEX)
    ).dictionary_encode()
    indices, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return (
        indices,
        row_sizes + 1,
        inverse.astype(np.int32)[encoded.indices.to_numpy()],
        np.insert(values, row_offsets, 1),
    )


def _iter_encoded_batches(maps: KernelMaps, parts: pa.Table) -> Iterator[tuple]:
    """Deserialize each batch of a block and yield its rows, followed by their encoded entries."""
    chunks = parts["packed"]
    batch_ids = parts["batch"].to_numpy()
    for _, positions in groupby(
        np.lexsort([parts["part"].to_numpy(), batch_ids]), batch_ids.item
    ):
        entries, rows = pickle.loads(b"".join(chunks[i].as_buffer() for i in positions))
        if maps:
            entries = _encode_entries(
                *maps[rows["problem"][0].as_py()].row_entries(rows)
            )
            rows = rows.drop_columns(_ENTRY_COLUMNS)
        yield rows, *entries


def _unpack_design_matrix(
    maps: KernelMaps, parts: pa.Table
) -> tuple[DesignMatrix, pa.Table]:
    rows, feature_indices, row_sizes, columns, values = zip(
        *_iter_encoded_batches(maps, parts)
    )
    indices, inverse = np.unique(np.concatenate(feature_indices), return_inverse=True)
    columns = map(
        np.take, np.split(inverse, np.cumsum(list(map(len, feature_indices)))), columns
    )
    rows = pa.concat_tables(rows)
    entries = (indices, zip(row_sizes, columns, values))
    return (
        DesignMatrix(
            (
                rows["label"].to_numpy()
                if "label" in rows.column_names
                else np.ones(len(rows))
            ),
            *entries,
        ),
        rows,
    )


def _apply_with_design_matrix(
    maps: KernelMaps, work: Callable[..., pa.Table], parts: pa.Table, facts: pa.Table
) -> pa.Table:
    return work(*_unpack_design_matrix(maps, parts), facts)
