"""Top-k ranking and consecutive row numbering without shuffling a whole group to a single task."""

from collections import defaultdict
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.sql import ColumnOrName
from moodwire.sources.folders import materialize

# monotonically_increasing_id() stores the row number in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


def order_by_count(item_col: str, count_col: str = "n") -> list[Column]:
    """Return the leaderboard sort order: count descending, then item in code point order with nulls last."""
    return [F.desc(count_col), F.asc_nulls_last(item_col)]


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the top `k` rows, globally or per group, with a 1-based rank.

    Each task keeps only its local top `k` rows per group before the shuffle, so skewed groups add no
    extra cost. For grouped rankings, Spark applies this for `k` up to `windowGroupLimitThreshold` (1,000).
    """
    candidates = df if by else df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in by]
    return (
        candidates.withColumn(rank, row_number)
        .filter(F.col(rank) <= k)
        .select(*by, rank, *other_cols)
    )


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers assigned, and the row count of each group."""

    rows: DataFrame
    sizes: dict[Any, int]


def assign_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: str | None = None,
    name: str = "position",
    start: int = 0,
) -> NumberedRows:
    """Assign consecutive row numbers, globally or per value of a low-cardinality, non-null grouping column.

    Rows are range-partitioned, sorted by `order_by` and materialized, which keeps partition assignments
    stable even if an executor is lost. Each row number is the row count of all preceding partitions plus
    the row's offset within its own. Only one count per partition and group is collected to the driver.
    """
    group_cols = [by] if by else []
    # Break ties by source partition ID so that large runs of identical rows can be split across partitions.
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *group_cols, *order_by, "_origin"
    )
    sorted_df = partitioned.drop("_origin").sortWithinPartitions(*group_cols, *order_by)
    indexed = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int").alias("_partition")
    partition_stats = indexed.groupBy(partition_id, *group_cols).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )

    partition_offsets = {}
    group_offsets = {}
    group_sizes = defaultdict(int)
    offset = 0
    for stats in sorted(partition_stats.collect(), key=lambda row: row["_first"]):
        group = stats[by] if by else None
        partition_offsets.setdefault(stats["_partition"], offset)
        group_offsets.setdefault(group, offset)
        group_sizes[group] += stats["_rows"]
        offset += stats["_rows"]

    partitions = range(max(partition_offsets, default=0) + 1)
    offsets_sql = ", ".join(
        f"{start + partition_offsets.get(p, 0) - (p << _ROW_BITS)}L" for p in partitions
    )
    row_number = F.col("_place") + F.get(F.expr(f"array({offsets_sql})"), partition_id)
    if by and group_sizes:
        row_number -= F.create_map(
            *(F.lit(x) for pair in group_offsets.items() for x in pair)
        )[F.col(by)]
    return NumberedRows(
        indexed.withColumn(name, row_number).drop("_place"), dict(group_sizes)
    )
