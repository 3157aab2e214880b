"""Read the raw status feed from JSON Lines files that an external collector writes to a landing directory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.sql import ColumnOrName


def read_landed_lines(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read the lines of all files under `path` into the `status_lines` schema.

    Each line's `fetched_at` is the modification time of its file.
    """
    raw_df = (spark.readStream if streaming else spark.read).text(path)
    fetched_at = F.col("_metadata.file_modification_time").alias("fetched_at")
    return select_with_row_id(
        raw_df, "line_id", fetched_at, F.col("value").alias("payload")
    )


def select_with_row_id(
    df: DataFrame, id_column: str, *columns: ColumnOrName
) -> DataFrame:
    """Select `columns` from a file scan, prepending an ID hashed from each row's file, split and position.

    Duplicate rows get distinct IDs, and IDs are stable across task retries.
    """
    split_hash = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    return df.select(
        F.xxhash64(
            split_hash, F.arrow_udf(_number_rows_in_splits, "bigint")(split_hash)
        ).alias(id_column),
        *columns
    )


def _number_rows_in_splits(splits: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number the rows within each file split, relying on a task reading the whole split sequentially.

    Streaming supports neither window functions nor monotonically increasing IDs in the JVM.
    Only the split hash is sent to Python, not the full row.
    """
    row_counts = {}
    for batch in map(np.asarray, splits):
        row_numbers = np.arange(len(batch))
        for split_hash, start, count in zip(
            *np.unique(batch, return_index=True, return_counts=True)
        ):
            row_numbers[start : start + count] += row_counts.get(split_hash, 0) - start
            row_counts[split_hash] = row_counts.get(split_hash, 0) + count
        yield pa.array(row_numbers)
