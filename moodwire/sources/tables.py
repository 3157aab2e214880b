"""Batch and streaming readers for input tables, and helpers for creating small in-memory DataFrames."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire import schemas
from moodwire.sources.folders import Folder, scratch_path

# Jobs cache each micro-batch and replay it after a restart, so a large backlog is split into batches of this size.
BYTES_PER_BATCH_SETTING = "spark.moodwire.bytesPerBatch"
DEFAULT_BYTES_PER_BATCH = 2**37
_MIN_TIMESTAMP = -(2**62)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<table_name>.parquet` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream, oldest files first, in batches limited by `BYTES_PER_BATCH_SETTING`.

    This matches arrival order only if the files landed in that order. Otherwise use `replay_input`.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", get_bytes_per_batch(spark)
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def replay_input(
    spark: SparkSession, data_dir: str, table_name: str
) -> Iterator[DataFrame]:
    """Replay an unordered table as a stream in `arrived_at` order.

    The caller must drain the stream each time it is yielded. The table is range-partitioned into time periods
    of roughly one batch in size, and each iteration makes the next period available to the stream.
    """
    num_periods = max(
        1,
        math.ceil(
            Folder(spark, data_dir).size(f"{table_name}.parquet")
            / get_bytes_per_batch(spark)
        ),
    )
    df = read_input(spark, data_dir, table_name)
    arrival_micros = F.unix_micros("arrived_at")
    quantiles = [i / num_periods for i in range(1, num_periods)]
    boundaries = (
        quantiles
        and df.agg(
            F.percentile_approx(arrival_micros, quantiles, 10 * num_periods)
        ).first()[0]
    )
    folder = Folder(spark, scratch_path(spark, "replay"))
    period_starts = sorted({_MIN_TIMESTAMP, *(boundaries or ())})
    df.withColumn(
        "period", _find_period_start(arrival_micros, period_starts)
    ).write.partitionBy("period").parquet(folder.child("waiting"))
    Folder(spark, folder.child("released")).create()
    for start in period_starts:
        if folder.has(f"waiting/period={start}"):
            folder.reveal(f"waiting/period={start}", f"released/{start}")
        yield spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(
            folder.child("released"), recursiveFileLookup=True
        )


def _find_period_start(timestamp: Column, starts: Sequence[int]) -> Column:
    """Build a binary search expression for the latest of the sorted `starts` at or before `timestamp`."""
    if len(starts) == 1:
        return F.lit(starts[0])
    left = starts[: len(starts) // 2]
    right = starts[len(starts) // 2 :]
    return F.when(timestamp < right[0], _find_period_start(timestamp, left)).otherwise(
        _find_period_start(timestamp, right)
    )


def lines_as_messages(lines: DataFrame) -> DataFrame:
    """Rename the columns of landed status lines to match the common message schema."""
    return lines.withColumnsRenamed(
        {"line_id": "message_id", "fetched_at": "arrived_at"}
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to avoid a Python task on every evaluation."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from unions and joins."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def get_bytes_per_batch(spark: SparkSession) -> int:
    """Return the limit on bytes read from a file backlog per micro-batch."""
    return int(spark.conf.get(BYTES_PER_BATCH_SETTING, str(DEFAULT_BYTES_PER_BATCH)))
