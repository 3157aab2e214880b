"""Shared DataFrame utilities for the operators: durable checkpoints, salted joins and size-bounded sampling."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import call

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.operators.lookup import LookupTable
from moodwire.sources.folders import Folder, scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FAST_ZSTD = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_CORES_PER_NARROW_FILE = 3
_NUM_SALTS = 64
_ROW_OVERHEAD_BYTES = 256
_TIERS_PER_HALVING = 8


class Checkpoints:
    """Successive states of one table, as Parquet under `spark.checkpoint.dir`. Only the newest stays on disk."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, scratch_path(spark, "table"))
        self._version = 0

    def save(self, df: DataFrame, narrow: bool = False) -> DataFrame:
        """Write `df` and read it back, letting Spark clean up the shuffle files that are no longer needed.

        Set `narrow` for data much smaller than the corpus, to write a few files instead of one per shuffle partition.
        """
        if narrow:
            df = df.repartition(
                max(
                    2,
                    self._spark.sparkContext.defaultParallelism
                    // _CORES_PER_NARROW_FILE,
                )
            )
        self._version += 1
        name, conf = str(self._version), self._spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            self._folder.publish(name, df.write.options(**_FAST_ZSTD).parquet)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
        self._folder.retire(str(self._version - 1))
        return self._spark.read.schema(df.schema).parquet(self._folder.child(name))


def store(df: DataFrame, narrow: bool = False) -> DataFrame:
    """Materialize `df` to shared storage, so it is computed once and survives executor loss."""
    return Checkpoints(df.sparkSession).save(df, narrow)


class _PickleByValue:
    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return cloudpickle.loads, (self._pickled,)


class _DeferredBuild:
    def __init__(self, factory: Callable, parts: tuple):
        self._build = _PickleByValue(factory)
        self._parts = parts

    def __reduce__(self):
        return call, (self._build, *self._parts)


def share(spark: SparkSession, factory: Callable, *parts) -> Broadcast:
    """Broadcast the size-bounded model `factory(*parts)`. It is larger than its inputs, so it is built on read.

    The code is serialized with it, so executors don't need this package installed.
    """
    return spark.sparkContext.broadcast(_DeferredBuild(factory, parts))


def pack_row() -> Column:
    """Pack all columns into the struct `row` to avoid clashes with temporary columns. Undo with `select("row.*")`."""
    return F.struct("*").alias("row")


def unpack_row_with_results(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns packed by `pack_row`, adding or replacing `result_columns`."""
    row = reduce(
        lambda acc, name: acc.withField(name, F.col(name)), result_columns, F.col("row")
    )
    return df.select(row.alias("row")).select("row.*")


def document_key() -> Column:
    """Return the composite document key. It is null-safe in joins and distinguishes texts that share an id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add every field of `struct_column` as a top-level column, replacing any column of the same name."""
    field_names = df.select(struct_column).schema[0].dataType.names
    return df.withColumns({name: struct_column[name] for name in field_names})


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    salt_by: str,
    having: str = "true",
) -> DataFrame:
    """Add group-level aggregates to each row, and keep the groups whose aggregates satisfy `having`.

    Equivalent to a window aggregation, but avoids sending a whole group to one task. Groups are partially
    aggregated before the shuffle, then joined back using only the salts of `salt_by` that occur in each group.
    """
    salted_df = df.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS)))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups_df = (
        salted_df.groupBy(*keys)
        .agg(*agg_exprs, F.expr("bit_or(shiftleft(1L, salt)) AS salts"))
        .filter(having)
    )
    return salted_df.join(
        _explode_salts(groups_df).hint("shuffle_hash"), [*keys, "salt"]
    ).drop("salt")


def _explode_salts(groups_df: DataFrame) -> DataFrame:
    """Emit one row per set bit in `salts`. Most groups have few set bits, so each is found by binary search."""
    exploded_df = groups_df.selectExpr(
        "*", "explode(sequence(1, bit_count(salts))) AS nth_highest", "0 AS salt"
    )
    for power in reversed(range(_NUM_SALTS.bit_length() - 1)):
        in_upper_half = (
            f"bit_count(shiftrightunsigned(salts, salt + {2**power})) >= nth_highest"
        )
        exploded_df = exploded_df.withColumn(
            "salt", F.expr(f"salt + if({in_upper_half}, {2**power}, 0)")
        )
    return exploded_df.drop("salts", "nth_highest")


def bounded_sample(df: DataFrame, max_bytes: int, stratum: Column) -> DataFrame:
    """Return a deterministic sample whose `n_bytes` total at most `max_bytes`, with an equal budget per stratum.

    A hash of `doc_id` assigns rows to increasingly rare tiers. Each stratum includes tiers, rarest first, while
    they fit its budget. Its rarest tier, usually a single row, is always included. Each row adds 256 bytes of
    overhead, which also bounds the row count. Rows with a null stratum are excluded.
    """
    tier = F.floor(
        -_TIERS_PER_HALVING * F.log2(hash_to_uniform("doc_id", F.lit("sample")))
    )
    tiered_df = df.select(pack_row(), stratum.alias("stratum"), tier.alias("tier"))
    row_size = F.col("row.n_bytes") + _ROW_OVERHEAD_BYTES
    tier_sizes_df = store(
        tiered_df.filter("stratum IS NOT NULL")
        .groupBy("stratum", "tier")
        .agg(F.sum(row_size).alias("size"))
    )
    budget = max_bytes // max(1, tier_sizes_df.select("stratum").distinct().count())
    running_size = F.sum("size").over(
        Window.partitionBy("stratum").orderBy(F.desc("tier"))
    )
    selected_tiers_df = tier_sizes_df.withColumn("so_far", running_size).filter(
        f"so_far <= {budget} OR so_far = size"
    )
    min_tiers_df = store(
        selected_tiers_df.groupBy("stratum").agg(F.min("tier").alias("lowest"))
    )
    # Use a literal so the predicate is pushed down to the scan, below any join in `df`.
    global_min_tier = min_tiers_df.agg(F.min("lowest")).first()[0] or 0
    candidates_df = tiered_df.filter(F.col("tier") >= global_min_tier)
    return (
        LookupTable(min_tiers_df, ["stratum"])
        .attach(candidates_df)
        .filter("tier >= lowest")
        .select("row.*")
    )
