"""Joins between a large, skewed table and a lookup table, such as words and their weights."""

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from moodwire.sources.folders import materialize

MAX_HOT_KEYS = 1000
SALT_BUCKETS = 256
_SAMPLE_FRACTION = 0.01
_BYTE_UNITS = "bkmgtp"


class LookupTable:
    """A flat lookup table with few rows per key. It is read more than once, so it should be materialized.

    It is broadcast only if its measured size is within `spark.sql.autoBroadcastJoinThreshold`.
    Larger tables use a shuffle join, with hot keys salted to spread them across tasks.
    """

    def __init__(self, table: DataFrame, join_keys: Sequence[str]):
        self.table, self.keys = table, list(join_keys)

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the table's uncompressed size is within the broadcast threshold."""
        string_cols = [
            field.name
            for field in self.table.schema
            if isinstance(field.dataType, StringType)
        ]
        fixed_bytes = 8 * (len(self.table.columns) + 1)
        row_bytes_sql = " + ".join(
            [
                str(fixed_bytes),
                *(f"coalesce(octet_length(`{name}`), 0)" for name in string_cols),
            ]
        )
        total_bytes = self.table.selectExpr(
            f"coalesce(sum({row_bytes_sql}), 0)"
        ).first()[0]
        return total_bytes <= _get_broadcast_threshold(self.table.sparkSession)

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to `df` with an `inner` or `left` join."""
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), self.keys, how)
        # The sample only affects partitioning. Every row is joined, whichever hot keys are detected.
        sampled_keys = df.select(F.xxhash64(*self.keys).alias("_key")).sample(
            _SAMPLE_FRACTION, seed=0
        )
        top_key_counts = (
            sampled_keys.groupBy("_key")
            .count()
            .filter("count > 1")
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        hot_keys = materialize(
            top_key_counts.select("_key", F.lit(SALT_BUCKETS).alias("_salts"))
        )
        salted = self._with_salts(df, hot_keys).withColumn(
            "_salt", F.pmod(F.hash(*df.columns), "_salts")
        )
        replicated = self._with_salts(self.table, hot_keys).withColumn(
            "_salt", F.expr("explode(sequence(0, _salts - 1))")
        )
        return (
            salted.drop("_salts")
            .join(replicated.drop("_salts"), [*self.keys, "_salt"], how)
            .drop("_salt")
        )

    def _with_salts(self, df: DataFrame, hot_keys: DataFrame) -> DataFrame:
        joined = df.withColumn("_key", F.xxhash64(*self.keys)).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return joined.select(
            *df.columns, F.coalesce("_salts", F.lit(1)).alias("_salts")
        )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.match(rf"(-?\d+)([{_BYTE_UNITS}]?)", setting).groups()
    return int(amount) * 1024 ** _BYTE_UNITS.index(unit)
