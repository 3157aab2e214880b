"""Output tables stored as plain Parquet in atomically published version directories.

Nothing is overwritten in place. Readers never see partial writes, a failed run leaves the previous
version intact, and a micro-batch replayed after a restart is skipped because its version already exists.
"""

from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodwire.sources.folders import Folder
from moodwire.sources.tables import create_empty_df

# Estimated cost of opening one change directory, expressed as the equivalent number of bytes scanned.
_FOLDER_BYTES = 2**22


def format_version_name(version: int) -> str:
    """Return the directory name for a version or batch ID, zero-padded so that names sort numerically."""
    return f"{version:012d}"


class Versions:
    """The numbered version subdirectories of a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the published version numbers in ascending order, optionally only those below `before`."""
        versions = (int(name) for name in self._folder.names() if name.isdigit())
        return [version for version in versions if before is None or version < before]

    def path(self, version: int) -> str:
        """Return the path of `version`."""
        return self._folder.child(format_version_name(version))

    def size(self, versions: Iterable[int]) -> int:
        """Return the total size of `versions` in bytes."""
        return sum(
            self._folder.size(format_version_name(version)) for version in versions
        )

    def latest_path(self) -> str:
        """Return the path of the latest version."""
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        return self.path(versions[-1])

    def publish(
        self, write_fn: Callable[[str], None], version: int | None = None
    ) -> str:
        """Write `version` (by default the next one) with `write_fn` unless it exists, and return its path."""
        if version is None:
            version = max(self.numbers(), default=-1) + 1
        self._folder.publish(format_version_name(version), write_fn)
        return self.path(version)

    def retire(self, versions: Iterable[int]) -> None:
        """Delete the given versions, skipping any that this instance did not publish."""
        for version in versions:
            self._folder.retire(format_version_name(version))


def write_output(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` as a new version of the table at `path` and return the stored table."""
    version_path = Versions(df.sparkSession, path).publish(
        partial(df.write.parquet, partitionBy=partition_by)
    )
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def read_output(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the latest version of a table written by `write_output`, `write_validated` or `SnapshotTable`."""
    return spark.read.load(Versions(spark, path).latest_path(), "parquet", schema)


class ValidationResult(NamedTuple):
    """The stored accepted and rejected rows of a validated input."""

    accepted: DataFrame
    rejected: DataFrame


def write_validated(validated_df: DataFrame, path: str) -> ValidationResult:
    """Write a new version of the table at `path`, quarantining rows with a non-null `reason` in the same pass.

    Those rows go to `outcome=rejected` with their raw `payload`, if any; the rest go to `outcome=accepted`.
    """
    with_outcome_df = validated_df.withColumn(
        "outcome", F.expr("if(reason IS NULL, 'accepted', 'rejected')")
    )
    stored_df = write_output(with_outcome_df, path, partition_by="outcome")
    return ValidationResult(
        accepted=stored_df.filter("outcome = 'accepted'").drop(
            "outcome", "reason", "payload"
        ),
        rejected=stored_df.filter("outcome = 'rejected'").drop("outcome"),
    )


class BatchLog:
    """An append-only table with one directory per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = schema
        self.batches = Versions(spark, path)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. No-op if `batch_id` has already been written."""
        self.batches.publish(
            _conform_to_schema(df, self._schema).write.parquet, batch_id
        )

    def append_if_any(self, df: DataFrame, batch_id: int) -> None:
        """Like `append`, but create no directory for an empty batch. Use when `df` is often empty and cheap to read."""
        if not df.isEmpty():
            self.append(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID below `before`."""
        return self.read_batches(self.batches.numbers(before))

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read only the given batches."""
        return _read(
            self._spark,
            [self.batches.path(batch_id) for batch_id in batch_ids],
            self._schema,
        )


class SnapshotTable:
    """A table with one full snapshot per batch. Each run retains its last `keep` versions for slow readers."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keep: int = 30):
        self._spark = spark
        self._schema = schema
        self._keep = max(keep, 2)
        self.versions = Versions(spark, path)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the snapshot for `batch_id` unless it already exists, and return the stored snapshot."""
        path = self.versions.publish(
            _conform_to_schema(df, self._schema).write.parquet, batch_id
        )
        self.versions.retire(self.versions.numbers()[: -self._keep])
        return _read(self._spark, [path], self._schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one preceding batch `before`. The result is empty if none exists."""
        latest_versions = self.versions.numbers(before)[-1:]
        return _read(
            self._spark,
            [self.versions.path(version) for version in latest_versions],
            self._schema,
        )


class MergeOnReadTable:
    """A keyed table that merges changes on read to avoid a full rewrite on every batch.

    Each batch stores only its own rows. Reads apply `merge_fn`, an aggregation by key, to the latest
    compacted version and all later batches. Every `compact_every` batches, the table is compacted if those batches
    cost at least as much to read as the compacted version. This keeps rewrite cost proportional to change volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_every: int = 30,
    ):
        self._spark, self._schema = spark, schema
        self._changes = Versions(spark, f"{path}/changes")
        self._compacted = SnapshotTable(spark, f"{path}/compacted", schema, keep=2)
        self._merge = merge_fn
        self._compact_every = compact_every

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table, unless it has already been merged."""
        self._changes.publish(
            _conform_to_schema(df, self._schema).write.parquet, batch_id
        )
        compacted_version = self._compacted_at()
        versions = self._changes.numbers()
        pending_versions = [
            version for version in versions if version > compacted_version
        ]
        if (
            pending_versions
            and len(pending_versions) % self._compact_every == 0
            and self._outweigh_compacted(pending_versions)
        ):
            self._compacted.write(self.read(), versions[-1])
            self._changes.retire(
                version for version in versions if version <= compacted_version
            )

    def read(self) -> DataFrame:
        """Read the merged table, with one row per key."""
        compacted_version = self._compacted_at()
        compacted_df = self._compacted.read(before=compacted_version + 1)
        change_paths = [
            self._changes.path(version)
            for version in self._changes.numbers()
            if version > compacted_version
        ]
        return self._merge(
            compacted_df.unionByName(_read(self._spark, change_paths, self._schema))
        )

    def _outweigh_compacted(self, versions: list[int]) -> bool:
        snapshots = self._compacted.versions
        return self._changes.size(versions) + len(
            versions
        ) * _FOLDER_BYTES >= snapshots.size(snapshots.numbers()[-1:])

    def _compacted_at(self) -> int:
        return max(self._compacted.versions.numbers(), default=-1)


class DailyTable:
    """A date-partitioned table populated by idempotent daily loads.

    Each load writes `<sequence>_<load date>/part=<day>` only for the partitions it changes. Reads use
    the latest version of each partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, day_column: str):
        self._spark = spark
        self._schema = schema
        self._day_column = day_column
        self._folder = Folder(spark, path)

    def has_load(self, load_date: date) -> bool:
        """Return whether the load for `load_date` has been committed."""
        return bool(self._folder.names(f"*_{load_date}"))

    def replace_days(self, df: DataFrame, load_date: date) -> None:
        """Commit a load, atomically replacing every date partition present in `df`."""
        partitioned_df = _conform_to_schema(df, self._schema).withColumn(
            "part", F.col(self._day_column)
        )
        load_name = f"{format_version_name(len(self._folder.names()))}_{load_date}"
        self._folder.publish(
            load_name, partitioned_df.write.partitionBy("part").parquet
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for `days`."""
        paths = [
            self._folder.child(name)
            for day, name in self._newest().items()
            if days is None or day in days
        ]
        return _read(self._spark, paths, self._schema)

    def superseded(self) -> list[str]:
        """Return the partition paths superseded by later loads. They can be deleted once no reader uses them."""
        all_partitions = self._folder.names("*/part=*")
        # List current partitions second, so a load committed between the two listings is not reported as superseded.
        current_partitions = set(self._newest().values())
        return [
            self._folder.child(name)
            for name in all_partitions
            if name not in current_partitions
        ]

    def _newest(self) -> dict[date, str]:
        return {
            date.fromisoformat(name.split("=")[-1]): name
            for name in self._folder.names("*/part=*")
        }


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    return df.to(StructType.fromDDL(schema))


def _read(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )
