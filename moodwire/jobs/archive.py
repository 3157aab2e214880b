"""Tables loaded incrementally, one day of deliveries at a time.

Loads are idempotent and commit atomically at the end: an interrupted load can be retried, and
rerunning a completed load changes nothing. Only load a day after it has ended.
"""

import json
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import schemas
from moodwire.functions.clock import DAY, utc_date
from moodwire.operators.counts import (
    DEFAULT_EXCLUSIONS,
    CountExclusions,
    explode_topic_items,
)
from moodwire.operators.deliveries import deduplicate_keep_latest
from moodwire.operators.envelopes import sum_counts
from moodwire.operators.validation import accepted, check, rejected
from moodwire.sources.folders import Folder
from moodwire.sources.outputs import BatchLog, DailyTable, Versions

_DELIVERY_COLUMNS = [
    "post_id",
    "text",
    "fetched_at",
    "hashtags",
    "user_location",
    "polarity",
    "arrived_at",
]
_ARCHIVE_SCHEMA = """
    post_id bigint, text string, fetched_at timestamp, hashtags array<string>, user_location string,
    polarity double, arrived_at timestamp, first_arrived_at timestamp, deliveries bigint
"""
_MERGED_DAYS_FILE = "_days.json"
_HISTORY_SCHEMA = "fetched_day date, topic string, item string, n bigint"


class PostArchive:
    """Merge-on-read table of the latest version of each post, with its first arrival time and delivery count.

    Each load writes only that day's posts. Compaction runs when there are more than two unmerged loads
    and their size in bytes is at least `COMPACT_AT` times that of the latest compacted version.
    """

    COMPACT_AT = 2

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._loads = BatchLog(spark, f"{output_dir}/posts/loads", _ARCHIVE_SCHEMA)
        self._compacted = Versions(spark, f"{output_dir}/posts/compacted")

    def load(self, day: date, deliveries_df: DataFrame) -> None:
        """Upsert the posts that arrived on `day`."""
        arrival_aggs = F.min("arrived_at").alias("first_arrived_at"), F.count_distinct(
            "arrived_at"
        ).alias("deliveries")
        self._loads.append(
            deduplicate_keep_latest(
                deliveries_df.select(*_DELIVERY_COLUMNS), *arrival_aggs
            ),
            day.toordinal(),
        )
        batch_ids = self._loads.batches.numbers()
        base_versions = self._compacted.numbers()[-1:]
        unmerged_ids = self._unmerged(batch_ids, base_versions)
        if len(unmerged_ids) > 2 and self._loads.batches.size(
            unmerged_ids
        ) >= self.COMPACT_AT * self._compacted.size(base_versions):
            self._compacted.publish(partial(self._compact, batch_ids, base_versions))

    def read(self) -> DataFrame:
        """Return the current snapshot of the archive."""
        return self._merged(
            self._loads.batches.numbers(), self._compacted.numbers()[-1:]
        )

    def _compact(
        self, batch_ids: list[int], base_versions: list[int], path: str
    ) -> None:
        self._merged(batch_ids, base_versions).write.parquet(path)
        Folder(self._spark, path).write_text(_MERGED_DAYS_FILE, json.dumps(batch_ids))

    def _unmerged(self, batch_ids: list[int], base_versions: list[int]) -> set[int]:
        manifests = (
            Folder(self._spark, self._compacted.path(version)).read_text(
                _MERGED_DAYS_FILE
            )
            for version in base_versions
        )
        return set(batch_ids).difference(*map(json.loads, manifests))

    def _merged(self, batch_ids: list[int], base_versions: list[int]) -> DataFrame:
        combined_df = self._loads.read_batches(self._unmerged(batch_ids, base_versions))
        for version in base_versions:
            combined_df = combined_df.union(
                self._spark.read.schema(_ARCHIVE_SCHEMA).parquet(
                    self._compacted.path(version)
                )
            )
        arrival_aggs = F.min("first_arrived_at").alias("first_arrived_at"), F.sum(
            "deliveries"
        ).alias("deliveries")
        return deduplicate_keep_latest(combined_df, *arrival_aggs)


class DailyCounts:
    """Counts for the four topics, partitioned by fetch date. Late-arriving posts update earlier partitions."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: CountExclusions = DEFAULT_EXCLUSIONS,
    ):
        self.rules = rules
        self.rejects = BatchLog(
            spark,
            f"{output_dir}/rejects",
            f"{schemas.TABLE_SCHEMAS['posts']}, reason string",
        )
        self.table = DailyTable(
            spark, f"{output_dir}/history", _HISTORY_SCHEMA, "fetched_day"
        )

    def load(self, day: date, deliveries_df: DataFrame) -> None:
        """Load the posts that arrived on `day`, overwriting only the affected `fetched_day` partitions."""
        if self.table.has_load(day):
            return
        checked_df = check(
            deliveries_df, {"fetched_at is missing": "fetched_at IS NULL"}
        )
        valid_df = accepted(checked_df).withColumn(
            "fetched_day", utc_date("fetched_at")
        )
        self.rejects.append(rejected(checked_df), day.toordinal())
        affected_days = _days(valid_df, F.col("fetched_day"))
        new_counts_df = explode_topic_items(
            valid_df, "fetched_day", rules=self.rules
        ).withColumn("n", F.lit(1))
        self.table.replace_days(
            sum_counts(
                self.table.read(affected_days).unionByName(new_counts_df), "fetched_day"
            ),
            day,
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the daily counts."""
        return self.table.read()


def filter_by_arrival_date(posts_df: DataFrame, day: date) -> DataFrame:
    """Return the posts that arrived on the given UTC date, using a range filter to allow predicate pushdown."""
    start = datetime.combine(day, time(), UTC)
    return posts_df.filter(
        (F.col("arrived_at") >= start) & (F.col("arrived_at") < start + DAY)
    )


def split_by_arrival_date(posts_df: DataFrame) -> list[tuple[date, DataFrame]]:
    """Return a (date, posts) pair for each UTC arrival date, sorted by date."""
    return [
        (day, filter_by_arrival_date(posts_df, day))
        for day in _days(posts_df, utc_date("arrived_at"))
    ]


def _days(df: DataFrame, date_col: Column) -> list[date]:
    return sorted(day for (day,) in df.select(date_col).distinct().collect())
