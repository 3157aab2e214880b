"""Running totals backfilled from the post archive, then updated from the live topic after the cutover."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.counts import (
    DEFAULT_EXCLUSIONS,
    CountExclusions,
    count_topic_items,
)
from moodwire.operators.leaderboards import BOARD_SIZES
from moodwire.operators.messages import validate_stored_posts, decode_posts
from moodwire.operators.validation import accepted, rejected
from moodwire.session import run_in_parallel
from moodwire.sources.folders import Folder
from moodwire.streaming.job import ValidatingJob
from moodwire.streaming.totals import LeaderboardAggregator

_TOTALS_SCHEMA = "topic string, item string, archive_n bigint, live_n bigint, n bigint"


class BackfilledTotals(ValidatingJob):
    """Maintains the `totals` and `boards` tables over the posts in `archive` and the live posts that arrive later.

    The source can be any message stream, such as `KafkaTopics(...).subscribe(...)` with its starting offsets, batch
    size limit and security options. The archive is counted once, before the first stream starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive: DataFrame,
        sizes: Mapping[str, int] = BOARD_SIZES,
        rules: CountExclusions = DEFAULT_EXCLUSIONS,
    ):
        super().__init__(spark, folder)
        self.archive, self.rules = archive, rules
        self._leading = LeaderboardAggregator(
            spark, folder, _TOTALS_SCHEMA, _add_up, sizes
        )
        self.totals, self.boards = self._leading.totals, self._leading.boards

    def start(
        self, source: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        cutover = self._seed()
        live_df = (
            source
            if cutover is None
            else source.filter(F.col("arrived_at") > F.timestamp_micros(F.lit(cutover)))
        )
        return self._leading.follow(super().start(live_df, every), every)

    def check(self, batch_df: DataFrame) -> DataFrame:
        return decode_posts(batch_df).drop("created_at", "geo", "coordinates")

    def consume(self, valid_df: DataFrame, batch_id: int) -> None:
        counts = count_topic_items(valid_df, rules=self.rules)
        self._leading.add(
            counts.selectExpr("*", "0L AS archive_n", "n AS live_n"), batch_id + 1
        )

    def _seed(self) -> int | None:
        """Atomically write the archive's counts, rejects and cutover, then add the counts as part 0.

        Returns the cutover: the archive's latest arrival time, in epoch microseconds.
        """
        folder = Folder(self.spark, self.folder)
        folder.publish("archive", self._write_seed)
        self._leading.add(self.spark.read.parquet(folder.child("archive/counts")), 0)
        return (
            self.spark.read.parquet(folder.child("archive/cutover"))
            .select(F.unix_micros("cutover"))
            .first()[0]
        )

    def _write_seed(self, path: str) -> None:
        checked_df = validate_stored_posts(self.archive)
        counts = count_topic_items(accepted(checked_df), rules=self.rules).selectExpr(
            "*", "n AS archive_n", "0L AS live_n"
        )
        cutover_df = self.archive.agg(F.max("arrived_at").alias("cutover"))
        write_tasks = [
            lambda: counts.write.parquet(f"{path}/counts"),
            lambda: cutover_df.write.parquet(f"{path}/cutover"),
            lambda: rejected(checked_df).write.parquet(f"{path}/rejects"),
        ]
        run_in_parallel(self.spark, write_tasks)


def _add_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy("topic", "item").agg(
        *(F.sum(name).alias(name) for name in ("archive_n", "live_n", "n"))
    )
