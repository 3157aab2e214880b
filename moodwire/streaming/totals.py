"""Running totals since the start of a stream: exact, deduplicated, or approximated in bounded memory."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.counts import (
    DEFAULT_EXCLUSIONS,
    CountExclusions,
    count_by,
    count_topic_items,
    words,
)
from moodwire.operators.deliveries import deduplicate_keep_earliest
from moodwire.operators.envelopes import decode_envelopes, sum_counts, explode_envelopes
from moodwire.operators.leaderboards import (
    BOARD_SCHEMA,
    BOARD_SIZES,
    build_exact_boards,
)
from moodwire.operators.sketches import FREQUENT_WORDS_SCHEMA, FrequentWordsSketch
from moodwire.session import cached, run_in_parallel
from moodwire.sources.folders import Folder
from moodwire.sources.outputs import BatchLog, MergeOnReadTable, SnapshotTable
from moodwire.sources.tables import get_bytes_per_batch
from moodwire.streaming.job import ValidatingJob, StreamJob, await_all_queries

COUNTS_SCHEMA = "topic string, item string, n bigint"
TOTALS_SCHEMA = f"{COUNTS_SCHEMA}, envelopes bigint, last_arrived_at timestamp"


class RunningTotals(ValidatingJob):
    """Maintains the `totals` table with the exact total of every item on the four count topics.

    Each batch parses its envelopes once and writes only their sums, regardless of how many items were seen before.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = MergeOnReadTable(
            spark, f"{folder}/totals", TOTALS_SCHEMA, _merge_totals
        )

    def check(self, batch_df: DataFrame) -> DataFrame:
        return decode_envelopes(batch_df)

    def consume(self, valid_df: DataFrame, batch_id: int) -> None:
        self.totals.merge(_aggregate_envelopes(valid_df), batch_id)


class ExactLeaderboards(ValidatingJob):
    """Maintains the running `totals` of the count topics and the `boards` table of top items per topic."""

    def __init__(
        self, spark: SparkSession, folder: str, sizes: Mapping[str, int] = BOARD_SIZES
    ):
        super().__init__(spark, folder)
        self._leading = LeaderboardAggregator(
            spark, folder, TOTALS_SCHEMA, _merge_totals, sizes
        )
        self.totals, self.boards = self._leading.totals, self._leading.boards

    def start(
        self, source: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        return self._leading.follow(super().start(source, every), every)

    def check(self, batch_df: DataFrame) -> DataFrame:
        return decode_envelopes(batch_df)

    def consume(self, valid_df: DataFrame, batch_id: int) -> None:
        self._leading.add(_aggregate_envelopes(valid_df), batch_id)


class LeaderboardAggregator(StreamJob):
    """Aggregates the partial counts written by an upstream job into the `totals` and `boards` tables.

    The totals are held in Spark's state store, so the cost of ranking scales with the number of items in a batch
    and no full scan is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        sizes: Mapping[str, int],
    ):
        super().__init__(spark, folder)
        self._schema = schema
        self._add_up = aggregate_fn
        self.sizes = sizes
        self._parts = BatchLog(spark, f"{folder}/parts", schema)
        self.totals = MergeOnReadTable(
            spark, f"{folder}/totals", schema, _get_latest_totals
        )
        self.boards = SnapshotTable(spark, f"{folder}/boards", BOARD_SCHEMA)

    def add(self, counts: DataFrame, part_id: int) -> None:
        """Append partial counts under `part_id`, skipping the write if that part already exists."""
        self._parts.append(counts, part_id)

    def follow(
        self, upstream_queries: list[StreamingQuery], every: timedelta | None
    ) -> list[StreamingQuery]:
        """Start aggregating concurrently with the upstream queries, or after they finish if `every` is None."""
        if every is None:
            await_all_queries(upstream_queries)
        parts_dir = Folder(self.spark, f"{self.folder}/parts")
        parts_dir.create()
        reader = self.spark.readStream.schema(self._schema).option(
            "maxBytesPerTrigger", get_bytes_per_batch(self.spark)
        )
        totals = self._add_up(reader.parquet(parts_dir.path, recursiveFileLookup=True))
        return [*upstream_queries, self._start_aggregate(totals, every, name="totals")]

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the updated totals and rebuild the leaderboards.

        Totals never decrease, so only the previous top items and the updated items need to be ranked.
        """
        leaders = self.boards.read(before=batch_id).drop("rank")
        boards = build_exact_boards(
            _get_latest_totals(leaders.unionByName(batch_df.select(*leaders.columns))),
            self.sizes,
        )
        write_tasks = [
            lambda: self.totals.merge(batch_df, batch_id),
            lambda: self.boards.write(boards, batch_id),
        ]
        run_in_parallel(batch_df.sparkSession, write_tasks)


class DeduplicatedTotals(StreamJob):
    """Maintains the `totals` table for the four count topics over a stream of posts, deduplicated by post ID.

    Only a post's earliest delivery is counted, no matter how late a duplicate arrives. The state store
    holds only each post's ID and its first-seen and last-seen timestamps.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: CountExclusions = DEFAULT_EXCLUSIONS,
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.totals = MergeOnReadTable(
            spark, f"{folder}/totals", COUNTS_SCHEMA, sum_counts
        )

    def start(
        self, source: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        # dropDuplicates would keep an arbitrary delivery within a batch and shuffle every duplicate. Instead,
        # detect new IDs by aggregating the batch timestamp, which is constant per batch and stable on replay.
        is_new_flags = (
            source.select("post_id", F.current_timestamp().alias("seen_at"))
            .groupBy("post_id")
            .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        )
        deliveries = source.select(
            "post_id", "arrived_at", "text", "hashtags", "user_location", "polarity"
        )
        return [
            self._start_aggregate(
                deliveries.unionByName(is_new_flags, allowMissingColumns=True), every
            )
        ]

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Count the earliest delivery of each post flagged `is_new`."""
        new_posts = deduplicate_keep_earliest(
            batch_df, F.bool_or("is_new").alias("is_new")
        ).filter("is_new")
        self.totals.merge(count_topic_items(new_posts, rules=self.rules), batch_id)


class FrequentWordTracker(StreamJob):
    """Tracks the frequent words in a stream of posts using a sketch of `counters` rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        counters: int = 10_000,
        rules: CountExclusions = DEFAULT_EXCLUSIONS,
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.summary = SnapshotTable(spark, f"{folder}/summary", FREQUENT_WORDS_SCHEMA)
        self._sketch = FrequentWordsSketch(counters)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(count_by(words(batch_df, rules=self.rules), "word")) as counts:
            self.summary.write(
                self._sketch.add(self.summary.read(before=batch_id), counts), batch_id
            )

    def report(self, min_share: float = 0.001) -> DataFrame:
        """Return every word that may account for at least `min_share` of all words seen so far."""
        return self._sketch.report(self.summary.read(), min_share)


def _aggregate_envelopes(envelopes: DataFrame) -> DataFrame:
    return _merge_totals(
        explode_envelopes(envelopes).selectExpr(
            "*", "1L AS envelopes", "arrived_at AS last_arrived_at"
        )
    )


def _merge_totals(parts: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("n", "envelopes"))
    return parts.groupBy("topic", "item").agg(
        *sum_exprs, F.max("last_arrived_at").alias("last_arrived_at")
    )


def _get_latest_totals(versions: DataFrame) -> DataFrame:
    """Return the latest totals for each item. Totals never decrease, so each column's maximum is its latest value."""
    max_exprs = [
        F.max(name).alias(name)
        for name in versions.columns
        if name not in ("topic", "item")
    ]
    return versions.groupBy("topic", "item").agg(*max_exprs)
