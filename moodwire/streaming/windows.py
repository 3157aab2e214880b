"""Windowed counts over a stream of decoded posts ordered by arrival time."""

import json
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import schemas
from moodwire.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    format_interval,
    to_micros,
)
from moodwire.operators.counts import (
    DEFAULT_EXCLUSIONS,
    CountExclusions,
    count_topic_items,
)
from moodwire.operators.envelopes import INTERVAL, sum_counts
from moodwire.operators.trends import (
    BREAKDOWN_COLUMNS,
    breakdown_aggregates,
    combine_breakdowns,
    with_negative_share,
    with_sentiment,
)
from moodwire.operators.validation import accepted, check, rejected
from moodwire.session import cached, run_in_parallel
from moodwire.sources.folders import Folder
from moodwire.sources.outputs import BatchLog, MergeOnReadTable, Versions
from moodwire.streaming.job import StreamJob

_PROGRESS_FILE = "progress.json"
WINDOW_COUNTS_SCHEMA = "window_start timestamp, topic string, item string, n bigint"


class _Progress(NamedTuple):
    """Window state after a batch. Windows starting at or before `horizon` are closed.

    `pending` holds (batch ID, first window start, last window start) for each batch that still has open windows.
    """

    horizon: int = -(2**62)
    pending: tuple[tuple[int, int, int], ...] = ()


class FetchTimeCounts(StreamJob):
    """Counts the four topics per tumbling window of fetch time, so a replay produces the same windows.

    A post is rejected if it has no fetch time or arrives more than `lateness` after it. This rule
    depends only on the post, whereas a watermark would drop different posts depending on batch
    boundaries, and a single fetch time in the future would make it drop valid ones.

    Each batch writes only its own counts. Once any post, even a rejected one, arrives `lateness` past a window's end,
    the window is aggregated into the append-only `closed_windows` table and its partial counts are cleaned up.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: timedelta = INTERVAL,
        lateness: timedelta = 10 * MINUTE,
        rules: CountExclusions = DEFAULT_EXCLUSIONS,
    ):
        super().__init__(spark, folder)
        self.rejects = BatchLog(
            spark,
            f"{folder}/rejects",
            f"{schemas.TABLE_SCHEMAS['posts']}, reason string",
        )
        self.window = window
        self.lateness = lateness
        self.rules = rules
        self.closed_windows = BatchLog(spark, f"{folder}/closed", WINDOW_COUNTS_SCHEMA)
        self._partial = BatchLog(spark, f"{folder}/partial", WINDOW_COUNTS_SCHEMA)
        self._finished = Versions(spark, f"{folder}/progress")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = f"unix_micros(arrived_at) - unix_micros(fetched_at) > {to_micros(self.lateness)}"
        checked_df = check(
            batch_df,
            {
                "fetched_at is missing": "fetched_at IS NULL",
                "the post arrived too late": is_late,
            },
        )
        window_start = F.when(F.isnull("reason"), floor_time("fetched_at", self.window))
        previous = self._progress(batch_id)
        with cached(checked_df):
            time_bounds = F.max("arrived_at"), F.min(window_start), F.max(window_start)
            latest_arrival, min_start, max_start = checked_df.agg(
                *map(F.unix_micros, time_bounds)
            ).first()
            if latest_arrival is None:
                return
            horizon = max(
                previous.horizon,
                latest_arrival - to_micros(self.window + self.lateness),
            )
            windowed_df = accepted(checked_df.withColumn("window_start", window_start))
            with cached(
                count_topic_items(windowed_df, "window_start", rules=self.rules)
            ) as batch_counts:
                closed_counts = (
                    self._open_counts(previous, until=horizon)
                    .unionByName(batch_counts)
                    .filter(~_starts_after(horizon))
                )
                write_tasks = [
                    lambda: self.closed_windows.append(
                        sum_counts(closed_counts, "window_start"), batch_id
                    ),
                    lambda: self._partial.append(
                        batch_counts.filter(_starts_after(horizon)), batch_id
                    ),
                    lambda: self.rejects.append_if_any(rejected(checked_df), batch_id),
                ]
                run_in_parallel(batch_df.sparkSession, write_tasks)
        pending = [
            *previous.pending,
            *([(batch_id, min_start, max_start)] if min_start is not None else []),
        ]
        self._finish(
            batch_id,
            previous,
            _Progress(horizon, tuple(entry for entry in pending if entry[2] > horizon)),
        )

    def open_windows(self) -> DataFrame:
        """Return the counts for windows that are still open."""
        return sum_counts(self._open_counts(self._progress()), "window_start")

    def counts(self) -> DataFrame:
        """Return the counts for all windows, including open ones.

        An out-of-order post adds a second row to a closed window, so the rows are summed.
        """
        next_batch_id = max(self._finished.numbers(), default=-1) + 1
        all_counts = self.closed_windows.read(before=next_batch_id).unionByName(
            self._open_counts(self._progress(next_batch_id))
        )
        return sum_counts(all_counts, "window_start")

    def _progress(self, before: int | None = None) -> _Progress:
        for batch_id in self._finished.numbers(before)[-1:]:
            return _Progress(
                *json.loads(
                    Folder(self.spark, self._finished.path(batch_id)).read_text(
                        _PROGRESS_FILE
                    )
                )
            )
        return _Progress()

    def _open_counts(
        self, progress: _Progress, until: float = float("inf")
    ) -> DataFrame:
        """Return partial counts for open windows, reading only batches with a window starting at or before `until`."""
        batch_ids = [
            batch_id
            for batch_id, min_start, _ in progress.pending
            if min_start <= until
        ]
        return self._partial.read_batches(batch_ids).filter(
            _starts_after(progress.horizon)
        )

    def _finish(self, batch_id: int, previous: _Progress, current: _Progress) -> None:
        """Commit the batch's progress and delete state that is no longer needed, even to replay this batch."""
        self._finished.publish(
            lambda path: Folder(self.spark, path).write_text(
                _PROGRESS_FILE, json.dumps(current)
            ),
            batch_id,
        )
        self._finished.retire(self._finished.numbers(batch_id)[:-1])
        retained_ids = {pending_id for pending_id, _, _ in previous.pending}
        self._partial.batches.retire(
            set(self._partial.batches.numbers(batch_id)) - retained_ids
        )


class SlidingSentiment(StreamJob):
    """Maintains the sentiment breakdown per sliding arrival-time window of duration `length`, starting every `slide`.

    Each batch writes additive partial counts, so no watermark is needed and late posts are always counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = HOUR,
        slide: timedelta = 5 * MINUTE,
    ):
        super().__init__(spark, folder)
        self.length, self.slide = length, slide
        schema = f"window_start timestamp, {', '.join(f'{name} bigint' for name in BREAKDOWN_COLUMNS)}"
        self._windows = MergeOnReadTable(
            spark, f"{folder}/windows", schema, _merge_window_breakdowns
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        window = F.window(
            "arrived_at", format_interval(self.length), format_interval(self.slide)
        )
        counts = with_sentiment(batch_df).groupBy(window).agg(*breakdown_aggregates())
        self._windows.merge(
            counts.selectExpr("window.start AS window_start", *BREAKDOWN_COLUMNS),
            batch_id,
        )

    def windows(self) -> DataFrame:
        """Return the stored sentiment breakdown and negative share for all windows, including open ones."""
        return with_negative_share(self._windows.read())


def _starts_after(horizon: int) -> Column:
    return F.col("window_start") > F.timestamp_micros(F.lit(horizon))


def _merge_window_breakdowns(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start").agg(*combine_breakdowns(F.sum))
