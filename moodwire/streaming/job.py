"""Base classes for streaming jobs: output folder, checkpointing, and processing-time or available-now triggers.

Spark replays a micro-batch if a job stops before the batch is committed. Jobs therefore key all
writes by batch ID and build on the state from *before* that ID, which makes replaying a batch
idempotent.
"""

from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodwire import schemas
from moodwire.functions.clock import format_interval
from moodwire.operators.validation import accepted, rejected
from moodwire.session import cached, run_in_parallel
from moodwire.sources.folders import scratch_scope
from moodwire.sources.outputs import BatchLog

BatchHandler = Callable[[DataFrame, int], None]


class StreamJob:
    """A streaming job that stores its tables and checkpoint under `folder`. Restart with the same folder to resume."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        raise NotImplementedError

    def start(
        self, source: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Start consuming `source` with trigger interval `every`, or with an available-now trigger if it is None."""
        return [self._start_query("main", source, self.process, every)]

    def drain(self, source: DataFrame) -> None:
        """Process all data currently available in `source`, then stop."""
        await_all_queries(self.start(source))

    def _start_query(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        every: timedelta | None,
        mode: str = "append",
    ) -> StreamingQuery:
        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, batch_id)

        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": format_interval(every)}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(process_with_cleanup)
        )
        return writer.start(checkpointLocation=f"{self.folder}/checkpoints/{name}")

    def _start_aggregate(
        self, agg_df: DataFrame, every: timedelta | None, name: str = "main"
    ) -> StreamingQuery:
        """Run a stateful aggregation in update mode, passing each batch's updated rows to `process`."""

        def process_updates(updates_df: DataFrame, batch_id: int) -> None:
            # The state store only commits if the batch is fully consumed, even when its output is already written.
            with cached(updates_df):
                if updates_df.count():
                    self.process(updates_df, batch_id)

        return self._start_query(name, agg_df, process_updates, every, mode="update")


class ValidatingJob(StreamJob):
    """A job that validates its input and quarantines invalid rows in the `rejects` table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rejects_schema: str = schemas.REJECTED_MESSAGE_SCHEMA,
    ):
        super().__init__(spark, folder)
        self.rejects = BatchLog(spark, f"{folder}/rejects", rejects_schema)

    def check(self, batch_df: DataFrame) -> DataFrame:
        """Decode and validate a stream or micro-batch, setting `reason` on each invalid row."""
        raise NotImplementedError

    def consume(self, valid_df: DataFrame, batch_id: int) -> None:
        """Process the valid rows of a micro-batch."""
        raise NotImplementedError

    def start(
        self, source: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Start the query with validation in the streaming plan, so the checks aren't rebuilt for every batch."""
        return [
            self._start_query("main", self.check(source), self.process_checked, every)
        ]

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process_checked(self.check(batch_df), batch_id)

    def process_checked(self, checked_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch that `check` has already been applied to."""
        write_tasks = [lambda: self.consume(accepted(checked_df), batch_id)]
        with cached(checked_df):
            # count() materializes the cache. Writes racing to fill it would decode twice, or hold cores while blocked.
            if rejected(checked_df).count():
                write_tasks.append(
                    lambda: self.rejects.append(rejected(checked_df), batch_id)
                )
            run_in_parallel(checked_df.sparkSession, write_tasks)


def await_all_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
