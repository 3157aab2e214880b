"""Streaming jobs that score the live status feed with a saved model."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire import schemas
from moodwire.functions.clock import HOUR, floor_time
from moodwire.functions.sentiment import SENTIMENT_LABELS
from moodwire.functions.text import clean_for_training
from moodwire.models.storage import load_polarity_model
from moodwire.operators.counts import count_by
from moodwire.operators.messages import encode, with_formatted_timestamps
from moodwire.operators.statuses import (
    DEFAULT_SUBSCRIPTION,
    Subscription,
    decode_statuses,
    flatten,
)
from moodwire.operators.trends import (
    BREAKDOWN_COLUMNS,
    combine_breakdowns,
    with_sentiment,
)
from moodwire.sources.folders import materialize
from moodwire.sources.outputs import MergeOnReadTable
from moodwire.sources.topics import Topics
from moodwire.streaming.job import ValidatingJob, StreamJob

PUBLISHED_POST_SCHEMA = f"line_id bigint, {schemas.POST_SCHEMA}"


class Producer(ValidatingJob):
    """Filters status lines, flattens and scores each status, and publishes it as a JSON post.

    The model scores the raw text unless `clean_first` is set, which applies the training preprocessing.
    Each post carries its source `line_id` and uses that line's arrival time as its fetch time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics,
        model_path: str,
        subscription: Subscription = DEFAULT_SUBSCRIPTION,
        clean_first: bool = False,
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.subscription = subscription
        self.clean_first = clean_first
        self.model = load_polarity_model(spark, model_path)

    def check(self, batch_df: DataFrame) -> DataFrame:
        return decode_statuses(batch_df)

    def consume(self, valid_df: DataFrame, batch_id: int) -> None:
        text_col = clean_for_training("text") if self.clean_first else "text"
        posts = self.model.score(
            flatten(self.subscription.select(valid_df)),
            "message_id",
            text_col,
            drop=["payload"],
        )
        output_df = posts.selectExpr(
            "*", "message_id AS line_id", "arrived_at AS fetched_at"
        )
        self.topics.publish(
            encode(
                with_formatted_timestamps(output_df),
                PUBLISHED_POST_SCHEMA,
                schemas.POSTS_TOPIC,
            ),
            batch_id,
        )


class HourlyScores(StreamJob):
    """Scores a stream of typed statuses and maintains their sentiment breakdown per hour of fetch time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        subscription: Subscription = DEFAULT_SUBSCRIPTION,
    ):
        super().__init__(spark, folder)
        self.subscription = subscription
        self.model = load_polarity_model(spark, model_path)
        schema = f"hour_start timestamp, {', '.join(f'{name} bigint' for name in BREAKDOWN_COLUMNS)}, polarity_sum double"
        self._sums = MergeOnReadTable(
            spark, f"{folder}/hours", schema, _merge_hourly_breakdowns
        )

    def start(
        self, source: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Start the query, pruning columns in the streaming plan so batches don't load every nested status column."""
        return [self._start_query("main", self._texts(source), self._add_texts, every)]

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._add_texts(self._texts(batch_df), batch_id)

    def _texts(self, statuses: DataFrame) -> DataFrame:
        matched_statuses = self.subscription.select(statuses).filter("text IS NOT NULL")
        return matched_statuses.select(
            floor_time("fetched_at", HOUR).alias("hour_start"), "text"
        )

    def _add_texts(self, texts: DataFrame, batch_id: int) -> None:
        """Score each distinct (hour, text) pair once and merge the count-weighted results into the hourly totals."""
        # Materialize to keep the generated keys stable, and because a large model scans the texts several times.
        keyed_df = materialize(
            count_by(texts, "hour_start", "text").withColumn(
                "key", F.monotonically_increasing_id()
            )
        )
        scored_df = with_sentiment(self.model.score(keyed_df, "key", drop=["text"]))
        label_count_exprs = (
            f"if(sentiment = '{label}', n, 0) AS n_{label.lower()}"
            for label in SENTIMENT_LABELS
        )
        partial_sums = scored_df.selectExpr(
            "hour_start", "n", *label_count_exprs, "n * polarity AS polarity_sum"
        )
        self._sums.merge(_merge_hourly_breakdowns(partial_sums), batch_id)

    def hours(self) -> DataFrame:
        """Return the stored sentiment breakdown and `mean_polarity` for each hour."""
        return self._sums.read().selectExpr(
            "hour_start", *BREAKDOWN_COLUMNS, "polarity_sum / n AS mean_polarity"
        )


def _merge_hourly_breakdowns(parts: DataFrame) -> DataFrame:
    return parts.groupBy("hour_start").agg(
        *combine_breakdowns(F.sum), F.sum("polarity_sum").alias("polarity_sum")
    )
