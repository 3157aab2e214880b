"""End-to-end streaming pipelines. Stages communicate only through topics, so each can restart independently."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodwire import schemas
from moodwire.jobs.training import train_scoring_model
from moodwire.models.storage import has_model
from moodwire.operators.leaderboards import BOARD_SIZES
from moodwire.operators.statuses import DEFAULT_SUBSCRIPTION, Subscription
from moodwire.sources.topics import FileTopics, Topics
from moodwire.streaming.counting import FanOut
from moodwire.streaming.dashboard import RecentFeed
from moodwire.streaming.job import StreamJob, await_all_queries
from moodwire.streaming.producer import Producer
from moodwire.streaming.totals import ExactLeaderboards

# Jobs that can run concurrently, each mapped to its source stream.
Stage = dict[StreamJob, DataFrame]


class CountingPipeline:
    """Pipeline that turns post messages into count envelopes and aggregates them into exact leaderboards."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        topics: Topics | None = None,
        board_sizes: Mapping[str, int] = BOARD_SIZES,
    ):
        self.topics = topics or FileTopics(spark, f"{base_dir}/topics")
        self.counting = FanOut(spark, f"{base_dir}/counting", self.topics)
        self.leaders = ExactLeaderboards(spark, f"{base_dir}/leaders", board_sizes)

    def start(self, source: DataFrame, every: timedelta) -> list[StreamingQuery]:
        """Start all stages concurrently with the trigger interval `every`. The queries run until stopped."""
        job_sources = [pair for stage in self._stages(source) for pair in stage.items()]
        return [
            query
            for job, messages_df in job_sources
            for query in job.start(messages_df, every)
        ]

    def drain(self, source: DataFrame) -> None:
        """Process all available data in `source`, running the stages sequentially."""
        for stage in self._stages(source):
            await_all_queries(
                [
                    query
                    for job, messages_df in stage.items()
                    for query in job.start(messages_df)
                ]
            )

    def _stages(self, source: DataFrame) -> list[Stage]:
        return [
            {self.counting: source},
            {self.leaders: self.topics.subscribe(*schemas.COUNT_TOPICS)},
        ]


class Application(CountingPipeline):
    """Full pipeline that turns status lines into scored posts, counts, exact leaderboards and the recent feed."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        model_path: str,
        subscription: Subscription = DEFAULT_SUBSCRIPTION,
        topics: Topics | None = None,
        board_sizes: Mapping[str, int] = BOARD_SIZES,
    ):
        super().__init__(spark, base_dir, topics, board_sizes)
        self.producer = Producer(
            spark, f"{base_dir}/producer", self.topics, model_path, subscription
        )
        self.recent = RecentFeed(spark, f"{base_dir}/recent")

    def _stages(self, source: DataFrame) -> list[Stage]:
        counting_stage, leaderboard_stage = super()._stages(
            self.topics.subscribe(schemas.POSTS_TOPIC)
        )
        return [
            {self.producer: source},
            counting_stage,
            {
                **leaderboard_stage,
                self.recent: self.topics.subscribe(schemas.FEED_TOPIC),
            },
        ]


def run_application(
    corpus_df: DataFrame,
    lines_df: DataFrame,
    base_dir: str,
    subscription: Subscription = DEFAULT_SUBSCRIPTION,
) -> Application:
    """Train a model on `corpus_df` and process the available status lines in `lines_df` through all stages.

    A run that resumes in the same `base_dir` reuses the existing model.
    """
    spark = corpus_df.sparkSession
    model_path = f"{base_dir}/model"
    if not has_model(spark, model_path):
        train_scoring_model(corpus_df, model_path)
    application = Application(spark, base_dir, model_path, subscription)
    application.drain(lines_df)
    return application
