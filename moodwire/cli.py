"""Command-line interface for named queries, batch jobs, and the three stages of the streaming application."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from moodwire import schemas
from moodwire.jobs.archive import DailyCounts, PostArchive, filter_by_arrival_date
from moodwire.jobs.corpus import write_clean_corpus
from moodwire.jobs.training import train_and_compare, train_scoring_model
from moodwire.models.search import GRIDS
from moodwire.operators.statuses import DEFAULT_SUBSCRIPTION, Box, Subscription
from moodwire.plans import (
    corpus,
    counts,
    estimates,
    feed,
    history,
    ingest,
    models,
    streams,
    trends,
)
from moodwire.session import start_session
from moodwire.sources.corpus_csv import read_corpus_csv, read_raw_files
from moodwire.sources.landing import read_landed_lines
from moodwire.sources.outputs import read_output, write_output
from moodwire.sources.tables import lines_as_messages, read_input
from moodwire.sources.topics import FileTopics, KafkaTopics, Topics
from moodwire.streaming.counting import FanOut
from moodwire.streaming.dashboard import Dashboard
from moodwire.streaming.job import await_all_queries
from moodwire.streaming.producer import Producer
from moodwire.streaming.totals import ExactLeaderboards

Arguments = argparse.Namespace


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the `plans` modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            counts,
            trends,
            feed,
            streams,
            history,
            estimates,
            corpus,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:36}{query.__doc__.splitlines()[0]}")
    else:
        arguments.run(start_session(), arguments)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query against a directory of input tables."""
    result_df = get_named_queries()[arguments.name](spark, arguments.data_dir)
    (write_output(result_df, arguments.output) if arguments.output else result_df).show(
        truncate=60
    )


def _show(spark: SparkSession, arguments: Arguments) -> None:
    """Show the current version of a table that a job overwrites, such as panels, boards or comparison."""
    read_output(spark, arguments.table).show(arguments.rows, truncate=60)


def _clean(spark: SparkSession, arguments: Arguments) -> None:
    """Clean raw labelled CSV files and write the result to FOLDER/corpus."""
    result = write_clean_corpus(
        read_raw_files(spark, arguments.raw_csv), arguments.folder
    )
    print(
        f"kept {result.accepted.count()} rows and rejected {result.rejected.count()} records"
    )


def _train(spark: SparkSession, arguments: Arguments) -> None:
    """Train the standard scoring model on a cleaned corpus and save it."""
    train_scoring_model(_read_corpus(spark, arguments), arguments.model)


def _search(spark: SparkSession, arguments: Arguments) -> None:
    """Grid-search classifier families on a cleaned corpus and save the best models to FOLDER/models."""
    grids = {family: GRIDS[family] for family in arguments.families}
    train_and_compare(_read_corpus(spark, arguments), arguments.folder, grids).show(
        truncate=False
    )


def _load_day(spark: SparkSession, arguments: Arguments) -> None:
    """Load the posts that arrived on DAY into the post archive and the daily counts."""
    deliveries_df = filter_by_arrival_date(
        read_input(spark, arguments.data_dir, "posts"), arguments.day
    )
    for table_cls in (PostArchive, DailyCounts):
        table_cls(spark, arguments.folder).load(arguments.day, deliveries_df)


def _produce(spark: SparkSession, arguments: Arguments) -> None:
    """Filter and score status lines from the landing directory, and publish them as posts."""
    bounding_box = Box(*arguments.box) if arguments.box else None
    subscription = Subscription(
        arguments.keywords or None, arguments.languages or None, bounding_box
    )
    job = Producer(
        spark,
        arguments.folder,
        _create_topics(spark, arguments),
        arguments.model,
        subscription,
    )
    lines_df = read_landed_lines(spark, arguments.landing, streaming=True)
    await_all_queries(job.start(lines_as_messages(lines_df), arguments.every))


def _count(spark: SparkSession, arguments: Arguments) -> None:
    """Consume the post topic and publish count envelopes and enriched posts."""
    topics = _create_topics(spark, arguments)
    await_all_queries(
        FanOut(spark, arguments.folder, topics).start(
            topics.subscribe(arguments.post_topic), arguments.every
        )
    )


def _dashboard(spark: SparkSession, arguments: Arguments) -> None:
    """Maintain the feed and the size-limited leaderboards in the FOLDER/panels table."""
    messages_df = _create_topics(spark, arguments).subscribe(
        schemas.FEED_TOPIC, *schemas.COUNT_TOPICS
    )
    await_all_queries(
        Dashboard(spark, arguments.folder).start(messages_df, arguments.every)
    )


def _leaderboards(spark: SparkSession, arguments: Arguments) -> None:
    """Maintain exact running totals and write the top items to the FOLDER/boards table."""
    messages_df = _create_topics(spark, arguments).subscribe(*schemas.COUNT_TOPICS)
    await_all_queries(
        ExactLeaderboards(spark, arguments.folder).start(messages_df, arguments.every)
    )


def _read_corpus(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.csv:
        return read_corpus_csv(spark, arguments.corpus)
    return read_output(spark, arguments.corpus, schemas.CORPUS)


def _create_topics(spark: SparkSession, arguments: Arguments) -> Topics:
    if arguments.brokers:
        return KafkaTopics(spark, arguments.brokers, dict(arguments.kafka_option))
    return FileTopics(spark, arguments.topics)


def _option(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="moodwire", description="Sentiment and trend analytics for social posts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, metavar=path_arg.upper())
        return subparser

    def add_streaming_command(
        name: str, handler: Callable[[SparkSession, Arguments], None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, *path_args, "folder")
        transport_group = subparser.add_mutually_exclusive_group(required=True)
        transport_group.add_argument(
            "--topics", help="the folder that holds the topics"
        )
        transport_group.add_argument("--brokers", help="Kafka bootstrap servers")
        subparser.add_argument(
            "--kafka-option",
            type=_option,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="such as maxOffsetsPerTrigger=25, startingOffsets=earliest or kafka.security.protocol=SSL",
        )
        subparser.add_argument(
            "--every",
            type=_seconds,
            metavar="SECONDS",
            help="keep running; otherwise drain and stop",
        )
        return subparser

    query_parser = add_command("query", _query, "data_dir")
    query_parser.add_argument("name", metavar="NAME", choices=list(get_named_queries()))
    query_parser.add_argument("--output", help="store the whole result in this folder")
    add_command("show", _show, "table").add_argument("--rows", type=int, default=20)
    add_command("clean", _clean, "raw_csv", "folder")
    search_parser = add_command("search", _search, "corpus", "folder")
    search_parser.add_argument(
        "--families", nargs="+", choices=list(GRIDS), default=list(GRIDS)
    )
    for training_parser in (
        add_command("train", _train, "corpus", "model"),
        search_parser,
    ):
        training_parser.add_argument(
            "--csv",
            action="store_true",
            help="CORPUS is CSV with row index, text and label",
        )
    add_command("load-day", _load_day, "data_dir", "folder").add_argument(
        "day", metavar="DAY", type=date.fromisoformat
    )

    produce_parser = add_streaming_command("produce", _produce, "landing", "model")
    produce_parser.add_argument(
        "--keywords",
        nargs="*",
        default=DEFAULT_SUBSCRIPTION.keywords,
        help="give none to keep any text",
    )
    produce_parser.add_argument(
        "--languages",
        nargs="*",
        default=DEFAULT_SUBSCRIPTION.languages,
        help="give none to keep any language",
    )
    produce_parser.add_argument(
        "--box", nargs=4, type=float, metavar=("WEST", "SOUTH", "EAST", "NORTH")
    )
    add_streaming_command("count", _count).add_argument(
        "--post-topic", default=schemas.POSTS_TOPIC
    )
    add_streaming_command("dashboard", _dashboard)
    add_streaming_command("leaderboards", _leaderboards)
    return parser
