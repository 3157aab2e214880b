"""Test the CLI, including an end-to-end run from raw CSV files and landed status lines to the dashboard table."""

import json
from collections import Counter

import pytest

from moodwire.cli import main, get_named_queries
from moodwire.jobs.archive import PostArchive
from moodwire.sources.landing import read_landed_lines
from moodwire.sources.outputs import read_output
from tests.brute_force import make_small_corpus
from tests.helpers import records
from tests.odd_tables import csv_record


@pytest.fixture
def run(spark, monkeypatch):
    """Return a CLI runner that uses the shared test SparkSession without changing its config."""
    monkeypatch.setattr("moodwire.cli.start_session", lambda: spark)
    return lambda *args: main([str(arg) for arg in args])


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == get_named_queries().keys()
        and "top_hashtags" in descriptions
    )


def test_query_output_can_be_saved_and_shown(run, odd_dir, folder, capsys):
    run("query", odd_dir, "sentiment_counts", "--output", folder)
    capsys.readouterr()
    run("show", folder)
    assert "Negative" in capsys.readouterr().out


def test_load_day_loads_only_requested_date(spark, run, odd_dir, folder):
    run("load-day", odd_dir, folder, "2021-04-25")
    assert [row["post_id"] for row in records(PostArchive(spark, folder).read())] == [
        999
    ]


def test_kafka_options_are_passed_to_connector(run, folder, monkeypatch):
    def fake_subscribe(topics, *names):
        raise ConnectionError(topics.options)

    monkeypatch.setattr("moodwire.cli.KafkaTopics.subscribe", fake_subscribe)
    options = {"maxOffsetsPerTrigger": "25", "kafka.client.id": "a=b"}
    with pytest.raises(ConnectionError) as exc_info:
        run(
            "count",
            folder,
            "--brokers",
            "broker:9092",
            *(f"--kafka-option={k}={v}" for k, v in options.items()),
        )
    assert exc_info.value.args == (
        {"kafka.bootstrap.servers": "broker:9092", **options},
    )


def test_duplicate_landed_lines_get_unique_ids(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "200")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    for name in ("a.json", "b.json"):
        (tmp_path / name).write_text("same\n" * 100)
    ids = [row["line_id"] for row in records(read_landed_lines(spark, str(tmp_path)))]
    assert len(set(ids)) == len(ids) == 200


def test_end_to_end_from_raw_files_to_dashboard(spark, run, tmp_path):
    lines = [
        csv_record(row["row_id"], row["text"], row["sentiment_category"])
        for row in make_small_corpus()
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    # Synthetic statuses, plus a keep-alive line that is not a status.
    statuses = [
        {"id": 1, "lang": "en", "text": text}
        for text in ("sad flu", "sad flu", "glad flu", "sad cricket")
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/0.json").write_text(
        "\n".join([*map(json.dumps, statuses), "keep-alive"])
    )

    topic_args = ("--topics", tmp_path / "topics")
    run("clean", tmp_path / "raw.csv", tmp_path / "cleaned")
    run("train", tmp_path / "cleaned/corpus", tmp_path / "model")
    run(
        "produce",
        tmp_path / "landing",
        tmp_path / "model",
        tmp_path / "producer",
        *topic_args,
        "--keywords",
        "flu",
    )
    for stage in ("count", "dashboard", "leaderboards"):
        run(stage, tmp_path / stage, *topic_args)

    panels = records(read_output(spark, str(tmp_path / "dashboard/panels")))
    assert Counter(row["panel"] for row in panels) == {
        "feed": 3,
        "word_cloud": 3,
        "sentiment": 2,
    }
    assert {row["item"]: row["n"] for row in panels if row["panel"] == "sentiment"} == {
        "Negative": 2,
        "Positive": 1,
    }
    leaderboards = records(read_output(spark, str(tmp_path / "leaderboards/boards")))
    assert {"topic": "word_counts", "rank": 1, "item": "flu", "n": 3} in leaderboards
