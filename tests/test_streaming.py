"""Streaming jobs match their batch results regardless of micro-batch boundaries and restarts."""

import json
import time
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from moodwire import schemas
from moodwire.jobs.training import train_scoring_model
from moodwire.operators.messages import parse_payloads
from moodwire.operators.statuses import Subscription
from moodwire.plans import counts_sql, ingest_sql, streams, streams_sql
from moodwire.plans.shared_sql import leaders
from moodwire.sources.folders import Folder
from moodwire.sources.tables import (
    BYTES_PER_BATCH_SETTING,
    lines_as_messages,
    read_input,
    stream_input,
)
from moodwire.sources.topics import FileTopics
from moodwire.streaming.application import Application, CountingPipeline
from moodwire.streaming.backfill import BackfilledTotals
from moodwire.streaming.counting import Enricher, TimedFanOut
from moodwire.streaming.dashboard import Dashboard, TimedDashboard, dashboard_messages
from moodwire.streaming.pacing import RateLimit, drain_at_pace
from moodwire.streaming.producer import PUBLISHED_POST_SCHEMA, HourlyScores
from moodwire.streaming.totals import (
    DeduplicatedTotals,
    FrequentWordTracker,
    RunningTotals,
)
from moodwire.streaming.windows import FetchTimeCounts, SlidingSentiment
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    records,
    run_sql,
    write_table,
)
from tests.odd_tables import make_edge_case_tables

TABLES = make_edge_case_tables()
SPLIT_FRACTIONS = (0, 0.13, 0.55, 1)
CRASH_MESSAGE = "made-up crash"


def arrival_order(row):
    return row.get("arrived_at") or row["fetched_at"], row.get("message_id", 0)


@pytest.fixture
def run_in_pieces(spark, tmp_path, monkeypatch):
    """Write tables in three chunks, in arrival order, and run a new job instance after each.

    On the second chunk the job crashes right after writing the output named by `crash_after`,
    so Spark replays that batch on restart.
    """
    data_dir = str(tmp_path / "input")
    original_reveal = Folder.reveal

    def run(make_job, tables, crash_after, combine=lambda source: source):
        def commit_then_crash(self, staged, name):
            result = original_reveal(self, staged, name)
            if f"/{crash_after}/" in self.child(name):
                raise RuntimeError(CRASH_MESSAGE)
            return result

        def run_job():
            job = make_job()
            job.drain(
                combine(*(stream_input(spark, data_dir, table) for table in tables))
            )
            return job

        for chunk_index, (start, end) in enumerate(pairwise(SPLIT_FRACTIONS)):
            for table in tables:
                rows = sorted(TABLES[table], key=arrival_order)
                write_table(
                    data_dir,
                    table,
                    rows[int(start * len(rows)) : int(end * len(rows))][::-1],
                    part=chunk_index,
                )
            if chunk_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match=CRASH_MESSAGE
                ):
                    patch.setattr(Folder, "reveal", commit_then_crash)
                    run_job()
            else:
                job = run_job()
        return job

    return run


@pytest.fixture(scope="module")
def model(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    return path, train_scoring_model(
        read_input(spark, odd_dir, "training_corpus"), path
    )


def get_rejected_ids(odd_dir, source):
    rejects = run_sql(ingest_sql.REJECTED_MESSAGES, odd_dir).to_pylist()
    return sorted(row["message_id"] for row in rejects if row["source"] == source)


def read_message_ids(log):
    return sorted(row["message_id"] for row in records(log.read()))


def test_enriched_posts_are_published_once(spark, run_in_pieces, folder, odd_dir):
    topics = FileTopics(spark, f"{folder}/topics")
    job = run_in_pieces(
        lambda: Enricher(spark, folder, topics), ["post_messages"], crash_after="result"
    )
    published = parse_payloads(
        topics.read(schemas.FEED_TOPIC), schemas.ENRICHED_POST_SCHEMA, "message_id"
    )
    assert_matches_sql(published, streams_sql.STREAM_ENRICHED_POSTS, odd_dir)
    assert read_message_ids(job.rejects) == get_rejected_ids(odd_dir, "post_messages")


def test_two_jobs_can_publish_to_one_topic(spark, folder, odd_dir):
    topics = FileTopics(spark, f"{folder}/topics")
    for name in ("one", "other"):
        Enricher(spark, f"{folder}/{name}", topics).drain(
            stream_input(spark, odd_dir, "post_messages")
        )
    assert topics.read(schemas.FEED_TOPIC).count() == 2 * len(
        run_sql(streams_sql.STREAM_ENRICHED_POSTS, odd_dir)
    )


@pytest.mark.parametrize("crash_after", ["location_counts", "boards"])
def test_counting_pipeline_recovers_from_crash_in_either_stage(
    spark, run_in_pieces, folder, odd_dir, crash_after
):
    pipeline = run_in_pieces(
        lambda: CountingPipeline(spark, folder), ["post_messages"], crash_after
    )
    assert_matches_sql(
        pipeline.leaders.boards.read(),
        streams_sql.MESSAGES_TO_LEADERBOARDS_JOB,
        odd_dir,
    )
    totals_sql = f"""
        SELECT topic, item, sum(n)::BIGINT AS n FROM ({streams_sql.STREAM_FAN_OUT_JOB})
        WHERE topic <> 'result' GROUP BY ALL
    """
    assert_matches_sql(
        pipeline.leaders.totals.read().select("topic", "item", "n"), totals_sql, odd_dir
    )
    assert pipeline.topics.read(schemas.FEED_TOPIC).count() == len(
        run_sql(streams_sql.STREAM_ENRICHED_POSTS, odd_dir)
    )
    assert pipeline.leaders.rejects.read().isEmpty()


def test_dashboard_recovers_from_crash_mid_poll(spark, run_in_pieces, folder, odd_dir):
    tables = ["enriched_messages", "count_messages"]
    job = run_in_pieces(
        lambda: Dashboard(spark, folder), tables, "polls", combine=dashboard_messages
    )
    assert_matches_sql(job.panels.read(), streams_sql.DASHBOARD_SNAPSHOT_JOB, odd_dir)
    assert_matches_sql(
        job.leaders.boards.read(), streams_sql.DASHBOARD_LEADERBOARDS_JOB, odd_dir
    )
    assert_matches_sql(
        job.recent.feed.read().drop("arrived_at"),
        streams_sql.DASHBOARD_FEED_JOB,
        odd_dir,
    )
    assert read_message_ids(job.recent.rejects) == get_rejected_ids(
        odd_dir, "enriched_messages"
    )
    assert read_message_ids(job.leaders.rejects) == get_rejected_ids(
        odd_dir, "count_messages"
    )


def test_running_totals_do_not_double_count_replayed_batch(
    spark, run_in_pieces, folder, odd_dir
):
    job = run_in_pieces(
        lambda: RunningTotals(spark, folder), ["count_messages"], crash_after="changes"
    )
    assert_matches_sql(job.totals.read(), streams_sql.STREAM_RUNNING_TOTALS, odd_dir)
    assert read_message_ids(job.rejects) == get_rejected_ids(odd_dir, "count_messages")


def test_redeliveries_are_deduplicated_across_batches_and_restarts(
    spark, run_in_pieces, folder, odd_dir
):
    job = run_in_pieces(
        lambda: DeduplicatedTotals(spark, folder), ["posts"], crash_after="changes"
    )
    assert_matches_sql(
        job.totals.read(), streams_sql.STREAM_COUNTS_WITHOUT_REDELIVERIES, odd_dir
    )


def test_fetch_time_windows_close_without_losing_posts(
    spark, run_in_pieces, folder, odd_dir
):
    job = run_in_pieces(
        lambda: FetchTimeCounts(spark, folder), ["posts"], crash_after="closed"
    )
    assert_matches_sql(job.counts(), streams_sql.STREAM_EVENT_TIME_COUNTS, odd_dir)
    closed_rows = records(job.closed_windows.read())
    open_rows = records(job.open_windows())
    assert len(closed_rows) + len(open_rows) == job.counts().count()

    posts = TABLES["posts"]
    on_time = [
        row
        for row in posts
        if row.get("fetched_at")
        and row["arrived_at"] - row["fetched_at"] <= job.lateness
    ]
    assert job.rejects.read().count() == len(posts) - len(on_time)
    window_start_cutoff = (
        max(row["arrived_at"] for row in posts) - job.lateness - job.window
    )
    assert max(row["window_start"] for row in closed_rows) <= window_start_cutoff
    assert all(row["window_start"] > window_start_cutoff for row in open_rows)


def test_late_only_batch_closes_windows_without_rewriting_unchanged_windows(
    spark, folder
):
    job = FetchTimeCounts(spark, folder)
    for batch_id, (fetched, arrived) in enumerate(
        [(0, 1), (60, 61), (0, 630), (0, 108_000), (0, 108_001)]
    ):
        post = {
            "post_id": 1,
            "fetched_at": at(seconds=fetched),
            "arrived_at": at(seconds=arrived),
        }
        job.process(create_df(spark, [post], schemas.TABLE_SCHEMAS["posts"]), batch_id)
        stored_count = spark.read.parquet(f"{folder}/partial/*").count()
        assert (stored_count, job.open_windows().count()) == [
            (1, 1),
            (2, 2),
            (2, 1),
            (1, 0),
            (0, 0),
        ][batch_id]
    assert job.closed_windows.read().count() == 2 and job.rejects.read().count() == 3


def test_sliding_windows_include_post_read_one_day_late(spark, tmp_path, folder):
    job = SlidingSentiment(spark, folder)
    for part, days in enumerate([1, 2, 0]):
        write_table(
            tmp_path,
            "posts",
            [{"post_id": part, "polarity": 0.9, "arrived_at": at(days=days)}],
            part,
        )
        job.drain(stream_input(spark, str(tmp_path), "posts"))
    assert job.windows().count() == 3 * 12


def test_backfilled_totals_skip_archived_posts_and_recover_from_crash(
    spark, run_in_pieces, folder, tmp_path
):
    cutover = sorted(row["arrived_at"] for row in TABLES["post_messages"])[20]
    write_table(
        tmp_path / "input",
        "posts",
        [row | {"arrived_at": cutover} for row in TABLES["posts"]],
    )
    archive = read_input(spark, str(tmp_path / "input"), "posts")
    job = run_in_pieces(
        lambda: BackfilledTotals(spark, folder, archive),
        ["post_messages"],
        crash_after="parts",
    )
    assert_matches_sql(
        job.totals.read(), streams_sql.BACKFILL_THEN_STREAM_JOB, tmp_path / "input"
    )
    assert_matches_sql(
        job.boards.read(),
        leaders(f"({streams_sql.BACKFILL_THEN_STREAM_JOB})"),
        tmp_path / "input",
    )


def test_sliding_windows_update_across_batches(spark, run_in_pieces, folder, odd_dir):
    job = run_in_pieces(
        lambda: SlidingSentiment(spark, folder), ["posts"], crash_after="changes"
    )
    assert_matches_sql(job.windows(), streams_sql.STREAM_SLIDING_SENTIMENT, odd_dir)


def test_frequent_word_estimates_stay_within_error_bound_with_few_counters(
    spark, run_in_pieces, folder, odd_dir
):
    num_counters, min_share = 30, 0.04
    job = run_in_pieces(
        lambda: FrequentWordTracker(spark, folder, num_counters),
        ["posts"],
        crash_after="summary",
    )
    exact_counts = {
        row["word"]: row["n"]
        for row in run_sql(counts_sql.WORD_COUNTS, odd_dir).to_pylist()
    }
    estimated_counts = Counter(
        {row["word"]: row["n"] for row in records(job.summary.read())}
    )
    total = estimated_counts.pop(None)
    assert len(estimated_counts) <= num_counters < len(exact_counts) and total == sum(
        exact_counts.values()
    )
    assert all(
        0 <= n - estimated_counts[word] <= total / (num_counters + 1)
        for word, n in exact_counts.items()
    )
    reported_words = {row["word"] for row in records(job.report(min_share))}
    assert reported_words >= {
        word for word, n in exact_counts.items() if n >= min_share * total
    }
    with pytest.raises(ValueError, match="can't find every word"):
        job.report(0.01)


def test_hourly_scores_recover_from_crash(spark, run_in_pieces, folder, odd_dir, model):
    model_path, fitted_model = model
    subscription = Subscription(keywords=["mask", "vaccine"], languages=None)
    job = run_in_pieces(
        lambda: HourlyScores(spark, folder, model_path, subscription),
        ["statuses"],
        crash_after="changes",
    )
    statuses = subscription.select(read_input(spark, odd_dir, "statuses"))
    scored = statuses.join(
        fitted_model.score(statuses.select("text").distinct(), key="text"), "text"
    )
    expected = scored.groupBy(
        F.window("fetched_at", "1 hour").start.alias("hour_start")
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(polarity > 0.5) AS n_negative"),
        F.expr("avg(polarity) AS mean_polarity"),
    )
    assert_same_rows(records(job.hours().select(*expected.columns)), records(expected))


def test_application_recovers_from_crash_without_data_loss(
    spark, run_in_pieces, folder, odd_dir, model
):
    unfiltered = Subscription(keywords=None, languages=None)
    application = run_in_pieces(
        lambda: Application(spark, folder, model[0], unfiltered),
        ["status_lines"],
        "posts",
        combine=lines_as_messages,
    )
    columns = "line_id, text, hashtags, user_location"
    posts = parse_payloads(
        application.topics.read(schemas.POSTS_TOPIC), PUBLISHED_POST_SCHEMA
    ).select(*columns.split(", "))
    assert_matches_sql(
        posts, f"SELECT {columns} FROM ({ingest_sql.READ_LANDED_STATUSES})", odd_dir
    )
    assert posts.count() + application.producer.rejects.read().count() == len(
        TABLES["status_lines"]
    )
    sentiments = records(
        application.leaders.boards.read().filter(
            F.col("topic") == schemas.SENTIMENTS_TOPIC
        )
    )
    assert sum(row["n"] for row in sentiments) == posts.count()
    assert application.recent.feed.read().count() == 50


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("dashboard_leaderboards_job", "count_messages"),
        ("dashboard_snapshot_job", "count_messages"),
        ("stream_counts_without_redeliveries", "posts"),
        ("stream_event_time_counts", "posts"),
        ("stream_sliding_sentiment", "posts"),
        ("stream_fan_out_job", "post_messages"),
    ],
)
def test_unordered_input_split_across_batches_matches_sql(
    spark, odd_dir, setting, name, table
):
    setting(
        BYTES_PER_BATCH_SETTING,
        Folder(spark, odd_dir).size(f"{table}.parquet") // 3 + 1,
    )
    assert_matches_sql(
        getattr(streams, name)(spark, odd_dir),
        getattr(streams_sql, name.upper()),
        odd_dir,
    )


def test_running_queries_pick_up_new_files(spark, tmp_path, folder):
    def write_message_file(message_id):
        payload = json.dumps({"text": "", "polarity": 0.9, "hashtags": ["x"]})
        message = {"message_id": message_id, "arrived_at": at(), "payload": payload}
        write_table(tmp_path / "landing", "post_messages", [message])
        staged_file = tmp_path / "landing/post_messages.parquet/part-0.parquet"
        staged_file.rename(tmp_path / f"post_messages.parquet/{message_id}.parquet")

    (tmp_path / "post_messages.parquet").mkdir()
    pipeline = CountingPipeline(spark, folder)
    queries = pipeline.start(
        stream_input(spark, str(tmp_path), "post_messages"),
        every=timedelta(milliseconds=200),
    )
    try:
        for message_number in (1, 2):
            write_message_file(message_number)
            deadline = time.monotonic() + 120
            while (
                pipeline.leaders.boards.read()
                .filter(f"item = 'x' AND n = {message_number}")
                .isEmpty()
            ):
                assert time.monotonic() < deadline and all(
                    query.isActive for query in queries
                )
                time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()


def test_rate_limited_backlog_is_consumed_exactly_once_across_reruns(
    spark, odd_dir, folder
):
    messages = read_input(spark, odd_dir, "enriched_messages").withColumn(
        "topic", F.lit(schemas.FEED_TOPIC)
    )
    first, second = (
        records(
            drain_at_pace(messages, folder, RateLimit(100, timedelta(milliseconds=100)))
        )
        for _ in "12"
    )
    assert_same_rows(first, second)
    assert len(first) >= 3 and max(row["messages"] for row in first) == 100
    assert_same_rows(
        records(spark.read.parquet(f"{folder}/taken").drop("refreshed_at")),
        records(messages),
    )


def test_rate_limited_stream_sets_metadata_log_config_without_changing_caller_session(
    spark, folder, monkeypatch
):
    original_conf = spark.conf.getAll
    stream_conf = {}
    original_start = DataStreamWriter.start

    def capture_conf_and_start(writer, *args, **kwargs):
        stream_conf.update(writer._spark.conf.getAll)
        return original_start(writer, *args, **kwargs)

    monkeypatch.setattr(DataStreamWriter, "start", capture_conf_and_start)
    messages = create_df(spark, TABLES["count_messages"][:1], schemas.MESSAGE_SCHEMA)
    assert [
        row["messages"]
        for row in records(
            drain_at_pace(messages, folder, RateLimit(1, timedelta(seconds=0.1)))
        )
    ] == [1]
    assert stream_conf["spark.sql.streaming.checkpointFileManagerClass"].endswith(
        ".FileSystemBasedCheckpointFileManager"
    )
    assert stream_conf["spark.sql.streaming.fileSink.log.cleanupDelay"] == "10s"
    assert (
        original_conf.items() <= stream_conf.items()
        and spark.conf.getAll == original_conf
    )


def test_ingestion_consumes_all_messages_within_both_rate_limits(spark, odd_dir):
    rows = records(streams.stream_paced_intake(spark, odd_dir))
    count_messages = [
        row for row in TABLES["count_messages"] if row["topic"] in schemas.COUNT_TOPICS
    ]
    assert sum(row["messages"] for row in rows) == len(
        TABLES["enriched_messages"]
    ) + len(count_messages)
    for topic, max_messages, interval_seconds in (
        (schemas.FEED_TOPIC, 25, 0.1),
        (schemas.WORDS_TOPIC, 50, 0.25),
    ):
        refreshes = [row for row in rows if row["topic"] == topic]
        assert max(row["messages"] for row in refreshes) == max_messages
        refresh_times = sorted({row["refreshed_at"] for row in refreshes})
        assert (
            refresh_times[-1] - refresh_times[0]
        ).total_seconds() >= interval_seconds * (len(refresh_times) - 2)


def test_stage_timings_cover_every_post(spark, odd_dir):
    rows = records(streams.stream_stage_timings(spark, odd_dir))
    assert sum(row["posts"] for row in rows) == len(
        run_sql(streams_sql.STREAM_ENRICHED_POSTS, odd_dir)
    )
    assert all(
        0 < row["collect_seconds"] + row["publish_seconds"] < row["total_seconds"]
        for row in rows
    )


def test_slow_batch_is_flagged_as_lagging_regardless_of_intervals_covered(
    spark, tmp_path, folder, setting
):
    class SlowTopics:
        def publish(self, messages, batch_id):
            time.sleep(0.9)

    for part in range(3):
        write_table(tmp_path, "post_messages", TABLES["post_messages"][part::3], part)
    setting(BYTES_PER_BATCH_SETTING, 1)
    job = TimedFanOut(spark, folder, SlowTopics())
    job.drain(stream_input(spark, str(tmp_path), "post_messages"))
    assert [row["keeps_up"] for row in records(job.timings())] == [False] * 3
    hourly_job = TimedFanOut(spark, folder, SlowTopics(), interval=timedelta(hours=1))
    assert [row["keeps_up"] for row in records(hourly_job.timings())] == [True] * 3


def test_refresh_timings_cover_every_message_without_affecting_panels(
    spark, run_in_pieces, folder, odd_dir
):
    tables = ["enriched_messages", "count_messages"]
    job = run_in_pieces(
        lambda: TimedDashboard(spark, folder),
        tables,
        "refreshes",
        combine=dashboard_messages,
    )
    assert_matches_sql(job.panels.read(), streams_sql.DASHBOARD_SNAPSHOT_JOB, odd_dir)
    rows = records(job.overruns())
    topic_counts = Counter(
        row["topic"]
        for row in TABLES["count_messages"]
        if row["topic"] in schemas.COUNT_TOPICS
    )
    assert {row["topic"]: row["messages"] for row in rows} == {
        **topic_counts,
        "result": len(TABLES["enriched_messages"]),
    }
    valid_count = sum(
        len(TABLES[table]) - len(get_rejected_ids(odd_dir, table)) for table in tables
    )
    assert sum(row["valid_messages"] for row in rows) == valid_count
    for row in rows:
        assert row["refreshes"] == 3 and 0 < row["mean_seconds"] <= row["max_seconds"]
        assert (row["overruns"] == 0) == (row["max_seconds"] <= row["period_seconds"])
