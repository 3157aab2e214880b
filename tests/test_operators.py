"""Tests for operators without a SQL equivalent and for code paths that only large inputs trigger."""

import json
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodwire import schemas
from moodwire.functions.stemming import stem
from moodwire.functions.text import STOP_WORDS
from moodwire.jobs.archive import DailyCounts, PostArchive, split_by_arrival_date
from moodwire.operators.corpus import with_folds, with_label, with_split
from moodwire.operators.counts import CountExclusions, count_topic_items
from moodwire.operators.deliveries import find_fetch_gaps
from moodwire.operators.envelopes import (
    envelopes_to_messages,
    decode_envelopes,
    build_interval_envelopes,
    merge_envelope_parts,
    sum_counts,
    explode_envelopes,
)
from moodwire.operators.feed import search
from moodwire.operators.leaderboards import (
    BOARD_SCHEMA,
    BOARD_SIZES,
    PolledBoards,
    build_board_history,
    build_final_boards,
)
from moodwire.operators.lookup import LookupTable
from moodwire.operators.ranking import assign_row_numbers
from moodwire.operators.statuses import Box, Subscription
from moodwire.operators.terms import Tokenizer, fit_vocabulary, tfidf
from moodwire.operators.trends import count_tag_cooccurrences
from moodwire.operators.validation import accepted
from moodwire.plans import corpus, corpus_sql, history_sql, trends, trends_sql
from moodwire.sources.folders import Folder
from moodwire.sources.tables import create_empty_df, read_input
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    read_table,
    records,
    write_table,
)

STEP_COUNTS_SCHEMA = "step bigint, topic string, item string, n bigint"


@pytest.fixture
def many_partitions(setting):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions, as they would on a cluster."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def posts(spark, odd_dir):
    return read_input(spark, odd_dir, "posts")


def test_row_numbers_are_consecutive_per_group_across_partitions(
    spark, many_partitions
):
    df = spark.range(500).selectExpr(
        "if(id % 10 = 0, 'rare', 'hot') AS kind", "nullif(id % 37, 0) AS value"
    )
    result = assign_row_numbers(df, [F.desc_nulls_last("value")], by="kind", start=1)
    assert (
        result.sizes == {"hot": 450, "rare": 50} and len(result.rows.inputFiles()) > 4
    )
    for kind, size in result.sizes.items():
        actual = records(result.rows.filter(F.col("kind") == kind).orderBy("position"))
        assert [row["position"] for row in actual] == list(range(1, size + 1))
        assert actual == sorted(actual, key=lambda row: -(row["value"] or 0))
    assert assign_row_numbers(df.limit(0), ["value"], by="kind").rows.isEmpty()


def test_row_numbering_spreads_identical_rows_across_partitions(spark, many_partitions):
    result = assign_row_numbers(
        spark.range(800, numPartitions=8).selectExpr("'same' AS value"), ["value"]
    )
    assert len(result.rows.inputFiles()) > 4
    assert sorted(row["position"] for row in records(result.rows)) == list(range(800))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_spreads_hot_keys_across_partitions(
    spark, setting, many_partitions, how
):
    df = spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    )
    lookup_df = spark.range(300).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS fact"
    )
    assert LookupTable(lookup_df, ["key"]).fits_broadcast
    setting("spark.sql.autoBroadcastJoinThreshold", "1KB")
    lookup = LookupTable(lookup_df, ["key"])
    assert not lookup.fits_broadcast

    joined_df = lookup.attach(df, how)
    expected_df = df.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert (
        joined_df.exceptAll(expected_df).isEmpty()
        and joined_df.count() == expected_df.count()
    )
    key_partitions = records(
        joined_df.select("key", F.spark_partition_id().alias("task"))
    )
    assert len({row["task"] for row in key_partitions if row["key"] == "hot"}) == 8


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (corpus.tfidf_for_new_posts, corpus_sql.TFIDF_FOR_NEW_POSTS),
        (corpus.vocabulary_coverage, corpus_sql.VOCABULARY_COVERAGE),
        (corpus.vocabulary_idf, corpus_sql.VOCABULARY_IDF),
        (trends.hashtag_pairs, trends_sql.HASHTAG_PAIRS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql_with_broadcast_joins_disabled(
    spark, sample_dir, setting, many_partitions, query, sql
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


def test_item_evicted_from_leaderboard_loses_its_count(spark):
    steps = [(0, "a", 3), (0, "b", 2), (1, "b", 2), (2, "b", 2)]
    counts_df = create_df(
        spark,
        [{"step": step, "topic": "t", "item": item, "n": n} for step, item, n in steps],
        STEP_COUNTS_SCHEMA,
    )
    leaders = [
        records(
            build_board_history(counts_df, {"t": size}).filter("step = 2 AND rank = 1")
        )[0]
        for size in (1, 2)
    ]
    assert [(row["item"], row["n"]) for row in leaders] == [("a", 3), ("b", 6)]


def reference_replay(steps, sizes):
    """Replay `{topic: {step: counts}}` in Python and return the count rows and the leaderboard rows after each step."""
    rows, history = [], []
    for topic, topic_steps in steps.items():
        board = Counter()
        for step, counts in topic_steps.items():
            rows += [
                {"step": step, "topic": topic, "item": item, "n": n}
                for item, n in counts.items()
            ]
            ranked = sorted(
                (board + counts).items(),
                key=lambda pair: (-pair[1], pair[0] is None, pair[0]),
            )
            board = Counter(dict(ranked[: sizes[topic]]))
            for rank, (item, n) in enumerate(board.items(), 1):
                history.append(
                    {"step": step, "topic": topic, "rank": rank, "item": item, "n": n}
                )
    return rows, history


def test_replay_in_spans_matches_sequential_replay(spark):
    rng = random.Random(1)
    sizes = {"often": 3, "seldom": 2}
    items = [None, "", "𝐑", "Ｎ", *"abcdefghijklmnopqrstuvwxyz"]
    steps = {
        topic: {step: Counter(rng.choices(items, k=40)) for step in step_numbers}
        for topic, step_numbers in (("often", range(-2, 14)), ("seldom", (1, 2, 13)))
    }
    rows, history = reference_replay(steps, sizes)
    assert_same_rows(
        records(
            build_board_history(
                create_df(spark, rows, STEP_COUNTS_SCHEMA), sizes, steps_per_span=5
            )
        ),
        history,
    )


def test_final_boards_include_items_first_seen_in_later_spans(spark):
    sizes = {"full": 2, "roomy": 2}
    steps = {
        "full": {step: Counter(m=2, z=1) for step in range(30)},
        "roomy": {step: Counter(m=1) for step in range(30)},
    }
    steps["full"][0]["b"] = 50
    steps["full"][3]["a"] = 50
    steps["roomy"][5][None] = 1
    rows, history = reference_replay(steps, sizes)
    boards_df = build_final_boards(
        create_df(spark, rows, STEP_COUNTS_SCHEMA),
        sizes,
        create_empty_df(spark, BOARD_SCHEMA),
        steps_per_span=2,
    )
    assert_same_rows(
        records(boards_df.withColumn("step", F.lit(29))),
        [row for row in history if row["step"] == 29],
    )


def test_splitting_large_envelopes_preserves_counts(posts):
    envelopes_df = build_interval_envelopes(posts, characters_per_part=50)
    assert (
        envelopes_df.agg(F.max("pairs")).first()[0] < 25
        and envelopes_df.agg(F.max("part")).first()[0] > 10
    )
    decoded_df = accepted(
        decode_envelopes(envelopes_to_messages(envelopes_df, batch_id=0))
    )
    assert decoded_df.select("message_id").distinct().count() == envelopes_df.count()
    assert_same_rows(
        records(sum_counts(explode_envelopes(decoded_df))),
        records(count_topic_items(posts)),
    )


def test_merging_parts_yields_one_valid_envelope_per_interval_and_topic(posts):
    envelopes_df = merge_envelope_parts(
        build_interval_envelopes(posts, characters_per_part=50)
    )
    assert (
        envelopes_df.groupBy("interval_start", "topic")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    decoded_df = accepted(
        decode_envelopes(envelopes_to_messages(envelopes_df, batch_id=0))
    )
    assert_same_rows(
        records(sum_counts(explode_envelopes(decoded_df))),
        records(count_topic_items(posts)),
    )


def test_poll_counts_multipart_envelope_as_one(posts):
    parts_df = build_interval_envelopes(posts, characters_per_part=50)
    boards = PolledBoards(dict.fromkeys(BOARD_SIZES, 3), 2)
    split_df, merged_df = (
        accepted(decode_envelopes(envelopes_to_messages(df, 0)))
        for df in (parts_df, merge_envelope_parts(parts_df))
    )
    assert_same_rows(records(boards.after(split_df)), records(boards.after(merged_df)))


def test_fetch_gaps_ignore_refetched_statuses(spark):
    fetches = [(1, 0), (2, 300), (3, 300), (1, 450), (9, 601), (8, 601), (4, 90_000)]
    statuses_df = create_df(
        spark,
        [{"id": n, "fetched_at": at(seconds=s)} for n, s in fetches],
        schemas.TABLE_SCHEMAS["statuses"],
    )
    gaps = (
        find_fetch_gaps(statuses_df)
        .select("silent_micros", "last_id", "next_id")
        .collect()
    )
    assert sorted(gaps) == [(301 * 10**6, 3, 8), (89_399 * 10**6, 9, 4)]


def test_redelivered_post_is_upserted_without_rewriting_archive(spark, folder):
    archive = PostArchive(spark, folder)
    for day, ids in enumerate([range(50), [7, 7]]):
        posts = [
            {"post_id": n, "text": f"day {day}", "arrived_at": at(days=day)}
            for n in ids
        ]
        archive.load(
            at(days=day).date(), create_df(spark, posts, schemas.TABLE_SCHEMAS["posts"])
        )
    assert spark.read.parquet(folder, recursiveFileLookup=True).count() == 51
    assert archive.read().filter("post_id = 7").select(
        "text", "deliveries"
    ).collect() == [("day 1", 2)]


def test_decodes_large_envelope_in_full_and_ignores_stringified_list(spark):
    pairs = [['"\\' * 50_000, 1], *([f"é]{i % 70_000}", i + 1] for i in range(100_000))]
    payloads = [
        json.dumps({"data": pairs}, indent=1),
        json.dumps({"data": '[["a", 1]]'}),
    ]
    messages_df = create_df(
        spark,
        [{"topic": schemas.WORDS_TOPIC, "payload": payload} for payload in payloads],
        schemas.MESSAGE_SCHEMA,
    )
    actual = records(explode_envelopes(accepted(decode_envelopes(messages_df))))
    assert sorted((row["item"], row["n"]) for row in actual) == sorted(
        dict(pairs).items()
    )


def test_stop_words_and_excluded_tags_are_configurable(spark):
    post_df = create_df(
        spark,
        [{"text": "the cat", "hashtags": ["COVID19", "x"]}],
        schemas.TABLE_SCHEMAS["posts"],
    )
    exclusions = CountExclusions(stop_words=["cat"], excluded_tags=[])
    assert {
        row["item"] for row in records(count_topic_items(post_df, rules=exclusions))
    } == {"the", "COVID19", "x", None}
    assert records(count_tag_cooccurrences(post_df, exclusions)) == [
        {"tag_a": "COVID19", "tag_b": "x", "n": 1, "n_a": 1, "n_b": 1}
    ]


def test_subscription_requires_all_filters_to_match(spark):
    cases = [
        ("de", 10.0, "Mask"),
        ("en", 10.0, "mask"),
        ("de", 10.1, "mask"),
        ("de", 0.0, ""),
    ]
    rows = [
        {
            "id": status_id,
            "lang": lang,
            "text": text,
            "coordinates": {"coordinates": [lon, 5.0]},
        }
        for status_id, (lang, lon, text) in enumerate(cases)
    ]
    subscription = Subscription(
        ["mask"], ["de", "fr"], Box(west=0, south=0, east=10, north=10)
    )
    assert [
        row["id"]
        for row in records(
            subscription.select(
                create_df(spark, rows, schemas.TABLE_SCHEMAS["statuses"])
            )
        )
    ] == [0]


def test_feed_search_supports_custom_filters_and_sort_order(
    posts, odd_dir, many_partitions
):
    actual = records(
        search(
            posts, [F.col("sentiment") == "Positive", "length > 3"], [F.desc("tweet")]
        ).orderBy("rank")
    )
    eligible_rows = [
        row
        for row in read_table(odd_dir, "posts")
        if row["polarity"] is not None and len(row["text"] or "") > 3
    ]
    positive_texts = [row["text"] for row in eligible_rows if row["polarity"] < 0.5]
    assert [row["tweet"] for row in actual] == sorted(positive_texts, reverse=True)


def test_term_counts_are_correct_for_varying_run_lengths(spark):
    counts = {f"{prefix}{n}": n for prefix in "az" for n in range(1, 70)}
    texts = [" ".join(Counter(counts).elements()), *("only " * n for n in (31, 32, 33))]
    docs_df = create_df(
        spark,
        [{"row_id": n, "text": text} for n, text in enumerate(texts)],
        schemas.CORPUS,
    )
    expected = [
        {"term": term, "n": n}
        for text in texts
        for term, n in Counter(text.split()).items()
    ]
    assert_same_rows(records(Tokenizer().term_counts(docs_df)), expected)


def test_tfidf_matches_worked_example(spark):
    docs_df = create_df(
        spark,
        [{"row_id": n, "text": text} for n, text in enumerate(["a b", "A", "c a c"])],
        schemas.CORPUS,
    )
    rows = records(tfidf(docs_df, "row_id", fit_vocabulary(docs_df)))
    weights = {(row["row_id"], row["term"]): row["weight"] for row in rows}
    expected = {
        (0, "a"): 0.5085,
        (0, "b"): 0.8610,
        (1, "a"): 1.0,
        (2, "a"): 0.2832,
        (2, "c"): 0.9591,
    }
    assert weights == pytest.approx(expected, abs=1e-4)


def test_stemmed_corpus_preserves_token_order_and_duplicates(
    spark, odd_dir, tmp_path, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [
        *read_table(odd_dir, "training_corpus"),
        {"row_id": -1, "text": "This ΟΔΟΣ İs WORRIES worries being"},
    ]
    write_table(tmp_path, "training_corpus", rows)
    stems = {
        row["row_id"]: [stem(token) for token in (row["text"] or "").lower().split()]
        for row in rows
    }
    expected = [
        {
            "row_id": row_id,
            "stems": [term for term in stems[row_id] if term not in STOP_WORDS],
        }
        for row_id in stems
    ]
    assert_same_rows(records(corpus.stemmed_corpus(spark, str(tmp_path))), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_split_holds_out_20_percent_regardless_of_partitioning(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = records(corpus.train_test_assignment(spark, data_dir).orderBy("row_id"))
    halves = rows[: len(rows) // 2], rows[len(rows) // 2 :]
    for group in (
        rows,
        *halves,
        *([row for row in rows if row["label"] == label] for label in (0, 1)),
    ):
        assert abs(
            sum(row["split"] == "test" for row in group) - 0.2 * len(group)
        ) <= 2 * math.sqrt(len(group))
    repartitioned_df = (
        read_input(spark, data_dir, "training_corpus").select("row_id").repartition(5)
    )
    assert_same_rows(
        records(with_split(repartitioned_df)),
        [{"row_id": row["row_id"], "split": row["split"]} for row in rows],
    )


def test_folds_are_stratified_by_label_regardless_of_partitioning(
    spark, odd_dir, setting
):
    rows = records(corpus.stratified_folds(spark, odd_dir))
    sizes_by_label = defaultdict(Counter)
    for row in rows:
        sizes_by_label[row["label"]][row["fold"]] += 1
    for fold_sizes in sizes_by_label.values():
        assert (
            sorted(fold_sizes) == [0, 1, 2, 3, 4]
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    repartitioned_df = with_label(
        read_input(spark, odd_dir, "training_corpus")
    ).repartition(7)
    assert_same_rows(
        records(with_folds(repartitioned_df).select("row_id", "label", "fold")), rows
    )


@pytest.mark.parametrize(
    ("table", "sql"),
    [
        (PostArchive, history_sql.UPSERT_POST_ARCHIVE),
        (DailyCounts, history_sql.INCREMENTAL_DAILY_COUNTS),
    ],
    ids=["archive", "counts"],
)
def test_daily_loads_are_crash_safe_idempotent_and_order_independent(
    spark, posts, odd_dir, folder, monkeypatch, table, sql
):
    def simulate_crash(*_):
        raise RuntimeError("made-up crash")

    loads = list(split_by_arrival_date(posts))[::-1]
    table(spark, folder).load(*loads[1])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(Folder, "reveal", simulate_crash)
        table(spark, folder).load(*loads[2])
    for day, deliveries_df in loads + loads:
        table(spark, folder).load(day, deliveries_df)
    assert_matches_sql(table(spark, folder).read(), sql, odd_dir)
