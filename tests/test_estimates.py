"""Test bounded-size sketches against exact results."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from moodwire.operators.sketches import CountMinSketch, estimate_distinct_items
from moodwire.plans import counts_sql, estimates, shared_sql
from moodwire.sources.tables import read_input
from tests.helpers import read_table, records, run_sql


@pytest.fixture(params=["largest", "odd"])
def data_dir(request, data_root, odd_dir):
    """Return the path to the edge case tables or the largest sample, whose word cardinality exceeds sketch capacity."""
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def test_frequent_words(spark, data_dir):
    exact = {
        row["word"]: row["n"]
        for row in run_sql(counts_sql.WORD_COUNTS, data_dir).to_pylist()
    }
    total = sum(exact.values())
    rows = records(estimates.approx_frequent_words(spark, data_dir))
    assert {word for word, n in exact.items() if n >= 0.001 * total} <= {
        row["word"] for row in rows
    }
    for row in rows:
        assert row["total_words"] == total and exact[row["word"]] >= 0.0008 * total
        assert abs(row["estimate"] - exact[row["word"]]) <= 0.0001 * total


def test_distinct_items(spark, data_dir):
    sql = f"""
        SELECT coalesce(day, 'all') AS period, topic, count(*) AS n, count(DISTINCT item) AS different
        FROM (SELECT *, strftime({shared_sql.to_utc("arrived_at")}, '%Y-%m-%d') AS day FROM {shared_sql.items("posts")})
        WHERE item IS NOT NULL AND topic <> 'sentiment_counts' GROUP BY topic, ROLLUP (day)
    """
    exact = {
        (row["period"], row["topic"]): row for row in run_sql(sql, data_dir).to_pylist()
    }
    actual = {
        (row["period"], row["topic"]): row
        for row in records(estimates.approx_distinct_items(spark, data_dir))
    }
    assert actual.keys() == exact.keys()
    for key, row in actual.items():
        assert row["occurrences"] == exact[key]["n"]
        assert row["distinct_estimate"] == pytest.approx(
            exact[key]["different"], rel=0.03
        )


def test_distinct_estimates_ignore_duplicates_order_and_partitioning(spark, data_dir):
    posts_df = read_input(spark, data_dir, "posts")
    expected, actual = (
        {
            (row["period"], row["topic"]): row["distinct_estimate"]
            for row in records(estimate_distinct_items(df))
        }
        for df in (posts_df.coalesce(1), posts_df.union(posts_df).repartition(13))
    )
    assert expected == actual


def test_hashtag_estimates(spark, data_dir):
    exact = {
        row["tag"]: row["n"]
        for row in run_sql(counts_sql.HASHTAG_COUNTS, data_dir).to_pylist()
    }
    rows = records(estimates.approx_hashtag_counts(spark, data_dir))
    assert sorted(row["tag"] for row in rows) == sorted(exact)
    assert {row["total_tags"] for row in rows} == {sum(exact.values())}
    errors = [row["estimate"] - exact[row["tag"]] for row in rows]
    assert min(errors) >= 0 and sum(
        error > 0.0005 * sum(exact.values()) for error in errors
    ) <= 0.01 * len(rows)


def test_count_min_sketch_keeps_size_and_error_bound_at_high_cardinality(spark):
    sketch = CountMinSketch(error=0.01)
    items_df = spark.range(30_000).selectExpr(
        "string(if(id % 3 = 0, -1, id)) AS item", "id % 2 AS day"
    )
    sketches_df = sketch.summarize(items_df, "item", "day")
    assert sketches_df.count() == 2 * sketch.depth * sketch.width
    rows = records(
        sketch.estimate(sketches_df, items_df.groupBy("item").count(), "item")
    )
    assert all(0 <= row["estimate"] - row["count"] <= 0.01 * 30_000 for row in rows)


def test_delay_percentiles(spark, data_dir):
    delays_by_hour = defaultdict(list)
    for post in read_table(data_dir, "posts"):
        if post["fetched_at"]:
            delay = (post["arrived_at"] - post["fetched_at"]) // timedelta(
                microseconds=1
            )
            delays_by_hour[
                post["arrived_at"].replace(minute=0, second=0, microsecond=0)
            ].append(delay)
    rows = records(estimates.approx_delay_percentiles(spark, data_dir))
    assert sorted(row["hour_start"] for row in rows) == sorted(delays_by_hour)
    for row in rows:
        delays = sorted(delays_by_hour[row["hour_start"]])
        assert (row["n"], row["max_micros"]) == (len(delays), delays[-1])
        for pct in (50, 95, 99):
            min_rank = math.floor((pct / 100 - 0.002) * row["n"])
            max_rank = math.ceil((pct / 100 + 0.002) * row["n"])
            assert row[f"p{pct}_micros"] in delays[max(min_rank, 1) - 1 : max_rank]
