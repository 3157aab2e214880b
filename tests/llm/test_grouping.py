"""Test the shared helpers for salted group aggregates, bounded sampling and connected components."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from moodwire.llm import grouping
from moodwire.llm.frames import bounded_sample, store, with_group_aggregates
from moodwire.llm.grouping import connect_buckets, connected_components
from tests.helpers import create_df, records
from tests.llm.corpora import find_connected_components


def roots(components_df):
    return {row["node"]: row["root"] for row in records(components_df)}


def test_group_aggregates_spread_skewed_key_across_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", "8")
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(3000).selectExpr("id", "if(id < 2990, 0, id) AS key")
    actual_df = with_group_aggregates(
        df, ["key"], {"n": F.count("*")}, "id", having="n > 1"
    )
    partition_counts = records(actual_df.groupBy(F.spark_partition_id(), "n").count())
    assert (
        {row["n"] for row in partition_counts}
        == {2990}
        == {sum(row["count"] for row in partition_counts)}
    )
    assert max(row["count"] for row in partition_counts) < 1000


def test_bounded_sample_respects_byte_limit_and_preserves_rare_strata(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "744 AS n_bytes", "if(id < 7, 'rare', 'big') AS lang"
    )
    sizes = dict(
        bounded_sample(df, 400_000, F.col("lang")).groupBy("lang").count().collect()
    )
    assert sizes["rare"] == 7 and 150 < sizes["big"] <= 200


def test_connected_components_resolves_long_shuffled_chains(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [pair for i, pair in enumerate(zip(nodes, nodes[1:])) if i != 120] + [
        (5, 5)
    ]
    expected = {
        node: root
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    }
    edges_df = create_df(
        spark, [{"a": a, "b": b} for a, b in edges * 2], "a long, b long"
    )
    assert roots(connected_components(edges_df)) == expected


def connect_bucket_members(spark, buckets, values, candidate_counts):
    """Connect members of each bucket whose values differ by at most one."""
    rows = [
        {"bucket": b, "node": n, "traits": 0, "rank": 0}
        for b, nodes in enumerate(buckets)
        for n in nodes
    ]
    contents_df = create_df(
        spark,
        [{"node": n, "content": value} for n, value in enumerate(values)],
        "node long, content long",
    )

    def verify_pairs(pairs_df):
        pairs_df = store(pairs_df)
        candidate_counts.append(pairs_df.count())
        return pairs_df.filter("abs(a - b) <= 1")

    members_df = create_df(spark, rows, "bucket long, node long, traits int, rank int")
    return roots(
        connect_buckets(members_df, contents_df, lambda a, b: a == b, verify_pairs)
    )


def test_connect_buckets_matches_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(grouping, "_LEADER_GROWTH", 8)
    monkeypatch.setattr(grouping, "_MEMBERS_PER_SLICE", 8)
    rng = random.Random(1)
    values = [rng.randrange(90) for _ in range(80)]
    buckets = [rng.sample(range(80), size) for size in (60, 20, 5, 3, 2, 2, 1)]
    edges = [
        (a, b)
        for nodes in buckets
        for a, b in combinations(nodes, 2)
        if abs(values[a] - values[b]) <= 1
    ]
    expected = {
        node: root
        for node, root in find_connected_components(range(80), edges).items()
        if node != root
    }
    assert connect_bucket_members(spark, buckets, values, []) == expected


def test_large_duplicate_bucket_with_outlier_leader_avoids_all_pairs_comparison(spark):
    candidate_counts = []
    assert connect_bucket_members(
        spark, [range(2000)], [99] + [0] * 1999, candidate_counts
    ) == dict.fromkeys(range(2, 2000), 1)
    assert candidate_counts[0] == 1999 and sum(candidate_counts) < 2000 * 1999 / 2 / 10


def test_group_aggregates_handle_varied_group_sizes_without_scanning_all_salts(
    spark, capsys
):
    df = spark.range(40_000).selectExpr(
        "id", "if(id < 1000, -1 - id, int(sqrt(id - 1000))) AS key"
    )
    actual_df = with_group_aggregates(df, ["key"], {"n": F.count("*")}, "id")
    expected_df = df.join(df.groupBy("key").count(), "key")
    assert sorted(actual_df.select("key", "id", "n").collect()) == sorted(
        expected_df.collect()
    )
    actual_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
