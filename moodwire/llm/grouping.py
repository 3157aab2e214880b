"""Cluster similar items into connected components from candidate buckets, using only DataFrame operations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.frames import (
    Checkpoints,
    store,
    hash_to_uniform,
    with_group_aggregates,
)

_LEADER_GROWTH = 64
_MEMBERS_PER_SLICE = 128


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of an undirected, two-column `edge_list` to its `root`, the smallest node in its component.

    Root nodes have no row of their own. Alternates large-star and small-star steps (Kiveris et al., 2014) until
    every component is a star. These steps never increase the edge count and shorten paths geometrically.
    """
    edge_checkpoints = Checkpoints(edge_list.sparkSession)
    node_checkpoints = Checkpoints(edge_list.sparkSession)
    endpoints = edge_list.toDF("a", "b").filter("a != b")
    edges = endpoints.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    while True:
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        with_min = with_group_aggregates(
            edges, ["node"], {"lowest": F.min("root")}, "root"
        )
        small_star_edges = with_min.selectExpr(
            "if(root = lowest, node, root)", "lowest"
        ).toDF("node", "root")
        edges = edge_checkpoints.save(small_star_edges.distinct(), narrow=True)
        # Large-star: connect each node's larger neighbours to its minimum neighbour. Only applies to internal nodes.
        symmetric_edges = edges.union(edges.select("root", "node")).toDF(
            "root", "neighbour"
        )
        neighbour_stats = symmetric_edges.groupBy("root").agg(
            F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
        )
        internal_nodes = node_checkpoints.save(
            neighbour_stats.filter("lowest < root AND degree > 1"), narrow=True
        )
        if internal_nodes.isEmpty():
            return edges
        edges = edges.join(internal_nodes, "root", "left").selectExpr(
            "node", "coalesce(lowest, root) AS root"
        )


def filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep rows whose `bucket` contains more than one `node`, and add the count as `bucket_size`."""
    return with_group_aggregates(
        members,
        ["bucket"],
        {"bucket_size": F.count("*")},
        "node",
        having="bucket_size > 1",
    )


def connect_buckets(
    members: DataFrame,
    contents: DataFrame,
    prefilter: Callable[[Column, Column], Column],
    verify_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the same components (`node`, `root`) as an all-pairs comparison per bucket, with fewer comparisons.

    `members` has `bucket`, `node`, lightweight `traits` and a `rank` (lowest for the most representative member).
    `contents` has `node` and its large `content` payload. Both should be materialized. Two members of a bucket are
    connected if their traits pass `prefilter` and `verify_pairs` keeps their row, whose contents are in `a` and `b`.

    Each iteration compares leaders with the bucket members in other clusters, then removes the leaders from the
    bucket. A cluster is the set of nodes assigned to one leader, and a bucket is done once only one cluster remains.
    The first iteration uses a single leader, which resolves a bucket of near-duplicates in linear time. Later
    leaders are sampled from outside the largest cluster, 64 times as many per iteration, so no connection is missed
    and few iterations are needed. Large buckets are salted into slices to spread the comparisons across tasks.
    """
    aggregates = {"size": F.count("*"), "first": F.min(F.struct("rank", "node"))}
    ranked = with_group_aggregates(
        members.select("bucket", "node", "traits", "rank"),
        ["bucket"],
        aggregates,
        "node",
        "size > 1",
    )
    pending = ranked.selectExpr(
        "bucket",
        "node",
        "traits",
        "node AS root",
        "size",
        "node = first.node AS leads",
        "size > 2 AS goes_on",
    )
    checkpoints = Checkpoints(members.sparkSession)
    edges = None
    n_leaders = 1
    while True:
        pending = checkpoints.save(pending, narrow=True)
        pairs = _build_leader_pairs(pending, prefilter)
        # `leader` is a skewed join key. Joining on it last makes its partitions large enough in bytes for Spark to split.
        pairs = pairs.join(contents.toDF("node", "a"), "node").join(
            contents.toDF("leader", "b"), "leader"
        )
        verified = store(
            verify_pairs(pairs).select("node", "leader", "size"), narrow=True
        )
        edges = verified if edges is None else edges.union(verified)
        remaining = pending.filter("goes_on AND NOT leads").select(
            "bucket", "node", "traits"
        )
        if remaining.isEmpty():
            return connected_components(edges.select("node", "leader"))
        n_leaders *= _LEADER_GROWTH
        pending = _sample_leaders(remaining, edges, n_leaders)


def _build_leader_pairs(
    pending: DataFrame, prefilter: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return the candidate pairs to verify, each with the `size` of the largest bucket that produced it."""
    n_slices = F.ceil(F.col("size") / _MEMBERS_PER_SLICE)
    member = F.struct("node", "root", "traits", "leads", "size")
    slice_ids = F.explode(F.sequence(F.lit(0), n_slices - 1))
    leaders = pending.filter("leads").select(
        "bucket", slice_ids.alias("slice"), member.alias("leader")
    )
    salted_members = pending.select(
        "bucket",
        F.pmod(F.xxhash64("node"), n_slices).alias("slice"),
        member.alias("other"),
    )
    pairs = salted_members.join(leaders, ["bucket", "slice"])
    cross_cluster_pairs = pairs.filter(
        "other.root != leader.root AND (NOT other.leads OR other.node > leader.node)"
    )
    candidates = cross_cluster_pairs.filter(
        prefilter(F.col("other.traits"), F.col("leader.traits"))
    )
    return candidates.groupBy("other.node", F.col("leader.node").alias("leader")).agg(
        F.max("other.size").alias("size")
    )


def _sample_leaders(members: DataFrame, edges: DataFrame, n_leaders: int) -> DataFrame:
    """Keep buckets with multiple clusters and sample about `n_leaders` leaders from outside the largest in each.

    A node's cluster (`root`) is its leader in the largest bucket where it matched, or the node itself if unmatched.
    """
    roots = edges.groupBy("node").agg(
        F.expr("min(struct(-size, leader)).leader AS root")
    )
    assigned = store(
        members.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        ),
        narrow=True,
    )
    # Union the cluster sizes in as rows with a null node to avoid an extra join.
    cluster_sizes = assigned.groupBy("bucket", "root").agg(F.count("*").alias("peers"))
    combined = assigned.unionByName(cluster_sizes, allowMissingColumns=True)
    aggregates = {"size": F.count("node"), "largest": F.max(F.struct("peers", "root"))}
    unresolved = with_group_aggregates(
        combined, ["bucket"], aggregates, "node", having="size > largest.peers"
    ).filter("node IS NOT NULL")
    n_eligible = F.col("size") - F.col("largest.peers")
    is_sampled = hash_to_uniform("node", F.lit(n_leaders)) * n_eligible <= n_leaders
    is_leader = (F.col("root") != F.col("largest.root")) & is_sampled
    return unresolved.select(
        "bucket",
        "node",
        "traits",
        "root",
        "size",
        is_leader.alias("leads"),
        (n_eligible > n_leaders).alias("goes_on"),
    )
