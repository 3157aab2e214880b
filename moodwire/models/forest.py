"""Random forests for sparse text, trained level by level with one Spark query per level.

MLlib's forest expands every row to one bin per vocabulary term, which is infeasible for a realistic vocabulary.
Here each task counts labels over the non-zero entries of its partition. Spark aggregates those counts and
picks the best split of every node, for many trees and problems at once. Only the splits are collected, and
each level's are broadcast once. Trees are trained in batches (`grove`), small enough for their nodes to fit in memory.
A tree's random sampling is determined by its index, so the forest doesn't depend on how the trees are batched.
"""

import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.models import trees
from moodwire.models.base import POLARITY, Model
from moodwire.models.blocks import SparseBlock, to_sparse_block, split_by_problem
from moodwire.models.matrix import (
    Features,
    Matrix,
    TermMatrix,
    group_problems_by_size,
    vectorize,
)
from moodwire.models.trees import Nodes
from moodwire.session import cached
from moodwire.sources.folders import materialize

# Limit on the potential node count of the trees trained in one pass, since nodes are collected and broadcast.
MAX_NODES = 2**24

_BLOCKS = "problem int, packed binary, n0 array<bigint>, n1 array<bigint>"
_COUNT_FIELDS = ("problem", "parent", "index", "bin", "n0", "n1", "total0", "total1")
_VOTE_FIELDS = ("setting", "trees", "votes")
COUNTS = ", ".join(f"{name} bigint" for name in _COUNT_FIELDS)

# Select the split with the largest Gini impurity reduction for each node. Rows without the term are not counted
# directly; their counts are derived from the node's totals. The threshold lies midway between two non-empty bins,
# or at half the smallest weight.
_BEST_SPLITS = f"""
    WITH bins AS (
        SELECT problem, parent, index, bin, sum(n0) AS n0, sum(n1) AS n1, max(total0) AS total0, max(total1) AS total1
        FROM {{counts}} GROUP BY ALL
    ),
    cuts AS (
        SELECT problem, parent, index, total0, total1,
               floor((bin + nvl(lead(bin) OVER downwards, bin - {2 * trees.BINS_PER_DOUBLING})) / 2) AS cut,
               sum(n0) OVER downwards AS n0, sum(n1) OVER downwards AS n1
        FROM bins WINDOW downwards AS (PARTITION BY problem, parent, index ORDER BY bin DESC)
    ),
    gains AS (
        SELECT *, try_divide(pow(double(n1) * total0 - double(n0) * total1, 2) / (n0 + n1),
                             total0 + total1 - n0 - n1) AS gain
        FROM cuts
    )
    SELECT problem, parent, best.*
    FROM (SELECT problem, parent, max(struct(gain, index, cut, n0, n1)) AS best FROM gains WHERE gain > 0 GROUP BY ALL)
"""


@dataclass(frozen=True)
class ForestModel(Model):
    """A fitted forest: a vocabulary and a table of `trees.Nodes` fields, keyed by tree batch (`grove`) and `node`."""

    vocabulary: DataFrame
    nodes: DataFrame
    trees: int
    depth: int

    def _scores(self, docs: DataFrame) -> DataFrame:
        rows = vectorize(docs, self.features, self.vocabulary)
        votes = []
        for (first_tree,) in self.nodes.select("grove").distinct().collect():
            table = (
                self.nodes.filter(F.col("grove") == first_tree)
                .toArrow()
                .sort_by("node")
            )
            nodes = Nodes(*(table[name].to_numpy() for name in Nodes._fields))
            tree_batch = TreeBatch(first_tree).with_level(docs.sparkSession, {0: nodes})
            votes.append(
                _sum_tree_votes(rows, tree_batch, {0: (self.trees, self.depth)})
            )
        return _mean_votes(votes)


@dataclass(frozen=True)
class TreeBatch:
    """A batch of trees per problem, starting at tree `first` and stored as one broadcast of nodes per level."""

    first: int
    levels: tuple[Broadcast, ...] = ()

    def with_level(self, spark: SparkSession, nodes: Mapping[int, Nodes]) -> Self:
        """Broadcast `nodes` and return a copy of the batch with them appended as a new level."""
        level = spark.sparkContext.broadcast(
            {problem: tuple(arrays) for problem, arrays in nodes.items()}
        )
        return replace(self, levels=(*self.levels, level))

    def nodes(self, problem: int) -> Nodes:
        """Return all nodes of one problem's trees."""
        return Nodes(
            *map(np.concatenate, zip(*(level.value[problem] for level in self.levels)))
        )


@dataclass(frozen=True)
class Forest:
    """A random forest of bootstrapped Gini trees, with sqrt(vocabulary size) candidate terms per node."""

    trees: int = 100
    max_depth: int = 15
    seed: int = 1
    score_name: ClassVar[str] = POLARITY

    def __post_init__(self) -> None:
        if self.trees < 1 or self.max_depth < 0:
            raise ValueError(f"{self} needs at least one tree and a depth of 0 or more")

    def fit(self, terms: TermMatrix, features: Features) -> ForestModel:
        spark, tables = terms.rows.sparkSession, []
        for _, tree_batch in self._groves(terms.weighted(features.weighting)):
            nodes = tree_batch.nodes(0)
            table = spark.createDataFrame(
                pa.table({"node": np.arange(len(nodes.depth)), **nodes._asdict()})
            )
            tables.append(
                materialize(table.withColumn("grove", F.lit(tree_batch.first)))
            )
        all_nodes = reduce(DataFrame.unionByName, tables)
        return ForestModel(
            features, POLARITY, terms.vocabulary, all_nodes, self.trees, self.max_depth
        )

    @classmethod
    def held_out_scores(cls, matrix: Matrix, learners: Sequence[Self]) -> DataFrame:
        """Score held-out rows, training only the largest forest per seed. Smaller ones truncate its first trees."""
        votes = []
        for seed in {learner.seed for learner in learners}:
            sizes = {
                i: (forest.trees, forest.max_depth)
                for i, forest in enumerate(learners)
                if forest.seed == seed
            }
            tree_counts, depths = zip(*sizes.values())
            for subset, tree_batch in cls(max(tree_counts), max(depths), seed)._groves(
                matrix
            ):
                votes.append(
                    materialize(
                        _sum_tree_votes(subset.held_out_rows, tree_batch, sizes)
                    )
                )
        return _mean_votes(votes)

    def _groves(self, matrix: Matrix) -> Iterator[tuple[Matrix, TreeBatch]]:
        """Train the forests in batches, yielding each tree batch with its subset of `matrix`."""
        tree_sizes = {
            problem: min(2**self.max_depth, max(shape.rows, 1))
            for problem, shape in matrix.shapes.items()
        }
        for problems in group_problems_by_size(tree_sizes, MAX_NODES // self.trees):
            subset = matrix.only(problems)
            batch_size = max(1, MAX_NODES // sum(tree_sizes[p] for p in problems))
            for start in range(0, self.trees, batch_size):
                yield subset, self._grow(
                    subset, range(start, min(start + batch_size, self.trees))
                )

    def _grow(self, matrix: Matrix, numbers: range) -> TreeBatch:
        spark = matrix.rows.sparkSession
        widths = {problem: shape.width for problem, shape in matrix.shapes.items()}
        rows = matrix.training_rows.select(
            "problem", F.xxhash64("row_id").alias("hash"), "label", "indices", "values"
        )
        with cached(
            rows.mapInArrow(partial(_pack_batches, numbers, self.seed), _BLOCKS)
        ) as blocks:
            batch = TreeBatch(numbers.start).with_level(
                spark, _build_root_nodes(blocks, list(widths), len(numbers))
            )
            for depth in range(1, self.max_depth + 1):
                count_fn = partial(
                    _count_labels, batch, numbers, widths, depth, self.seed
                )
                splits = find_best_splits(
                    blocks.select("problem", "packed").mapInArrow(count_fn, COUNTS)
                ).toArrow()
                batch = batch.with_level(
                    spark,
                    {p: _build_child_nodes(batch, p, splits, depth) for p in widths},
                )
        return batch


def find_best_splits(counts: DataFrame) -> DataFrame:
    """Return each node's best split from rows with the `COUNTS` schema. Counts are pre-aggregated map-side."""
    return counts.sparkSession.sql(_BEST_SPLITS, counts=counts)


def _build_root_nodes(
    blocks: DataFrame, problems: list[int], size: int
) -> dict[int, Nodes]:
    per_tree = blocks.select(
        "problem", F.posexplode(F.arrays_zip("n0", "n1")).alias("tree", "drawn")
    )
    label_counts = {problem: np.zeros((2, size), np.int64) for problem in problems}
    totals = per_tree.groupBy("problem", "tree").agg(
        F.sum("drawn.n0"), F.sum("drawn.n1")
    )
    for problem, tree, *counts in totals.collect():
        label_counts[problem][:, tree] = counts
    return {problem: Nodes.roots(*counts) for problem, counts in label_counts.items()}


def _build_child_nodes(
    grove: TreeBatch, problem: int, splits: pa.Table, depth: int
) -> Nodes:
    problem_splits = splits.filter(pc.field("problem") == problem).sort_by("parent")
    fields = {
        name: problem_splits[name].to_numpy()
        for name in ("parent", "index", "cut", "n0", "n1")
    }
    return Nodes(
        tree=grove.nodes(problem).tree[fields["parent"]],
        depth=np.full(len(problem_splits), depth),
        **fields,
    )


def _pack_batches(
    numbers: range, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch once for reuse at every level: binned, sorted by term, and with its bootstrap counts."""
    for problem, rows in split_by_problem(batches):
        labels = rows["label"].to_numpy()
        sample_counts = trees.bootstrap(rows["hash"].to_numpy(), numbers, seed)
        packed = pickle.dumps(
            (tuple(trees.bin_features(to_sparse_block(rows))), labels, sample_counts)
        )
        per_label = {
            f"n{label}": [sample_counts[:, labels == label].sum(axis=1, dtype=np.int64)]
            for label in (0, 1)
        }
        yield pa.record_batch(
            {
                "problem": pa.array([problem], pa.int32()),
                "packed": [packed],
                **per_label,
            }
        )


def _count_labels(
    grove: TreeBatch,
    numbers: range,
    widths: Mapping[int, int],
    depth: int,
    seed: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for problem, blocks in split_by_problem(batches):
        nodes = grove.nodes(problem)
        terms = trees.sample_candidate_terms(numbers, widths[problem], depth, seed)
        for packed in blocks["packed"]:
            block, labels, sample_counts = pickle.loads(packed.as_buffer())
            counts = trees.compute_label_histograms(
                SparseBlock(*block), labels, sample_counts, nodes, terms, depth
            )
            counts["problem"] = np.full(len(counts["parent"]), problem)
            yield pa.record_batch(
                {name: counts[name].astype(np.int64) for name in _COUNT_FIELDS}
            )


def _sum_tree_votes(
    rows: DataFrame, grove: TreeBatch, sizes: Mapping[int, tuple[int, int]]
) -> DataFrame:
    """Sum each row's leaf probabilities of label 1 across trees, for each `setting` of tree count and depth.

    Probabilities are rounded as in `deterministic_sum`, so the sum doesn't depend on how the trees are batched.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_depth = max(depth for _, depth in sizes.values())
        for problem, batch in split_by_problem(batches):
            nodes = grove.nodes(problem)
            keys = batch.drop_columns(["indices", "values"])
            for level, node_ids in enumerate(
                trees.traverse_trees(
                    trees.bin_features(to_sparse_block(batch)), nodes, max_depth
                )
            ):
                for setting, (num_trees, depth) in sizes.items():
                    if depth == level:
                        probs = np.rint(nodes.shares(depth) * 2**32) / 2**32
                        setting_cols = [
                            np.full(len(batch), value, np.int32)
                            for value in (setting, num_trees)
                        ]
                        vote_cols = [
                            *setting_cols,
                            probs[node_ids[: max(0, num_trees - grove.first)]].sum(
                                axis=0
                            ),
                        ]
                        yield pa.record_batch(
                            [*keys.columns, *vote_cols],
                            [*keys.column_names, *_VOTE_FIELDS],
                        )

    template = rows.drop("indices", "values").selectExpr(
        "*", "0 AS setting", "0 AS trees", "0D AS votes"
    )
    return rows.mapInArrow(score_batches, template.schema.toNullable())


def _mean_votes(votes: Sequence[DataFrame]) -> DataFrame:
    keys = [name for name in votes[0].columns if name != "votes"]
    return (
        reduce(DataFrame.unionByName, votes)
        .groupBy(*keys)
        .agg(F.expr("sum(votes) / trees AS score"))
        .drop("trees")
    )
