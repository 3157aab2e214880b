"""Per-block tree traversal and label histograms for random forest training and scoring.

A split tests whether a document contains a term with at least a threshold weight. Features are
sparse, so only the few matching rows move to a child node while the rest stay in the parent. The
cost of a level scales with the nonzero entries of its candidate terms, not with the vocabulary size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from moodwire.models.blocks import SparseBlock

# Weights are binned on a log scale that puts each count up to 8 in its own bin.
BINS_PER_DOUBLING = 4

# CDF of Poisson(1), which models the number of times a row appears in a bootstrap sample.
_BOOTSTRAP_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


class Nodes(NamedTuple):
    """All nodes of a forest, stored as one array per field. The roots come first, one per tree.

    Each non-root node receives, at its `depth`, the rows of node `parent` whose weight for the term
    `index` falls in a bin above `cut`. `n0` and `n1` count these training rows by label.
    """

    tree: np.ndarray
    depth: np.ndarray
    parent: np.ndarray
    index: np.ndarray
    cut: np.ndarray
    n0: np.ndarray
    n1: np.ndarray

    @classmethod
    def roots(cls, n0: np.ndarray, n1: np.ndarray) -> "Nodes":
        """Create a root-only forest from the label counts of each tree's bootstrap sample."""
        zeros = np.zeros(len(n0), np.int64)
        unset = np.full(len(n0), -1)
        return cls(
            tree=np.arange(len(n0)),
            depth=zeros,
            parent=unset,
            index=unset,
            cut=zeros,
            n0=n0,
            n1=n1,
        )

    @property
    def trees(self) -> int:
        """The number of trees."""
        return int(np.count_nonzero(self.depth == 0))

    def remaining(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-label counts of the training rows left in each node after the splits down to `depth`."""
        is_child = (self.depth > 0) & (self.depth <= depth)
        n0, n1 = (
            n - np.bincount(self.parent[is_child], n[is_child], len(n))
            for n in (self.n0, self.n1)
        )
        return n0, n1

    def shares(self, depth: int) -> np.ndarray:
        """Return each node's fraction of label 1 with trees truncated at `depth`; 0.5 for an empty bootstrap sample."""
        n0, n1 = self.remaining(depth)
        return np.divide(n1, n0 + n1, out=np.full(len(n1), 0.5), where=n0 + n1 > 0)


def bin_features(block: SparseBlock) -> SparseBlock:
    """Return the block with each weight replaced by its bin."""
    return block._replace(
        value=np.floor(BINS_PER_DOUBLING * np.log2(block.value)).astype(np.int16)
    )


def bootstrap(row_hashes: np.ndarray, trees: range, seed: int) -> np.ndarray:
    """Return bootstrap sample counts per tree and row. Using row hashes makes them independent of partitioning."""
    multipliers = (
        np.random.default_rng(seed).integers(
            2**64, size=(trees.stop, 1), dtype=np.uint64
        )[trees]
        | 1
    )
    inverse_cdf = np.searchsorted(
        _BOOTSTRAP_CDF, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    return inverse_cdf[(multipliers * row_hashes.view(np.uint64)) >> np.uint64(48)]


def traverse_trees(
    block: SparseBlock, nodes: Nodes, max_depth: int
) -> Iterator[np.ndarray]:
    """Yield the node ids of the binned rows as a (trees, rows) array, for each depth from 0 to `max_depth`."""
    node_ids = np.repeat(np.arange(nodes.trees, dtype=np.int32), block.size)
    yield node_ids.reshape(nodes.trees, block.size)
    for depth in range(1, max_depth + 1):
        level_nodes = np.flatnonzero(nodes.depth == depth)
        # Nodes that don't split point to the first root, whose index matches no term.
        child_by_parent = np.zeros(len(nodes.depth), np.int32)
        child_by_parent[nodes.parent[level_nodes]] = level_nodes
        term_index, tree = np.divmod(
            np.unique(nodes.index[level_nodes] * nodes.trees + nodes.tree[level_nodes]),
            nodes.trees,
        )
        query_index, entry = block.entries_of(term_index)
        flat_index = (tree * block.size)[query_index] + block.row[entry]
        child = child_by_parent[node_ids[flat_index]]
        matches = np.flatnonzero(nodes.index[child] == term_index[query_index])
        above_threshold = matches[
            block.value[entry[matches]] > nodes.cut[child[matches]]
        ]
        node_ids[flat_index[above_threshold]] = child[above_threshold]
        yield node_ids.reshape(nodes.trees, block.size)


def sample_candidate_terms(
    trees: range, vocab_size: int, depth: int, seed: int
) -> np.ndarray:
    """Sample sqrt(`vocab_size`) candidate terms per tree for the splits at `depth`.

    All nodes on one level of a tree share a sample. A document visits one node per level, so the
    samples along its path are as independent as with per-node sampling.
    """
    rng = np.random.default_rng([seed, depth])
    return np.sort(
        [
            rng.choice(vocab_size, math.isqrt(vocab_size), replace=False)
            for _ in range(trees.stop)
        ]
    )[trees]


def compute_label_histograms(
    block: SparseBlock,
    labels: np.ndarray,
    sample_counts: np.ndarray,
    nodes: Nodes,
    candidate_terms: np.ndarray,
    depth: int,
) -> dict[str, np.ndarray]:
    """Count the block's sampled rows by label, per impure node, candidate term and bin, for the splits at `depth`."""
    *_, node_ids = traverse_trees(block, nodes, depth - 1)
    total0, total1 = nodes.remaining(depth - 1)
    query_index, entry = block.entries_of(candidate_terms.ravel())
    tree, candidate_index = np.divmod(query_index, max(candidate_terms.shape[1], 1))
    flat_index = tree * block.size + block.row[entry]
    node, sample_weights = (
        node_ids.ravel()[flat_index],
        sample_counts.ravel()[flat_index],
    )
    eligible = np.flatnonzero(
        (sample_weights > 0) & ((total0 > 0) & (total1 > 0))[node]
    )
    entry, sample_weights = entry[eligible], sample_weights[eligible]

    min_bin = int(block.value.min(initial=0))
    shape = (
        len(nodes.depth),
        max(candidate_terms.shape[1], 1),
        int(block.value.max(initial=0)) - min_bin + 1,
    )
    keys = np.ravel_multi_index(
        (node[eligible], candidate_index[eligible], block.value[entry] - min_bin), shape
    )
    keys, group_ids = np.unique(keys, return_inverse=True)
    node, candidate_index, bin_offset = np.unravel_index(keys, shape)
    n, n1 = (
        np.bincount(group_ids, weights, len(keys))
        for weights in (sample_weights, sample_weights * labels[block.row[entry]])
    )
    return {
        "parent": node,
        "index": candidate_terms[nodes.tree[node], candidate_index],
        "bin": bin_offset + min_bin,
        "n0": n - n1,
        "n1": n1,
        "total0": total0[node],
        "total1": total1[node],
    }
