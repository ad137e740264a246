"""A forest of random-projection spill trees that assigns nearby vectors to a common leaf.

Each tree level has one random direction. A node splits its vectors by their projection onto it, and
vectors near the threshold go to both children. See Dasgupta and Sinha, "Randomized Partition Trees
for Exact Nearest Neighbor Search" (2013). Thresholds are fitted on a sample. A node with too few
sample points keeps splitting at its centroid, so a fixed-size sample works for any dataset size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from creditloom.llm.arrays import sizes_to_offsets

MAX_DEPTH = 36
LEAVES_PER_TREE = 2 << MAX_DEPTH

_MIN_SAMPLED_PER_SPLIT = 32
_CUT_QUANTILES = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8)
# Skip splits that retain more than this fraction of the pairs, which indicates a tight cluster.
_MAX_REMAINING_PAIR_FRACTION = 0.9


class Tree(NamedTuple):
    """Per-node arrays of split thresholds by level, child indices and terminal levels.

    A node without fitted children points to itself as both children.
    """

    cuts: np.ndarray
    children: np.ndarray
    last_levels: np.ndarray


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for a random-projection forest.

    ``spill`` is the margin around a threshold within which a vector goes to both children, as a
    fraction of the maximum distance between matching vectors. At 0.5, a median split of uniformly
    distributed vectors separates about one in 75 pairs at a cosine similarity cutoff of 0.98.
    ``sample_size`` is the maximum number of vectors sampled.
    """

    trees: int = 8
    leaf_size: int = 1024
    spill: float = 0.5
    sample_size: int = 8192
    seed: int = 0

    def projections(self, vectors: pa.Array) -> np.ndarray:
        """Return the projections of the L2-normalized vectors, indexed by (vector, tree, level)."""
        projected = np.zeros((len(vectors), self.trees * MAX_DEPTH), np.float32)
        dims = vectors.value_lengths().to_numpy()
        for dim in np.unique(dims):
            rng = np.random.default_rng(self.seed)
            directions = rng.standard_normal((dim, projected.shape[1]))
            mask = dims == dim
            projected[mask] = l2_normalize_rows(vectors.filter(mask)) @ directions
        return projected.reshape(len(vectors), self.trees, MAX_DEPTH)


@dataclass(frozen=True)
class Forest:
    """Fitted trees and the spill ``margin`` around each split threshold."""

    plan: ForestConfig
    margin: float
    trees: list[Tree]

    def leaves(self, vectors: pa.Array) -> pa.ListArray:
        """Return each vector's leaf ids across all trees. Later trees have higher leaf ids."""
        projections = self.plan.projections(vectors)
        assignments = [
            (rows, tree_index * LEAVES_PER_TREE + paths)
            for tree_index, tree in enumerate(self.trees)
            for rows, paths in self._descend(tree, projections[:, tree_index])
        ]
        rows, leaf_ids = map(np.concatenate, zip(*assignments))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(rows)),
            leaf_ids[np.argsort(rows, kind="stable")],
        )

    def _descend(
        self, tree: Tree, projected: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the rows that reach a leaf at each level, with their bit-encoded paths."""
        rows = np.arange(len(projected))
        nodes = np.zeros_like(rows)
        paths = np.ones_like(rows)
        level = 0
        while not (at_leaf := tree.last_levels[nodes] == level).all():
            yield rows[at_leaf], paths[at_leaf]
            deltas = projected[rows, level] - tree.cuts[nodes, level]
            sides, active = np.nonzero(
                [deltas <= self.margin, deltas >= -self.margin] & ~at_leaf
            )
            rows = rows[active]
            paths = 2 * paths[active] + sides
            nodes = tree.children[nodes[active], sides]
            level = level + 1
        yield rows, paths


def fit_forest(
    config: ForestConfig, sample: np.ndarray, n_vectors: int, min_cosine: float
) -> Forest:
    """Fit a forest on the projections of a sample drawn from ``n_vectors`` vectors."""
    margin = config.spill * math.sqrt(2 - 2 * min_cosine)
    samples_per_leaf = config.leaf_size * max(len(sample), 1) / max(n_vectors, 1)
    trees = [
        _fit_tree(sample[:, i], samples_per_leaf, margin) for i in range(config.trees)
    ]
    return Forest(config, margin, trees)


def _fit_tree(sample: np.ndarray, samples_per_leaf: float, margin: float) -> Tree:
    nodes = []

    def build_subtree(points: np.ndarray, level: int) -> int:
        node_id = len(nodes)
        centroid = points.sum(axis=0) / max(len(points), 1)
        remaining_depth = math.ceil(
            math.log2(max(max(len(points), 1) / samples_per_leaf, 1))
        )
        last_level = min(level + remaining_depth, MAX_DEPTH)
        nodes.append((centroid, (node_id, node_id), last_level))
        if last_level == level or len(points) < _MIN_SAMPLED_PER_SPLIT:
            return node_id
        values = points[:, level]
        thresholds = np.quantile(values, _CUT_QUANTILES)[:, None]
        masks = np.array([values <= thresholds + margin, values >= thresholds - margin])
        pair_fractions = (masks.mean(axis=2) ** 2).sum(axis=0)
        best = pair_fractions.argmin()
        if pair_fractions[best] > _MAX_REMAINING_PAIR_FRACTION:
            nodes[node_id] = (centroid, (node_id, node_id), level)
        else:
            children = tuple(
                build_subtree(points[mask], level + 1) for mask in masks[:, best]
            )
            nodes[node_id] = (np.full(MAX_DEPTH, thresholds[best]), children, MAX_DEPTH)
        return node_id

    build_subtree(sample, 0)
    return Tree(*map(np.array, zip(*nodes)))


def l2_normalize_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension in double precision."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
