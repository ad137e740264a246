"""Compute connected components within a task, and join component labels back to rows."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.skew import salted_join
from creditloom.sources.scratch import Stage


def connected_components(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component. Edges are given as indices into ``nodes``."""
    unique_nodes, ranks = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    left = ranks[left]
    right = ranks[right]
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return unique_nodes[roots[ranks]]


def with_root(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself if not in ``roots``."""
    joined = salted_join(members, roots, ["node"], "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def with_component_id(
    members: DataFrame, roots: DataFrame, id_col: str, stage: Stage
) -> DataFrame:
    """Add each row's ``root`` and a ``component_id``, the minimum ``id_col`` value for that root."""
    members_with_root = stage(with_root(members, roots))
    component_ids = members_with_root.groupBy("root").agg(
        F.min(id_col).alias("component_id")
    )
    return salted_join(members_with_root, component_ids, ["root"], spread_by=[id_col])
