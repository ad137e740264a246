"""Cluster near-duplicate embeddings using a random projection forest.

Identical vectors are deduplicated into one *node*. Each node is assigned to its leaves in every
tree, and nodes within a leaf are compared exactly. A pair is counted only in its first shared leaf,
so a leaf can emit a link count and a single edge per node instead of all matching pairs.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import sizes_to_segment_ids
from creditloom.llm.graphs import connected_components, with_component_id
from creditloom.llm.joins import (
    TILE_COLUMNS,
    replicate_to_tiles,
    broadcast_or_salted_join,
)
from creditloom.llm.projection_forest import (
    LEAVES_PER_TREE,
    MAX_DEPTH,
    Forest,
    ForestConfig,
    fit_forest,
    l2_normalize_rows,
)
from creditloom.llm.tasks import Batches, get_group_bounds, map_groups
from creditloom.operators.components import find_connected_components
from creditloom.operators.hot_keys import find_hot_keys
from creditloom.operators.skew import salted_join, with_group_aggregates
from creditloom.sources.scratch import Stage, stage_as_parquet, working_tables


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = 0.98,
    plan: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they share a ``label`` and their ``embedding`` vectors have equal length
    and a double-precision cosine similarity of at least ``min_cosine``. There are no false
    positives, but a link is missed if every tree separates the pair. ``component_id`` is the minimum
    ``vec_id`` in the connected component, and ``kept`` is true if that is the row's own id.

    A row has no links if its label is null, or if its vector is null, empty, zero, or has a null or
    non-finite element. Rows with duplicate ids are counted separately. The minimum ignores nulls,
    so a component's id is null only if all of its rows have null ids.
    """
    with working_tables(embeddings_df.sparkSession) as stage:
        invalid_df, members_df, nodes_df = _build_index(
            embeddings_df, min_cosine, plan, stage
        )
        links_df = _search_neighbors(nodes_df, min_cosine, plan, stage)
        link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        member_counts_df = salted_join(members_df, link_counts_df, ["node"], "left")
        n_links = F.zeroifnull("n_links") + F.col("copies") - 1
        roots_df = find_connected_components(links_df.select("node", "other"))
        member_counts_df = stage(member_counts_df.withColumn("n_links", n_links))
        linked_df = with_component_id(member_counts_df, roots_df, "vec_id", stage)
        unlinked_df = invalid_df.select("vec_id", F.lit(0), "vec_id")
        result_df = stage_as_parquet(
            linked_df.select("vec_id", "n_links", "component_id").union(unlinked_df)
        )
    return result_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _build_index(
    embeddings_df: DataFrame, min_cosine: float, plan: ForestConfig, stage: Stage
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the invalid rows, the valid rows with their nodes, and the nodes with their ``leaves``."""
    with working_tables(embeddings_df.sparkSession) as stage_temp:
        row_id = F.monotonically_increasing_id().alias("row")
        df = stage_temp(
            embeddings_df.select(
                "vec_id", "label", "embedding", row_id, _is_valid_embedding()
            )
        )
        valid_df = df.filter("usable")
        dedup_keys = ["label", "embedding"]
        aggregates = {"node": F.min("row"), "copies": F.count("*")}
        members_df = stage_temp(
            with_group_aggregates(
                valid_df, dedup_keys, find_hot_keys(valid_df, dedup_keys), **aggregates
            )
        )
        blocking_key = F.xxhash64("label", F.size("embedding")).alias("kind")
        nodes_df = members_df.filter(F.col("row") == F.col("node")).select(
            *aggregates, blocking_key, "embedding"
        )
        forest = _fit_forest_on_sample(nodes_df, min_cosine, plan)

        def assign_leaves(vectors: pa.Array) -> pa.Array:
            return forest.leaves(vectors)

        return (
            stage(df.filter(~F.col("usable")).select("vec_id")),
            stage(members_df.select("vec_id", *aggregates)),
            stage(
                nodes_df.withColumn(
                    "leaves", F.arrow_udf(assign_leaves, "array<long>")("embedding")
                )
            ),
        )


def _is_valid_embedding() -> Column:
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    is_valid = (
        F.isnotnull("label") & has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))
    )
    return is_valid.eqNullSafe(True).alias("usable")


def _fit_forest_on_sample(
    nodes_df: DataFrame, min_cosine: float, plan: ForestConfig
) -> Forest:
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in plan.projections(vectors)], pa.binary()
        )

    n_nodes = nodes_df.count()
    sample_df = nodes_df.filter(
        F.pmod(F.xxhash64("kind", "embedding"), max(n_nodes, 1)) < plan.sample_size
    )
    rows = sample_df.select(F.arrow_udf(project, "binary")("embedding")).take(
        plan.sample_size
    )
    sample = np.frombuffer(b"".join(sorted(row[0] for row in rows)), np.float32)
    return fit_forest(
        plan, sample.reshape(-1, plan.trees, MAX_DEPTH), n_nodes, min_cosine
    )


def _search_neighbors(
    nodes_df: DataFrame, min_cosine: float, plan: ForestConfig, stage: Stage
) -> DataFrame:
    """Return the link count and a connected ``other`` node per ``node`` and tile with new links."""
    leaf_keys = ["kind", "leaf"]
    block_size = 2 * plan.leaf_size
    tile_keys = [*leaf_keys, *TILE_COLUMNS]

    def find_batch_links(batch: pa.RecordBatch) -> Batches:
        for start, count in zip(*get_group_bounds(batch, tile_keys)):
            if count > 1:
                yield from _find_new_links(batch.slice(start, count), min_cosine)

    leaf_members_df = nodes_df.withColumn("leaf", F.explode("leaves"))
    # No split can separate a tight cluster, so compare its leaf exhaustively, one block pair at a time.
    block_counts_df = leaf_members_df.groupBy(*leaf_keys).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    n_blocks = F.col("blocks")
    leaf_members_df = broadcast_or_salted_join(
        leaf_members_df, stage(block_counts_df.filter(n_blocks > 1)), leaf_keys, "left"
    )
    leaf_members_df = leaf_members_df.fillna({"blocks": 1}).withColumn(
        "block", F.pmod(F.xxhash64("node"), n_blocks)
    )
    tiles_df = replicate_to_tiles(leaf_members_df, n_blocks, n_blocks)
    link_dfs = []
    # Each tree shuffles all vectors, so process trees sequentially to reuse disk space.
    for first_leaf in range(0, plan.trees * LEAVES_PER_TREE, LEAVES_PER_TREE):
        tree_tiles_df = tiles_df.filter(
            F.col("leaf").between(first_leaf, first_leaf + LEAVES_PER_TREE - 1)
        )
        link_dfs.append(
            stage(
                map_groups(
                    tree_tiles_df,
                    tile_keys,
                    find_batch_links,
                    "node long, other long, n_links long",
                )
            )
        )
    return reduce(DataFrame.union, link_dfs)


def _find_new_links(tile: pa.RecordBatch, min_cosine: float) -> Batches:
    [tile_key] = tile.select(["leaf", *TILE_COLUMNS])[:1].to_pylist()
    block_ids = tile["block"].to_numpy()
    unit_vectors = l2_normalize_rows(tile["embedding"])
    left, right = (np.flatnonzero(block_ids == tile_key[name]) for name in TILE_COLUMNS)
    adjacency = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    if tile_key["low_block"] == tile_key["high_block"]:
        adjacency = np.triu(adjacency, 1)
    if not adjacency.any():
        return
    left_mask = adjacency.any(axis=1)
    right_mask = adjacency.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    adjacency = adjacency[left_mask][:, right_mask]
    earlier_leaves = _earlier_leaf_membership(
        tile["leaves"].take(np.concatenate([left, right])), tile_key["leaf"]
    )
    left_indices, right_indices = np.nonzero(
        adjacency & (earlier_leaves[: len(left)] @ earlier_leaves[len(left) :].T == 0)
    )
    left = left[left_indices]
    right = right[right_indices]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(tile))
    link_counts += np.bincount(right, copies[left], len(tile))
    roots = connected_components(nodes, left, right)
    links = pa.record_batch(
        {"node": nodes, "other": roots, "n_links": link_counts.astype(np.int64)}
    )
    yield links.filter(link_counts > 0)


def _earlier_leaf_membership(leaves: pa.ListArray, current_leaf: int) -> np.ndarray:
    """Build a binary node-by-leaf membership matrix for the leaves before ``current_leaf``."""
    leaf_ids = leaves.flatten().to_numpy()
    rows = sizes_to_segment_ids(leaves.value_lengths().to_numpy())
    is_earlier = leaf_ids < current_leaf
    unique_leaves, columns = np.unique(leaf_ids[is_earlier], return_inverse=True)
    matrix = np.zeros((len(leaves), len(unique_leaves)), np.float32)
    matrix[rows[is_earlier], columns] = 1
    return matrix
