"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with path length, and no step increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.columns import explode_rows
from creditloom.operators.hot_keys import HotKeys, find_hot_keys
from creditloom.operators.skew import with_group_aggregates
from creditloom.sources.scratch import stage_as_parquet, working_tables


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots and nodes with no edge to another node are omitted from the result.
    """
    node_cols = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("other")
    )
    with working_tables(edges_df.sparkSession) as stage:
        current_edges_df = stage(
            oriented_df.filter(F.col("node") != F.col("other")).distinct()
        )
        while not _is_forest_of_stars(current_edges_df):
            # Large-star never increases a node's count of smaller neighbours, so both steps can
            # share one hot-key sample.
            hot_keys = find_hot_keys(_symmetrize_edges(current_edges_df), ["node"])
            current_edges_df = stage(
                _small_star(_large_star(current_edges_df, hot_keys), hot_keys)
            )
        return stage_as_parquet(current_edges_df.withColumnRenamed("other", "root"))


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    node, other = F.col("node"), F.col("other")
    forward_edge = {"node": node, "other": other}
    reverse_edge = {"node": other, "other": node}
    return edges_df.select(explode_rows(forward_edge, reverse_edge))


def _with_min_neighbour(edges_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    return with_group_aggregates(edges_df, ["node"], hot_keys, least=F.min("other"))


def _large_star(edges_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_df = _with_min_neighbour(_symmetrize_edges(edges_df), hot_keys).filter(
        F.col("other") > F.col("node")
    )
    return larger_df.select(
        F.col("other").alias("node"), F.least("node", "least").alias("other")
    )


def _small_star(edges_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    with_min_df = _with_min_neighbour(edges_df, hot_keys)
    return with_min_df.select(
        source_node.alias("node"), F.col("least").alias("other")
    ).distinct()


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(
            F.count("*").alias("all"),
            F.count_if(F.col("other") < F.col("node")).alias("lesser"),
        )
    )
    return degrees_df.filter((F.col("lesser") > 0) & (F.col("all") > 1)).isEmpty()
