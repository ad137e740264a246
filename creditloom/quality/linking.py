"""Record linkage: group borrower keys that likely belong to the same person.

Any profile change produces a new key. Two keys are linked when their rows match on one of the
column sets below. Each group is a connected component of the resulting graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.keys import member_key
from creditloom.functions.text import normalize_text
from creditloom.operators.columns import explode_rows
from creditloom.operators.components import find_connected_components
from creditloom.operators.hot_keys import find_hot_keys
from creditloom.operators.skew import salted_join, with_group_aggregates
from creditloom.sources.scratch import Stage, stage_as_parquet, working_tables

# A link requires a match on zip code plus one of these (text, amount) column pairs.
_LINK_COLUMNS = (("emp_title", "annual_inc"), ("home_ownership", "tot_hi_cred_lim"))
_MATCH_KEY = ["link_no", "zip_code", "text", "amount"]


def find_linked_groups(extract: DataFrame) -> DataFrame:
    """Return each ``member_id`` with ``group_id`` (its group's minimum key) and ``group_size``."""
    with working_tables(extract.sparkSession) as stage:
        profiles = stage_as_parquet(_assign_node_ids(extract, stage))
    non_root_nodes = find_connected_components(_build_edges(profiles))
    root_nodes = non_root_nodes.select(F.col("root").alias("node"), "root").distinct()
    members = stage_as_parquet(
        profiles.filter(F.isnotnull("member_id"))
        .join(non_root_nodes.unionByName(root_nodes), "node", "left")
        .select("member_id", "root")
    )
    linked_members = members.filter(F.isnotnull("root"))
    singletons = members.filter(F.isnull("root"))
    groups = linked_members.groupBy("root").agg(
        F.min("member_id").alias("group_id"), F.count("*").alias("group_size")
    )
    singleton_columns = {"group_id": F.col("member_id"), "group_size": F.lit(1)}
    grouped_members = salted_join(
        linked_members, groups, ["root"], spread_by=["member_id"]
    )
    return grouped_members.unionByName(singletons.withColumns(singleton_columns)).drop(
        "root"
    )


def _assign_node_ids(extract: DataFrame, stage: Stage) -> DataFrame:
    """Return the link columns with a numeric ``node`` ID, keeping each member's key on one row.

    Edges are shuffled several times per connected components iteration, and a numeric ID is one
    eighth the size of a key. IDs are materialized before use so they stay stable across retries.
    """
    profiles = stage(
        extract.select(
            member_key().alias("member_id"),
            F.monotonically_increasing_id().alias("row_no"),
            normalize_text("zip_code").alias("zip_code"),
            *(
                normalize_text(text_col).alias(text_col)
                for text_col, _ in _LINK_COLUMNS
            ),
            *(amount_col for _, amount_col in _LINK_COLUMNS),
        )
    )
    hot_keys = find_hot_keys(profiles, ["member_id"])
    with_node_ids = with_group_aggregates(
        profiles, ["member_id"], hot_keys, node=F.min("row_no")
    )
    key_on_first_row = F.when(F.col("row_no") == F.col("node"), F.col("member_id"))
    return with_node_ids.withColumn("member_id", key_on_first_row).drop("row_no")


def _build_edges(profiles: DataFrame) -> DataFrame:
    """Build an edge from each node to the minimum node with the same match key.

    This yields the same components as linking all pairs, with only one edge per row and match key.
    """
    exploded_link_columns = explode_rows(
        *(
            {"link_no": link_no, "text": F.col(text_col), "amount": F.col(amount_col)}
            for link_no, (text_col, amount_col) in enumerate(_LINK_COLUMNS)
        )
    )
    match_keys = (
        profiles.select("node", "zip_code", exploded_link_columns)
        .dropna()
        .filter(F.col("amount") > 0)
    )
    hot_keys = find_hot_keys(match_keys, _MATCH_KEY)
    edges = with_group_aggregates(match_keys, _MATCH_KEY, hot_keys, least=F.min("node"))
    return edges.select("node", "least")
