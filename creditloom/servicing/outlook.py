"""Charge-off probabilities, modelling monthly status transitions as an absorbing Markov chain.

The chain is kept as a DataFrame of transitions, regardless of the number of statuses. Absorption
probabilities are solved exactly by Gauss-Jordan elimination: each iteration redirects transitions
into selected states to their successors, until every transition ends in an absorbing state. There
is no subtraction, so a slowly converging chain takes no extra time and loses no precision.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.functions.statuses import CHARGED_OFF, FULLY_PAID
from creditloom.operators.columns import explode_rows
from creditloom.operators.groups import value_counts
from creditloom.operators.hot_keys import HotKeys, find_hot_keys
from creditloom.operators.skew import salted_join, with_group_aggregates
from creditloom.sources.scratch import stage_as_parquet, working_tables

_HORIZON_MONTHS = 12


def charge_off_probabilities(transitions: DataFrame) -> DataFrame:
    """Return each status's transition count and its 12-month and lifetime charge-off probability.

    Charged off and fully paid are absorbing states regardless of the observed transitions, as is
    any status with no outgoing transitions.
    """
    counts = value_counts(transitions, ["from_status", "to_status"])
    edges = stage_as_parquet(counts.toDF("origin", "status", "weight"))
    endpoints = explode_rows(
        {"status": F.col("origin"), "moves": F.col("weight")},
        {"status": F.col("status"), "moves": 0},
    )
    statuses = (
        edges.select(endpoints).groupBy("status").agg(F.sum("moves").alias("moves"))
    )
    valid_edges = edges.filter(~F.col("origin").isin(CHARGED_OFF, FULLY_PAID))
    hot_keys = _find_hot_statuses(edges)
    absorbing_prob = (F.col("status") == CHARGED_OFF).cast("double")
    horizon, lifetime = run_concurrently(
        transitions.sparkSession,
        lambda: _compute_horizon_probabilities(valid_edges, hot_keys),
        lambda: _compute_lifetime_probabilities(valid_edges, hot_keys),
    )
    probs = {
        name: F.coalesce(name, absorbing_prob)
        for name in ("within_12_months", "lifetime")
    }
    return (
        statuses.join(horizon, "status", "left")
        .join(lifetime, "status", "left")
        .withColumns(probs)
    )


def _symmetrize_transitions(transitions: DataFrame) -> DataFrame:
    origin, target = F.col("origin"), F.col("status")
    return transitions.select(
        explode_rows(
            {"status": origin, "neighbour": target, "leaves": True},
            {"status": target, "neighbour": origin, "leaves": False},
        )
    )


def _find_hot_statuses(transitions: DataFrame) -> HotKeys:
    return find_hot_keys(_symmetrize_transitions(transitions), ["status"])


def _normalize_weights(transitions: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Normalize transition weights to sum to 1 for each origin."""
    with_totals = with_group_aggregates(
        transitions, ["origin"], hot_keys, leaving=F.sum("weight")
    )
    normalized_weight = (F.col("weight") / F.col("leaving")).alias("weight")
    return with_totals.select("origin", "status", normalized_weight)


def _compute_horizon_probabilities(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    transitions = stage_as_parquet(_normalize_weights(edges, hot_keys))
    prob_column = "within_12_months"
    probs = charged_off = edges.sparkSession.range(1, numPartitions=1).select(
        F.lit(CHARGED_OFF).alias("status"), F.lit(1.0).alias(prob_column)
    )
    for _ in range(_HORIZON_MONTHS):
        joined = salted_join(
            transitions, probs, ["status"], hot=hot_keys, spread_by=["origin"]
        )
        origin_probs = joined.groupBy("origin").agg(
            F.sum(F.col("weight") * F.col(prob_column))
        )
        probs = charged_off.union(origin_probs)
    return stage_as_parquet(probs)


def _compute_lifetime_probabilities(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    # Drop self-loops, since they only delay absorption.
    is_change = (F.col("origin") != F.col("status")) & (F.col("weight") > 0)
    with working_tables(edges.sparkSession) as stage:
        transitions = stage(_normalize_weights(edges.filter(is_change), hot_keys))
        while not (
            states := stage(_select_states_to_eliminate(transitions, hot_keys))
        ).isEmpty():
            transitions = stage(
                _normalize_weights(
                    _eliminate_states(transitions, states, hot_keys).filter(is_change),
                    hot_keys,
                )
            )
            hot_keys = _find_hot_statuses(transitions)
        charge_offs = transitions.filter(F.col("status") == CHARGED_OFF)
        return stage_as_parquet(
            charge_offs.select("origin", "weight").toDF("status", "lifetime")
        )


def _eliminate_states(
    transitions: DataFrame, states: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each transition into one of ``states`` with transitions to its successors."""
    outgoing = salted_join(
        transitions, states, ["origin"], "left_semi", hot=hot_keys, spread_by=["status"]
    )
    outgoing = outgoing.toDF("status", "then", "share")
    paths = salted_join(
        transitions, outgoing, ["status"], "left", hot=hot_keys, spread_by=["origin"]
    )
    weight = F.sum(F.col("weight") * F.coalesce("share", F.lit(1.0))).alias("weight")
    return paths.groupBy("origin", F.coalesce("then", "status").alias("status")).agg(
        weight
    )


def _select_states_to_eliminate(transitions: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return, as ``origin``, intermediate states with a lower fill-in cost than any neighbour."""
    adjacency = _symmetrize_transitions(transitions)
    fill_in = (F.count_if("leaves") * F.count_if(~F.col("leaves"))).alias("added")
    candidates = adjacency.groupBy("status").agg(fill_in).filter(F.col("added") > 0)
    costs = candidates.select(
        "status", F.struct("added", F.xxhash64("status"), "status").alias("cost")
    )
    neighbour_costs = salted_join(
        adjacency, costs, ["status"], hot=hot_keys, spread_by=["neighbour"]
    )
    return (
        costs.union(neighbour_costs.select("neighbour", "cost"))
        .groupBy("status")
        .agg(F.min("cost").status.alias("origin"))
        .filter(F.col("origin") == F.col("status"))
        .select("origin")
    )
