"""Referential integrity checks on the join keys between the four entities."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import sum_counts
from creditloom.operators.groups import count_rows_per_key
from creditloom.sources.tables import EntityLoader

# Maps each join key in loans to the entities it references.
_LINKS = {"loan_id": ("repayments",), "member_id": ("customers", "defaulters")}


def check_referential_integrity(load_entity: EntityLoader) -> DataFrame:
    """Count null keys, orphan rows and matched pairs in both directions of each relationship.

    Join cardinality is computed from per-key row counts without materializing the join.
    """
    checks = []
    for key, related_entities in _LINKS.items():
        counts = count_rows_per_key(
            {name: load_entity(name) for name in ("loans", *related_entities)}, key
        )
        directions = [
            pair
            for entity in related_entities
            for pair in (("loans", entity), (entity, "loans"))
        ]
        results = F.array(*(_check_direction(key, *pair) for pair in directions))
        checks.append(counts.agg(results.alias("results")).select(F.inline("results")))
    return reduce(DataFrame.unionByName, checks)


def _check_direction(key: str, source: str, target: str) -> Column:
    source_count = F.col(source)
    target_count = F.col(target)
    has_key = F.isnotnull(key)
    return F.struct(
        F.lit(f"raw_{source}").alias("from_table"),
        F.lit(f"raw_{target}").alias("to_table"),
        sum_counts(source_count).alias("from_rows"),
        sum_counts(F.when(~has_key, source_count)).alias("null_keys"),
        sum_counts(F.when(has_key & (target_count == 0), source_count)).alias(
            "orphan_rows"
        ),
        sum_counts(F.when(has_key, source_count * target_count)).alias("matched_pairs"),
    )
