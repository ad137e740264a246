"""Uniqueness and collision checks for the borrower key in the extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.keys import PROFILE_COLUMNS, member_key
from creditloom.functions.numbers import sum_counts
from creditloom.intake.split import add_entity_keys
from creditloom.operators.groups import (
    find_duplicate_keys,
    rank_by_frequency,
    value_counts,
)


def key_summary(extract: DataFrame) -> DataFrame:
    """Return a one-row summary comparing the row count with the distinct key count."""
    row_count = sum_counts("total")
    member_count = F.count("*")
    return value_counts(add_entity_keys(extract), ["member_id"]).agg(
        row_count.alias("total_rows"),
        member_count.alias("distinct_members"),
        F.count_if(F.col("total") > 1).alias("repeated_members"),
        (row_count - member_count).alias("surplus_rows"),
        F.coalesce(F.max("total"), F.lit(0)).alias("largest_count"),
    )


def find_duplicate_member_keys(extract: DataFrame) -> DataFrame:
    """Return the keys that appear in more than one row, most frequent first."""
    duplicates = find_duplicate_keys(add_entity_keys(extract), "member_id")
    return rank_by_frequency(duplicates, "member_id", "total_count")


def find_key_collisions(extract: DataFrame) -> DataFrame:
    """Return keys shared by distinct profiles, which collide because the key skips null fields."""
    return (
        value_counts(extract, PROFILE_COLUMNS)
        .groupBy(member_key().alias("member_id"))
        .agg(F.count("*").alias("profiles"), F.sum("total").alias("total_count"))
        .filter(F.col("profiles") > 1)
    )
