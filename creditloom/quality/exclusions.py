"""Filter out members that appear on exclusion lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import sum_counts
from creditloom.operators.groups import value_counts
from creditloom.operators.hot_keys import HotKeys
from creditloom.operators.skew import salted_join


def exclude_members(
    df: DataFrame,
    exclusion_list: DataFrame,
    *,
    null_aware: bool = False,
    hot: HotKeys | None = None
) -> DataFrame:
    """Return rows whose ``member_id`` is not on the exclusion list, which can be of any size.

    Null entries are ignored by default. With ``null_aware``, SQL NOT IN semantics apply: a row is
    kept only if its member is known to differ from every entry. NOT IN itself is avoided because
    Spark would broadcast the entire list.
    """
    excluded_ids = exclusion_list.select("member_id").distinct()
    filtered_df = salted_join(
        df, excluded_ids, ["member_id"], "left_anti", hot=hot, spread_by=df.columns
    )
    if not null_aware:
        return filtered_df
    has_null_entry = exclusion_list.agg(F.bool_or(F.isnull("member_id"))).scalar()
    list_is_empty = has_null_entry.isNull()
    return filtered_df.filter(
        list_is_empty | (~has_null_entry & F.isnotnull("member_id"))
    )


def apply_each_exclusion_list(df: DataFrame, exclusion_lists: DataFrame) -> DataFrame:
    """Return each row once per ``list_name`` that it passes under ``null_aware`` exclusion.

    Lists are maintained manually, so their names are few enough to broadcast. Their entries are not.
    """
    exclusion_lists = exclusion_lists.select("list_name", "member_id").distinct()
    completeness = exclusion_lists.groupBy("list_name").agg(
        F.every(F.isnotnull("member_id")).alias("complete")
    )
    null_free_lists = (
        completeness.filter("complete")
        .agg(F.collect_list(F.struct("list_name")))
        .scalar()
    )
    lists_by_member = exclusion_lists.groupBy("member_id").agg(
        F.collect_list(F.struct("list_name")).alias("_on")
    )
    non_null_df = df.filter(F.isnotnull("member_id"))
    joined_df = salted_join(
        non_null_df, lists_by_member, ["member_id"], "left", spread_by=df.columns
    )
    with_passed_lists = joined_df.withColumn(
        "_passed", F.array_except(null_free_lists, F.coalesce("_on", F.array()))
    )
    return with_passed_lists.select(F.inline("_passed"), *df.columns)


def measure_exclusion_impact(loans: DataFrame, exclusion_lists: DataFrame) -> DataFrame:
    """Count each list's entries and the loans it would exclude and keep if applied on its own.

    ``kept_loans_strict`` counts the loans kept under ``null_aware`` exclusion.
    """
    entry_counts = value_counts(exclusion_lists, ["list_name", "member_id"], "entries")
    null_entries = F.when(F.isnull("member_id"), F.col("entries"))
    list_stats = (
        entry_counts.join(
            value_counts(loans, ["member_id"], "loans"), "member_id", "left"
        )
        .groupBy("list_name")
        .agg(
            F.count("member_id").alias("listed_members"),
            sum_counts(null_entries).alias("null_entries"),
            sum_counts("loans").alias("excluded_loans"),
        )
    )
    kept_loan_count = loans.agg(F.count("*")).scalar() - F.col("excluded_loans")
    return list_stats.withColumn("kept_loans", kept_loan_count).withColumn(
        "kept_loans_strict",
        F.when(F.col("null_entries") == 0, F.col("kept_loans")).otherwise(0),
    )
