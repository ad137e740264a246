"""Detection and handling of duplicate member keys.

A member with multiple rows can't be scored, because there is no way to match each row to its loan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.datasets import MEMBER_DATASETS, Datasets
from creditloom.functions.keys import pack_key, unpack_key
from creditloom.operators.columns import rename_columns, clean_text_columns
from creditloom.operators.groups import count_rows_per_key, value_counts
from creditloom.schemas import TEXT, schema_of
from creditloom.sources.files import read_csv, write_csv
from creditloom.sources.lake import Lake

_COUNT_NAMES = {
    "customers": "customer_rows",
    "delinquencies": "delinquency_rows",
    "record_details": "detail_rows",
}
BAD_LIST = "bad_members"


def bad_members(cleaned: Datasets) -> DataFrame:
    """Return the members duplicated in any member dataset, with their row count in each."""
    member_id = F.col("member_id")
    is_text = all(
        cleaned[name].schema["member_id"].dataType == TEXT for name in MEMBER_DATASETS
    )
    packed, unpacked = (
        (pack_key(member_id), unpack_key(member_id))
        if is_text
        else (member_id, member_id)
    )
    keys = {
        name: cleaned[name]
        .filter(member_id.isNotNull())
        .select(packed.alias("member_id"))
        for name in MEMBER_DATASETS
    }
    counts = count_rows_per_key(keys, "member_id")
    duplicates = counts.filter(F.greatest(*MEMBER_DATASETS) > 1).withColumn(
        "member_id", unpacked
    )
    return rename_columns(duplicates, _COUNT_NAMES)


def sound_members(cleaned: Datasets, among: str = "record_details") -> DataFrame:
    """Return the members of dataset ``among`` that are not duplicated in any member dataset.

    Rows include the columns of all member datasets and an ``in_<dataset>`` presence flag for each.
    Each dataset is pre-aggregated to one row per member, which collapses hot keys before the
    shuffle and avoids further shuffles in the joins. Tables bucketed by member are never shuffled.
    """

    def aggregate_by_member(name: str) -> DataFrame:
        value_columns = cleaned[name].drop("member_id", "ingest_date").columns
        agg_exprs = (F.max(column).alias(column) for column in value_columns)
        return (
            cleaned[name].groupBy("member_id").agg(F.count("*").alias(name), *agg_exprs)
        )

    members = aggregate_by_member(among)
    for name in MEMBER_DATASETS:
        if name != among:
            members = members.join(aggregate_by_member(name), "member_id", "left")
    presence_flags = {f"in_{name}": F.isnotnull(name) for name in MEMBER_DATASETS}
    valid_members = members.filter(F.greatest(*MEMBER_DATASETS) == 1)
    return valid_members.withColumns(presence_flags).drop(*MEMBER_DATASETS)


def store_bad_members(lake: Lake, members: DataFrame) -> None:
    """Write the member keys to the bad zone as CSV with a header."""
    write_csv(members.select("member_id"), lake.bad(BAD_LIST))


def read_bad_members(lake: Lake) -> DataFrame:
    """Read the stored list of members to exclude from scoring."""
    return read_csv(lake.spark, lake.bad(BAD_LIST), schema_of(member_id=TEXT))


def find_customer_conflicts(raw_customers: DataFrame) -> DataFrame:
    """Return the distinct row count and conflicting columns for each duplicate customer key."""
    value_columns = [name for name in raw_customers.columns if name != "member_id"]

    def name_if_conflicting(name: str) -> Column:
        is_partly_null = (F.count(name) > 0) & (F.count(name) < F.count("*"))
        return F.when((F.min(name) != F.max(name)) | is_partly_null, name)

    return (
        value_counts(clean_text_columns(raw_customers), raw_customers.columns, "copies")
        .groupBy("member_id")
        .agg(
            F.sum("copies").alias("total_count"),
            F.count("*").alias("distinct_rows"),
            F.concat_ws(",", *map(name_if_conflicting, value_columns)).alias(
                "differing_columns"
            ),
        )
        .filter(F.isnotnull("member_id") & (F.col("total_count") > 1))
    )


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Keep each member's cleaned row with the highest credit limit and add a ``source_rows`` count.

    Ties are broken by the remaining columns, so the result doesn't depend on input row order.
    """
    limit_column = "total_high_credit_limit"
    value_columns = [
        name for name in customers.columns if name not in ("member_id", "ingest_date")
    ]
    sort_keys = [F.isnull(limit_column), -F.col(limit_column), limit_column]
    for name in value_columns:
        if name != limit_column:
            sort_keys += [F.isnull(name), name]
    # Filter null keys last so this aggregation can share a shuffle with the mean used in cleaning.
    return (
        customers.groupBy("member_id")
        .agg(
            F.min(F.struct(*sort_keys)).alias("best"),
            F.count("member_id").alias("source_rows"),
        )
        .filter(F.col("source_rows") > 0)
        .select("member_id", *(f"best.{name}" for name in value_columns), "source_rows")
    )
