"""Catalog tables for the cleaned datasets, with and without duplicate members."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.datasets import (
    LOAN_BOOK_DATASETS,
    DATASETS,
    MEMBER_DATASETS,
    Datasets,
)
from creditloom.concurrency import map_concurrently, run_concurrently
from creditloom.operators.columns import union_datasets
from creditloom.operators.groups import find_duplicate_keys, value_counts
from creditloom.operators.skew import split_by_key_list, bloom_filter_by_key
from creditloom.schemas import CLEANED_SCHEMAS
from creditloom.sources import markers
from creditloom.sources.catalog import (
    BucketSpec,
    publish_table,
    read_published,
    write_bucketed,
)
from creditloom.sources.files import write_parquet
from creditloom.sources.lake import Lake
from creditloom.sources.scratch import Stage, working_tables

CLEANED_TABLES = {name: DATASETS[name].table for name in LOAN_BOOK_DATASETS}
VALID_TABLES = {name: f"{CLEANED_TABLES[name]}_new" for name in MEMBER_DATASETS}
SCORING_TABLES = CLEANED_TABLES | VALID_TABLES


class DuplicateMemberError(ValueError):
    """Raised when a duplicate member remains after quarantine."""


def publish_cleaned(lake: Lake, names: Iterable[str] = LOAN_BOOK_DATASETS) -> None:
    """Register the stored cleaned datasets as tables in the lake's database."""
    for name in names:
        publish_table(
            lake, CLEANED_TABLES[name], lake.cleaned(name), CLEANED_SCHEMAS[name]
        )


def publish_stored(lake: Lake) -> list[str]:
    """Register the lake's committed cleaned and valid datasets, and return their table names."""
    table_sources = {
        CLEANED_TABLES[name]: (name, lake.cleaned(name)) for name in LOAN_BOOK_DATASETS
    }
    for name, table in VALID_TABLES.items():
        table_sources[table] = (name, quarantine_folders(lake, name)["kept"])
    published = []
    for table, (name, path) in table_sources.items():
        if markers.is_complete(lake.spark, path):
            publish_table(lake, table, path, CLEANED_SCHEMAS[name])
            published.append(table)
    return published


def read_published_datasets(
    lake: Lake, names: Iterable[str] = LOAN_BOOK_DATASETS
) -> dict[str, DataFrame]:
    """Read the cleaned datasets from their catalog tables."""
    return {name: read_published(lake, CLEANED_TABLES[name]) for name in names}


def table_report(lake: Lake) -> DataFrame:
    """Return column, row, null key and distinct key counts for each published cleaned table."""

    def profile_table(name: str) -> DataFrame:
        df = read_published(lake, CLEANED_TABLES[name])
        key = "member_id" if name in MEMBER_DATASETS else "loan_id"
        return df.agg(
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(key)).alias("null_keys"),
            F.count_distinct(key).alias("distinct_keys"),
        )

    return union_datasets(
        {table: profile_table(name) for name, table in CLEANED_TABLES.items()},
        "table_name",
    )


def quarantine_folders(lake: Lake, name: str) -> dict[str, str]:
    """Return the output paths for a member dataset's 'kept' and 'rejected' rows."""
    return {
        "kept": lake.cleaned(f"{name}_new"),
        "rejected": lake.bad(f"repeated_{name}"),
    }


def quarantine_members(
    lake: Lake, cleaned: Datasets, quarantine_list: DataFrame
) -> DataFrame:
    """Write all rows of the listed members to the bad zone, and publish the rest for scoring.

    The valid tables have one row per member, so they bucket evenly by member. Duplicate checks and
    joins between them then need no shuffle. Returns the written row counts by ``dataset``,
    ``member_id`` and ``disposition``.

    Only null and listed keys may have duplicates, so no other key can be hot. Their rows are staged
    once, and the full dataset is rescanned only to write the valid rows.
    """
    bucket_spec = BucketSpec.like_shuffles(lake.spark, "member_id")
    null_key_df = lake.spark.range(1, numPartitions=1).select(F.lit(None))
    candidate_keys = quarantine_list.select(bucket_spec.key).union(null_key_df)

    def quarantine_dataset(stage: Stage, name: str) -> DataFrame:
        df = cleaned[name]
        paths = quarantine_folders(lake, name)
        candidate_df = stage(bloom_filter_by_key(df, candidate_keys, bucket_spec.key))
        unmatched_df, matched_df = split_by_key_list(
            df, quarantine_list, bucket_spec.key, bucket_spec.count, candidate_df
        )
        valid_df, rejected_df = run_concurrently(
            lake.spark,
            lambda: write_bucketed(lake, unmatched_df, paths["kept"], bucket_spec),
            lambda: write_parquet(matched_df, paths["rejected"]),
        )
        duplicates = find_duplicate_keys(
            valid_df.filter(F.isnotnull("member_id")), "member_id"
        )
        # Without orderBy, first() would scan the buckets in several sequential jobs.
        if duplicate := duplicates.orderBy("member_id").first():
            raise DuplicateMemberError(
                f"{duplicate.member_id} repeats in {name} but is not listed"
            )
        publish_table(lake, VALID_TABLES[name], paths["kept"], valid_df.schema)
        counts = {
            disposition: value_counts(output_df, ["member_id"], "row_count")
            for disposition, output_df in (
                ("kept", valid_df),
                ("rejected", rejected_df),
            )
        }
        return union_datasets(counts, "disposition").select(
            "member_id", "disposition", "row_count"
        )

    with working_tables(lake.spark) as stage:
        counts_by_dataset = map_concurrently(
            lake.spark, partial(quarantine_dataset, stage), MEMBER_DATASETS
        )
    return union_datasets(counts_by_dataset, "dataset")
