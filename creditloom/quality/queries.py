"""Data quality jobs over a directory of input tables. Writes default to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.cleaning.customers import clean_customers
from creditloom.cleaning.datasets import MEMBER_DATASETS, clean
from creditloom.cleaning.loans import clean_loans
from creditloom.quality import (
    entity_links,
    exclusions,
    linking,
    member_keys,
    profiling,
    repeated_members,
    validation,
)
from creditloom.schemas import TEXT, schema_of
from creditloom.sources.files import read_csv_by_name, write_parquet
from creditloom.sources.lake import Lake
from creditloom.sources.tables import create_entity_loader, read_table


def member_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize borrower key uniqueness in the extract: row count versus distinct key count."""
    return member_keys.key_summary(read_table(spark, data_dir, "loan_extract"))


def repeated_member_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate borrower keys in the extract, most frequent first."""
    return member_keys.find_duplicate_member_keys(
        read_table(spark, data_dir, "loan_extract")
    )


def member_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borrower keys that map to more than one profile."""
    return member_keys.find_key_collisions(read_table(spark, data_dir, "loan_extract"))


def link_borrower_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each borrower key to a group of keys that probably belong to the same person."""
    return linking.find_linked_groups(read_table(spark, data_dir, "loan_extract"))


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct counts, ranges and lengths for every extract column."""
    return profiling.profile_columns(read_table(spark, data_dir, "loan_extract"))


def validate_extract(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine extract rows that are invalid for cleaning or scoring, and count them by rule."""
    extract = read_table(spark, data_dir, "loan_extract")
    return validation.validate(lake or Lake.scratch(spark), extract)


def entity_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity across the four entities: unmatched rows and join fan-out."""
    return entity_links.check_referential_integrity(
        create_entity_loader(spark, data_dir)
    )


def bad_members(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the duplicate borrower keys to exclude from scoring, with their row counts."""
    lake = lake or Lake.scratch(spark)
    cleaned = clean(create_entity_loader(spark, data_dir), MEMBER_DATASETS)
    counts = write_parquet(
        repeated_members.bad_members(cleaned), lake.bad("bad_member_counts")
    )
    repeated_members.store_bad_members(lake, counts)
    return counts


def repeated_member_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each duplicate customer key's rows are identical, and which columns differ."""
    return repeated_members.find_customer_conflicts(
        read_table(spark, data_dir, "raw_customers")
    )


def keep_one_customer_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned customers to one row per key, as an alternative to quarantining them."""
    customers = clean_customers(read_table(spark, data_dir, "raw_customers"))
    return repeated_members.deduplicate_customers(customers)


def exclude_listed_members(
    spark: SparkSession, data_dir: str, null_aware: bool = False
) -> DataFrame:
    """Return the raw loans of borrowers who are not on any exclusion list."""
    loans, lists = (
        read_table(spark, data_dir, name) for name in ("raw_loans", "exclusion_lists")
    )
    return exclusions.exclude_members(loans, lists, null_aware=null_aware)


def exclude_members_strictly(
    spark: SparkSession, data_dir: str, list_folder: str | None = None
) -> DataFrame:
    """Filter the cleaned loans against each exclusion list with null-aware (NOT IN) semantics.

    A single null entry excludes every loan. ``list_folder`` is a CSV directory with a header and a
    ``member_id`` column to use instead of the table; if it has no entries, all loans are kept.
    """
    loans = clean_loans(read_table(spark, data_dir, "raw_loans"))
    loans = loans.select("loan_id", "member_id", "funded_amount")
    if list_folder is None:
        return exclusions.apply_each_exclusion_list(
            loans, read_table(spark, data_dir, "exclusion_lists")
        )
    exclusion_list = read_csv_by_name(spark, list_folder, schema_of(member_id=TEXT))
    exclusion_list = exclusion_list.select(
        F.nullif("member_id", F.lit("")).alias("member_id")
    )
    eligible = exclusions.exclude_members(loans, exclusion_list, null_aware=True)
    return eligible.select(
        F.lit(list_folder.rstrip("/").split("/")[-1]).alias("list_name"), "*"
    )


def exclusion_list_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what each exclusion list would remove, with and without null-aware semantics."""
    return exclusions.measure_exclusion_impact(
        read_table(spark, data_dir, "raw_loans"),
        read_table(spark, data_dir, "exclusion_lists"),
    )
