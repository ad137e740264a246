"""Publishing jobs that read from a directory of input tables. Output defaults to a scratch lake."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.cleaning.datasets import (
    LOAN_BOOK_DATASETS,
    MEMBER_DATASETS,
    Datasets,
    clean_and_write,
)
from creditloom.concurrency import run_concurrently
from creditloom.functions.numbers import sum_amounts
from creditloom.publishing import consolidated, issue_years, reopening, tables
from creditloom.quality.repeated_members import (
    bad_members,
    read_bad_members,
    sound_members,
    store_bad_members,
)
from creditloom.servicing.queries import loan_status_history
from creditloom.sources.catalog import run_query, qualify_table_name, read_published
from creditloom.sources.lake import Lake
from creditloom.sources.scratch import working_tables
from creditloom.sources.tables import create_entity_loader, read_table

_DAYS = (date(2024, 8, 31), date(2024, 9, 1))

# Pre-aggregate loans so the join input has at most one row per member and purpose.
_LOANS_PER_BORROWER_SQL = """
SELECT member_id, loan_purpose, count(*) AS loans, sum(funded_amount) AS funded,
    sum(interest_rate) AS rates
FROM {loans}
GROUP BY member_id, loan_purpose
"""
_VOLUME_BY_STATE_AND_PURPOSE_SQL = """
SELECT address_state, loan_purpose, sum(loans) AS loans, count(*) AS borrowers,
    CAST(sum(funded) AS DECIMAL(28, 2)) AS funded_total,
    double(sum(rates)) / sum(loans) AS mean_interest_rate
FROM loans_per_borrower JOIN sound_members USING (member_id)
GROUP BY address_state, loan_purpose
"""


def _publish(
    lake: Lake, data_dir: str, names: Sequence[str] = LOAN_BOOK_DATASETS
) -> Datasets:
    clean_and_write(
        lake, create_entity_loader(lake.spark, data_dir), names, csv_copy=False
    )
    tables.publish_cleaned(lake, names)
    return tables.read_published_datasets(lake, names)


def publish_cleaned_tables(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Clean the loan book, publish it as five catalog tables, and return per-table statistics."""
    lake = lake or Lake.scratch(spark)
    _publish(lake, data_dir)
    return tables.table_report(lake)


def quarantine_repeated_members(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine all rows with duplicate borrower keys and publish the rest as scoring inputs.

    Returns the kept and rejected row counts per member and dataset.
    """
    lake = lake or Lake.scratch(spark)
    load_entity = create_entity_loader(spark, data_dir)
    cleaned = clean_and_write(lake, load_entity, MEMBER_DATASETS, csv_copy=False)
    store_bad_members(lake, bad_members(cleaned))
    return tables.quarantine_members(lake, cleaned, read_bad_members(lake))


def consolidated_loan_view(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the loan book and a view joining loans, repayments, borrowers and credit history."""
    lake = lake or Lake.scratch(spark)
    _publish(lake, data_dir)
    return consolidated.define_consolidated_view(lake)


def refresh_loan_snapshot(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    days: Sequence[date] = _DAYS,
) -> DataFrame:
    """Publish loans and members, then refresh the consolidated snapshot for each day in order."""
    lake = lake or Lake.scratch(spark)
    _publish(lake, data_dir, ["loans", *MEMBER_DATASETS])
    _refresh(lake, data_dir, days)
    return read_published(lake, consolidated.SNAPSHOT)


def _refresh(
    lake: Lake, data_dir: str, days: Sequence[date], members: DataFrame | None = None
) -> None:
    repayments = read_table(lake.spark, data_dir, "raw_repayments")
    updates = read_table(lake.spark, data_dir, "repayment_updates")
    consolidated.refresh_snapshots(lake, repayments, updates, days, members)


def reopen_stored_tables(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    days: Sequence[date] = _DAYS,
) -> DataFrame:
    """Write all tables, register them in a new database from the lake root, and summarize them."""
    lake = lake or Lake.scratch(spark)
    published = _publish(lake, data_dir)
    store_bad_members(lake, bad_members(published))

    def quarantine_and_refresh() -> None:
        tables.quarantine_members(lake, published, read_bad_members(lake))
        with working_tables(spark) as stage:
            _refresh(lake, data_dir, days, stage(consolidated.read_valid_members(lake)))

    run_concurrently(
        spark,
        quarantine_and_refresh,
        lambda: consolidated.define_consolidated_view(lake),
        lambda: loan_status_history(spark, data_dir, lake),
    )
    reopened_lake = Lake(spark, lake.root, f"{lake.database}_reopened")
    return reopening.summarize_tables(
        reopened_lake, reopening.register_stored_tables(reopened_lake)
    )


def sql_over_published_tables(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    query: str = _VOLUME_BY_STATE_AND_PURPOSE_SQL,
) -> DataFrame:
    """Publish loans and members, then run a SQL query (by default, volume by state and purpose).

    The query can also reference the ``loans_per_borrower`` and ``sound_members`` views. The latter
    excludes members with duplicates because their address state is ambiguous.
    """
    lake = lake or Lake.scratch(spark)
    published = _publish(lake, data_dir, ["loans", *MEMBER_DATASETS])
    views = {
        "sound_members": sound_members(published, among="customers"),
        "loans_per_borrower": _LOANS_PER_BORROWER_SQL.format(
            loans=qualify_table_name(lake, "loans")
        ),
    }
    return run_query(spark, query, views)


def reload_issue_year(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, year: int = 2023
) -> DataFrame:
    """Write cleaned loans partitioned by issue year, rebuild one year, and return yearly totals."""
    lake = lake or Lake.scratch(spark)
    raw_loans = read_table(spark, data_dir, "raw_loans")
    issue_years.store_all_years(lake, raw_loans, load_no=1)
    issue_years.rebuild_year(lake, raw_loans, year, load_no=2)
    return (
        issue_years.read_years(lake)
        .groupBy("issue_year")
        .agg(
            F.count("*").alias("loans"),
            sum_amounts("funded_amount").alias("funded_total"),
            F.max("load_no").alias("load_no"),
        )
    )
