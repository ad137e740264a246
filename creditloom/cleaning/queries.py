"""Cleaning jobs over a directory of input tables. Writes go to a scratch lake by default."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from creditloom.cleaning import (
    audit,
    customers,
    datasets,
    defaulters,
    loans,
    repayments,
)
from creditloom.operators.columns import union_datasets
from creditloom.operators.groups import rank_by_frequency, value_counts
from creditloom.sources.lake import Lake
from creditloom.sources.tables import create_entity_loader, read_table


def _clean_entity(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None,
    load_time: datetime | None,
    entity: str,
) -> datasets.Datasets:
    raw = create_entity_loader(spark, data_dir)
    names = datasets.get_dataset_names(entity)
    return datasets.clean_and_write(lake or Lake.scratch(spark), raw, names, load_time)


def clean_customers(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Write deduplicated customers that have an income, repairing employment lengths and states."""
    return _clean_entity(spark, data_dir, lake, load_time, "customers")["customers"]


def clean_loans(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Write complete loans, converting terms to years and replacing unrecognized purposes."""
    return _clean_entity(spark, data_dir, lake, load_time, "loans")["loans"]


def clean_repayments(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Write complete, nonzero repayments, with totals repaired and zero dates set to null."""
    return _clean_entity(spark, data_dir, lake, load_time, "repayments")["repayments"]


def clean_defaulters(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Write credit histories as delinquencies, flagged members and record details.

    Returns the union of all three, labelled by the ``dataset`` column.
    """
    return union_datasets(
        _clean_entity(spark, data_dir, lake, load_time, "defaulters"), "dataset"
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine every rejected row with its reason so it can be corrected at the source."""
    raw = create_entity_loader(spark, data_dir)
    return audit.write_rejected_rows(lake or Lake.scratch(spark), raw)


def verify_csv_copies(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write all cleaned datasets and reconcile each CSV copy against its Parquet source."""
    lake = lake or Lake.scratch(spark)
    datasets.clean_and_write(
        lake, create_entity_loader(spark, data_dir), datasets.DATASETS
    )
    return audit.reconcile_csv_copies(lake)


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows before and after each cleaning step that drops rows."""
    return audit.row_counts(create_entity_loader(spark, data_dir))


def cleaning_repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained rows in which cleaning imputes, replaces or nulls a value."""
    return audit.repair_counts(create_entity_loader(spark, data_dir))


def loan_purpose_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned loans per purpose, most frequent first."""
    return audit.purpose_counts(
        loans.clean_loans(read_table(spark, data_dir, "raw_loans"))
    )


def delinquency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of each raw delinquency count to expose fractions and negatives."""
    counts_df = value_counts(
        read_table(spark, data_dir, "raw_defaulters"), ["delinq_2yrs"]
    )
    return rank_by_frequency(counts_df, "delinq_2yrs")


def employment_length_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct employment length strings and their cleaned values in years."""
    return audit.profile_employment_lengths(
        read_table(spark, data_dir, "raw_customers")
    )


def payment_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and zero payment dates before cleaning converts the zeros to null."""
    return audit.profile_payment_dates(read_table(spark, data_dir, "raw_repayments"))


def inconsistent_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List repayments with principal received but a zero total, along with the repaired total."""
    return repayments.inconsistent_payments(
        read_table(spark, data_dir, "raw_repayments")
    )


def flagged_record_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw counts for borrowers with a public record, a bankruptcy or a recent enquiry."""
    return defaulters.get_flagged_records(read_table(spark, data_dir, "raw_defaulters"))


def impute_customer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute employment lengths and credit limits with the median, which is robust to outliers."""
    return customers.impute_medians(read_table(spark, data_dir, "raw_customers"))
