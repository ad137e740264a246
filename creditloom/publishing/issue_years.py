"""Cleaned loans partitioned by issue year, so each year can be rebuilt independently."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.cleaning.loans import clean_loans
from creditloom.functions.dates import parse_year
from creditloom.operators.columns import as_utc, add_ingest_date
from creditloom.schemas import CLEANED_SCHEMAS, INT, schema_of
from creditloom.sources.files import write_parquet
from creditloom.sources.lake import Lake

UNKNOWN_YEAR = 0
_DATASET = "loans_by_issue_year"
_SCHEMA = StructType(
    [*CLEANED_SCHEMAS["loans"], *schema_of(load_no=INT, issue_year=INT)]
)


def _prepare_load(
    raw_loans: DataFrame, load_no: int, load_time: datetime | None
) -> DataFrame:
    year = F.coalesce(parse_year(F.col("issue_date")), F.lit(UNKNOWN_YEAR))
    loans = add_ingest_date(clean_loans(raw_loans), load_time)
    return loans.withColumns({"load_no": F.lit(load_no), "issue_year": year})


def store_all_years(
    lake: Lake, raw_loans: DataFrame, load_no: int, load_time: datetime | None = None
) -> None:
    """Clean the loans and overwrite the entire dataset, tagging each row with ``load_no``."""
    write_parquet(
        _prepare_load(raw_loans, load_no, load_time),
        lake.cleaned(_DATASET),
        ["issue_year"],
    )


def rebuild_year(
    lake: Lake,
    raw_loans: DataFrame,
    year: int,
    load_no: int,
    load_time: datetime | None = None,
) -> None:
    """Overwrite one year's partition, leaving all others untouched.

    Spark replaces the partition on commit, so a failed rebuild preserves the existing data.
    """
    if year != UNKNOWN_YEAR:
        # Unlike the exact filter below, this one lets Parquet skip other years' row groups.
        raw_loans = raw_loans.filter(F.col("issue_d").contains(f"-{year}"))
    load_time = as_utc(load_time)
    is_target_year = F.col("issue_year") == year
    loans = _prepare_load(raw_loans, load_no, load_time).filter(is_target_year)
    path = lake.cleaned(_DATASET)
    writer = loans.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy="issue_year")
    if (
        read_years(lake)
        .filter(is_target_year & (F.col("ingest_date") == load_time))
        .isEmpty()
    ):
        # Dynamic overwrite skips partitions that receive no rows, so clear an empty year explicitly.
        write_parquet(loans.drop("issue_year").limit(0), f"{path}/issue_year={year}")


def read_years(lake: Lake) -> DataFrame:
    """Read the stored loans. Filtering on ``issue_year`` enables partition pruning."""
    return lake.spark.read.schema(_SCHEMA).parquet(lake.cleaned(_DATASET))
