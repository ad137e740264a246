"""Specifications, readers and writers for the six cleaned datasets."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from creditloom.cleaning import customers, defaulters, loans, repayments
from creditloom.concurrency import map_concurrently
from creditloom.operators.columns import as_utc, add_ingest_date
from creditloom.schemas import CLEANED_SCHEMAS
from creditloom.sources.catalog import refresh_if_published
from creditloom.sources.files import read_csv, write_csv, write_parquet
from creditloom.sources.lake import Lake
from creditloom.sources.tables import EntityLoader

Datasets = Mapping[str, DataFrame]


@dataclass(frozen=True)
class DatasetSpec:
    """A dataset's source entity, cleaning function and optional catalog table name."""

    entity: str
    clean: Callable[[DataFrame], DataFrame]
    table: str | None
    csv_header: bool = True


DATASETS = {
    "customers": DatasetSpec("customers", customers.clean_customers, "customers"),
    "loans": DatasetSpec("loans", loans.clean_loans, "loans"),
    "repayments": DatasetSpec(
        "repayments", repayments.clean_repayments, "loans_repayments", csv_header=False
    ),
    "delinquencies": DatasetSpec(
        "defaulters", defaulters.delinquencies, "loans_defaulters_delinq"
    ),
    "record_members": DatasetSpec("defaulters", defaulters.record_members, None),
    "record_details": DatasetSpec(
        "defaulters", defaulters.record_details, "loans_defaulters_detail_rec_enq"
    ),
}

# Datasets expected to have at most one row per member, followed by all scoring inputs.
MEMBER_DATASETS = ("customers", "delinquencies", "record_details")
LOAN_BOOK_DATASETS = ("loans", "repayments", *MEMBER_DATASETS)


def get_dataset_names(entity: str) -> list[str]:
    """Return the names of the cleaned datasets derived from an entity."""
    return [name for name, spec in DATASETS.items() if spec.entity == entity]


def clean(raw: EntityLoader, names: Iterable[str]) -> dict[str, DataFrame]:
    """Build the named cleaned datasets from the raw entities without writing them to the lake."""
    return {name: DATASETS[name].clean(raw(DATASETS[name].entity)) for name in names}


def clean_and_write(
    lake: Lake,
    raw: EntityLoader,
    names: Iterable[str],
    load_time: datetime | None = None,
    *,
    csv_copy: bool = True,
    gzip: bool = False,
) -> dict[str, DataFrame]:
    """Clean the named datasets, write them to the cleaned zone and return the stored data.

    All datasets share one ingest timestamp. The CSV copy is exported from the stored Parquet,
    which avoids recomputation and keeps the two formats consistent.
    """
    load_time = as_utc(load_time)

    def write_dataset(name: str) -> DataFrame:
        spec = DATASETS[name]
        cleaned_df = add_ingest_date(spec.clean(raw(spec.entity)), load_time)
        stored_df = write_parquet(
            cleaned_df.select(*CLEANED_SCHEMAS[name].names), lake.cleaned(name)
        )
        if spec.table:
            refresh_if_published(lake, spec.table)
        if csv_copy:
            write_csv(
                stored_df, get_csv_path(lake, name), header=spec.csv_header, gzip=gzip
            )
        return stored_df

    return map_concurrently(lake.spark, write_dataset, names)


def get_csv_path(lake: Lake, name: str) -> str:
    """Return the directory of a dataset's CSV copy."""
    return lake.cleaned(f"{name}_csv")


def read_cleaned(lake: Lake, name: str) -> DataFrame:
    """Read a Parquet dataset from the cleaned zone."""
    return lake.spark.read.schema(CLEANED_SCHEMAS[name]).parquet(lake.cleaned(name))


def read_csv_copy(lake: Lake, name: str) -> DataFrame:
    """Read a dataset from its CSV copy."""
    header = DATASETS[name].csv_header
    return read_csv(
        lake.spark, get_csv_path(lake, name), CLEANED_SCHEMAS[name], header=header
    )
