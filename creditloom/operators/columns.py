"""Row-level DataFrame transformations and column helpers."""

from collections.abc import Collection, Mapping
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.text import trim_to_null


def clean_text_columns(
    df: DataFrame, subset: Collection[str] | None = None
) -> DataFrame:
    """Trim all string columns, or those in ``subset``, and convert empty strings to null."""
    target_cols = df.columns if subset is None else subset
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name in target_cols
    ]
    return df.withColumns({name: trim_to_null(name) for name in string_cols})


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising ``ValueError`` for missing ones that Spark would silently ignore."""
    if missing_cols := sorted(set(column_mapping) - set(df.columns)):
        raise ValueError(f"No such columns to rename: {', '.join(missing_cols)}")
    return df.withColumnsRenamed(dict(column_mapping))


def as_utc(timestamp: datetime | None) -> datetime:
    """Convert a datetime to UTC, defaulting to now. Naive datetimes are assumed to be UTC."""
    if timestamp is None:
        return datetime.now(timezone.utc)
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def add_ingest_date(df: DataFrame, load_time: datetime | None) -> DataFrame:
    """Add ``ingest_date`` as a literal, so every write of the DataFrame uses the same value."""
    return df.withColumn("ingest_date", F.lit(as_utc(load_time)))


def union_datasets(datasets: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union datasets by column name, filling missing columns with null.

    A leading ``label_col`` column holds the name of each row's source dataset.
    """
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in datasets.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Build a generator for ``select`` that emits one row per mapping of columns and literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return F.inline(F.array(*structs))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating them in downstream filters.

    Predicate pushdown copies a projected expression into every filter that references it. Using a
    generator blocks the pushdown, so expensive expressions are evaluated only once.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, explode_rows(columns))
