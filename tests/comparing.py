"""Helpers for comparing a job's result with its reference SQL or with explicit expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom import definitions


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL against the input tables in a directory."""
    return run_sql(definitions.build_statement(name), data_dir)


def collect_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect the rows as tuples, preserving their order. Timestamps are in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows and duplicate counts match, ignoring order and floating-point rounding."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_reference(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result's column names, types and rows match the named reference SQL."""
    actual = result.toArrow()
    expected = run_reference_sql(name, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point rounding can't reorder rows."""
    exact = [(value is None, value) for value in row if not isinstance(value, float)]
    doubles = [
        (math.isnan(value), round(value, 6))
        for value in row
        if isinstance(value, float)
    ]
    return (
        [value is None for value in row],
        exact,
        [(is_nan, 0 if is_nan else x) for is_nan, x in doubles],
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
