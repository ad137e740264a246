"""Helpers for building small input tables. All people, loans and amounts in tests are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from creditloom.schemas import ENTITIES, INPUT_TABLES
from creditloom.sources.tables import EntityLoader

# Valid defaults for the input columns, describing one loan that gets the highest score.
VALID_ROW_DEFAULTS = {
    "id": "1",
    "loan_id": "1",
    "member_id": "m",
    "loan_amnt": 1000,
    "funded_amnt": 1000,
    "term": " 36 months",
    "int_rate": 12,
    "installment": 100,
    "grade": "A",
    "sub_grade": "A1",
    "emp_title": "Baker",
    "emp_length": "3 years",
    "home_ownership": "OWN",
    "annual_inc": 52000,
    "verification_status": "Verified",
    "issue_d": "Mar-2019",
    "loan_status": "Fully Paid",
    "purpose": "car",
    "title": "A car",
    "zip_code": "481xx",
    "addr_state": "MI",
    "country": "USA",
    "delinq_2yrs": 0,
    "inq_last_6mths": 0,
    "mths_since_last_delinq": 30,
    "pub_rec": 0,
    "pub_rec_bankruptcies": 0,
    "delinq_amnt": 0,
    "total_pymnt": 600,
    "total_rec_prncp": 500,
    "total_rec_int": 100,
    "total_rec_late_fee": 0,
    "last_pymnt_amnt": 200,
    "last_pymnt_d": "Dec-2023",
    "application_type": "Individual",
    "tot_hi_cred_lim": 20000,
    "is_deleted": False,
}


def day(offset: float) -> datetime:
    """Return the UTC timestamp ``offset`` days after the start of 2024."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=offset)


def update(update_id: int, day_offset: float, **values) -> dict:
    """Build a servicing update whose arrival time defaults to its event time."""
    return {
        "update_id": update_id,
        "updated_at": day(day_offset),
        "received_at": day(day_offset),
        **values,
    }


def report(report_id: int, day_offset: float, **values) -> dict:
    """Build a credit report whose arrival time defaults to its event time."""
    timestamps = {"reported_at": day(day_offset), "received_at": day(day_offset)}
    return {"report_id": report_id, **timestamps, **values}


def make_arrow_table(name: str, rows: Iterable[Mapping] | pa.Table) -> pa.Table:
    """Build an Arrow input table, filling omitted values from ``VALID_ROW_DEFAULTS``."""
    schema = to_arrow_schema(INPUT_TABLES[name])
    if isinstance(rows, pa.Table):
        return rows.select(schema.names).cast(schema)

    def coerce_value(value: object, field: pa.Field) -> object:
        is_decimal = value is not None and pa.types.is_decimal(field.type)
        return Decimal(str(value)) if is_decimal else value

    filled_rows = ({**VALID_ROW_DEFAULTS, **row} for row in rows)
    return pa.Table.from_pylist(
        [
            {field.name: coerce_value(row.get(field.name), field) for field in schema}
            for row in filled_rows
        ],
        schema,
    )


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    """Build an input DataFrame, filling omitted values from ``VALID_ROW_DEFAULTS``."""
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def make_entity_loader(
    spark: SparkSession, *rows: Mapping, **overrides: Iterable[Mapping]
) -> EntityLoader:
    """Build a loader for the four raw entities, using ``rows`` for any not in ``overrides``."""
    tables = {
        name: table(spark, f"raw_{name}", *overrides.get(name, rows))
        for name in ENTITIES
    }
    return tables.__getitem__


def inject_write_failure(rows: DataFrame) -> DataFrame:
    """Add a filter that makes any write of the DataFrame fail after it has started."""
    first_column = F.col(rows.columns[0]).cast("string")
    return rows.where(
        F.raise_error(F.concat(F.lit("stopped at "), first_column)).isNull()
    )


def add_file(
    data_dir: Path | str, name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(
    data_dir: Path, parts: int = 1, **tables: Iterable[Mapping] | pa.Table
) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for name in INPUT_TABLES:
        for part in split_round_robin(
            make_arrow_table(name, tables.get(name, [])), parts
        ):
            add_file(data_dir, name, part)
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, pa.Table]:
    """Read all input tables from a directory."""
    return {
        name: pq.read_table(Path(data_dir, f"{name}.parquet")) for name in INPUT_TABLES
    }


def split_round_robin(rows: pa.Table, parts: int) -> list[pa.Table]:
    """Split the rows round-robin, so that every part spans the whole table."""
    return [
        rows.take(pa.array(range(n, len(rows), parts), pa.int64()))
        for n in range(parts)
    ]


def to_local_path(path: str) -> Path:
    """Convert a lake path to a local file system path."""
    return Path(path.removeprefix("file:"))


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, recursively."""
    files = (path for path in to_local_path(directory).rglob("*") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files}
