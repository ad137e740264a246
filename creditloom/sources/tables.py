"""Readers for input tables, each a ``<table>.parquet`` or ``<table>.csv`` file or directory."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.schemas import INPUT_TABLES
from creditloom.sources import markers
from creditloom.sources.files import read_csv, read_csv_by_name
from creditloom.sources.scratch import stage_as_parquet

MULTILINE_SETTING = "spark.creditloom.csv.multiline"
BATCH_SETTING = "spark.creditloom.streaming.filesPerBatch"
_DEFAULT_FILES_PER_BATCH = "1000"

EntityLoader = Callable[[str], DataFrame]
"""A function that loads raw 'customers', 'loans', 'repayments' or 'defaulters' on demand."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    CSV input must have a header. Columns are matched by position, except in the loan extract, which
    has many unused columns and is matched by name. CSV is parsed once and staged as Parquet for
    repeated scans. Quoted fields may contain line breaks, so each file is read by a single task.
    If there are none, disable ``MULTILINE_SETTING`` so that Spark can split large files.
    """
    schema = INPUT_TABLES[name]
    path = f"{data_dir}/{name}"
    if not markers.exists(spark, f"{path}.parquet") and markers.exists(
        spark, f"{path}.csv"
    ):
        read_fn = read_csv_by_name if name == "loan_extract" else read_csv
        multiline = spark.conf.get(MULTILINE_SETTING, "true").lower() != "false"
        return stage_as_parquet(
            read_fn(spark, f"{path}.csv", schema, multiline=multiline)
        )
    return spark.read.schema(schema).parquet(f"{path}.parquet")


def read_table_if_present(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional input table, returning an empty DataFrame if it is missing."""
    if any(
        markers.exists(spark, f"{data_dir}/{name}.{ext}") for ext in ("parquet", "csv")
    ):
        return read_table(spark, data_dir, name)
    return create_empty_df(spark, INPUT_TABLES[name])


def create_entity_loader(spark: SparkSession, data_dir: str) -> EntityLoader:
    """Create a loader for the ``raw_`` entity tables, memoized so files are listed only once."""
    return cache(lambda entity: read_table(spark, data_dir, f"raw_{entity}"))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table's Parquet files with its declared schema.

    The table must exist, even as an empty directory. Otherwise Spark would silently wait for it.
    """
    if not markers.exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(
            f"There is no Parquet table {data_dir}/{name}.parquet to stream"
        )
    files_per_batch = int(spark.conf.get(BATCH_SETTING, _DEFAULT_FILES_PER_BATCH))
    # The file source needs a directory or glob. Braces form a glob that also matches a single file.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    return stream_files(spark, pattern, INPUT_TABLES[name], files_per_batch)


def stream_files(
    spark: SparkSession, pattern: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern, oldest first."""
    reader = spark.readStream.schema(schema)
    # The default maxFileAge would skip newly arrived files with a timestamp over a week old.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(pattern)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)
