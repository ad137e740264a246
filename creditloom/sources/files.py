"""Readers and writers for CSV and Parquet directories. Writes overwrite existing data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_log = logging.getLogger(__name__)

# Escape quotes by doubling them and treat backslashes as literals, unlike Spark's default dialect.
_CSV_DIALECT = {"escape": '"'}
# Only unquoted empty fields are null. Quoted empty strings are kept, as keys distinguish the two.
_CSV_READ_OPTIONS = {**_CSV_DIALECT, "nullValue": "\0"}
_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Multiline CSV is not splittable (one task per file), so limit the size of each part file.
_ROWS_PER_CSV_FILE = 1_000_000


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Create an overwrite writer that emits a success marker, so reruns detect complete output."""
    marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    return df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **{marker_option: True}
    )


def create_parquet_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Create a Parquet overwrite writer that emits a success marker.

    Defaults to Zstandard, which halves the size of hex keys, unlike Spark's default codec.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return create_overwrite_writer(df).format("parquet").option("compression", codec)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
    create_parquet_overwrite_writer(df).save(
        path, partitionBy=list(partition_by) or None
    )
    _log.info("Stored Parquet in %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    header: bool = True,
    single_file: bool = False,
    gzip: bool = False,
) -> None:
    """Write ``df`` as CSV, preserving string values exactly.

    ``single_file`` writes through one task and is meant for exporting small datasets to tools that
    expect one file. With ``gzip``, files end in '.csv.gz' and need no extra read options.
    """
    if len(df.columns) == 1:
        # A single null column would produce a blank line, which readers skip. Write "" instead.
        df = df.fillna("")
    writer = create_overwrite_writer(df.repartition(1) if single_file else df)
    if gzip:
        writer = writer.options(**_GZIP_OPTIONS)
    writer.options(
        **_CSV_DIALECT,
        header=header,
        timestampFormat=_TIMESTAMP_MICROS_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=0 if single_file else _ROWS_PER_CSV_FILE,
    ).csv(path)
    _log.info("Stored CSV in %s", path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    header: bool = True,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV, applying the schema by position. Malformed and missing fields become null.

    Without a schema, column names come from the header and types are inferred in an extra pass.
    Disable ``multiline`` for large files with one record per line so that Spark can split them.
    """
    is_single_column = schema is not None and len(schema) == 1
    options = _CSV_DIALECT if is_single_column else _CSV_READ_OPTIONS
    reader = spark.read.options(
        **options, header=header, multiLine=multiline, mode="PERMISSIVE"
    )
    if multiline and not header:
        # Spark would infer the separator from the first line break, which may be inside a field.
        reader = reader.option("lineSep", "\n")
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_csv_by_name(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = True
) -> DataFrame:
    """Read CSV, matching the schema's columns by header name. Malformed fields become null.

    Extra columns are ignored. The read fails if any file's header differs from the first file's.
    """
    reader = spark.read.options(**_CSV_READ_OPTIONS, header=True, multiLine=multiline)
    raw_df = reader.csv(path, enforceSchema=False)
    return raw_df.select(
        *(F.col(field.name).try_cast(field.dataType) for field in schema)
    )
