"""Publish Parquet folders as catalog tables and query them with SQL.

Tables are external: the catalog references a folder but never owns its data. They last as long as
the session's catalog, so they outlive the session when a metastore is used.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.sources import markers
from creditloom.sources.files import create_parquet_overwrite_writer, write_parquet
from creditloom.sources.lake import Lake

_log = logging.getLogger(__name__)

# An empty marker file encodes the bucket spec in its name, so any catalog can register the folder.
_BUCKET_MARKER = "_BUCKETS"
_VERSION_MARKER = "_VERSION"


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hashes rows by ``key`` into ``count`` buckets."""

    key: str
    count: int

    @classmethod
    def like_shuffles(cls, spark: SparkSession, key: str) -> BucketSpec:
        """Create a spec with one bucket per shuffle partition, capped at Spark's bucket limit."""
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        return cls(key, min(int(spark.conf.get(conf_key)) for conf_key in conf_keys))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualify_table_name(lake: Lake, table: str) -> str:
    """Return the database-qualified table name, quoted for SQL."""
    return f"{_quote_identifier(lake.database)}.{_quote_identifier(table)}"


def read_published(lake: Lake, table: str) -> DataFrame:
    """Read a published table or view by its catalog name."""
    return lake.spark.table(qualify_table_name(lake, table))


def describe_table(lake: Lake, table: str) -> dict | None:
    """Return a table's metadata, including ``type`` and ``location``, or None if it is missing."""
    name = qualify_table_name(lake, table)
    if not lake.spark.catalog.tableExists(name):
        return None
    return json.loads(lake.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])


def _create_database(lake: Lake) -> None:
    location = _quote_string_literal(lake.path("catalog"))
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(lake.database)} LOCATION {location}"
    )


def publish_table(lake: Lake, table: str, folder: str, schema: StructType) -> None:
    """Register a Parquet folder as an external table, creating the database if needed.

    If the table exists with the same schema and bucket spec, only its location is updated, so it
    stays available to readers. A managed table of the same name belongs to someone else, so it is
    left unchanged and ``ValueError`` is raised.
    """
    spark = lake.spark
    name = qualify_table_name(lake, table)
    location = _quote_string_literal(folder)
    bucket_spec = _read_bucket_spec(spark, folder)
    _log.info("Publishing %s from %s", name, folder)
    _create_database(lake)
    if metadata := describe_table(lake, table):
        if metadata["type"] != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        same_schema = spark.table(name).schema.simpleString() == schema.simpleString()
        if same_schema and _get_catalog_bucket_spec(metadata) == bucket_spec:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    columns = schema.toNullable().toDDL()
    bucket_clause = ""
    if bucket_spec:
        bucket_clause = f"CLUSTERED BY ({_quote_identifier(bucket_spec.key)}) INTO {bucket_spec.count} BUCKETS"
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet {bucket_clause} LOCATION {location}"
    )


def write_bucketed(
    lake: Lake, df: DataFrame, folder: str, bucket_spec: BucketSpec
) -> DataFrame:
    """Write a DataFrame as bucketed Parquet and return the stored data.

    Grouping or joining the result by the bucket key needs no shuffle. Repartition the input to
    match the buckets first, or every task writes a file for every bucket.
    """
    spark = lake.spark
    # Spark only supports bucketing for tables. This one is external, so dropping it keeps the files.
    temp_table = qualify_table_name(lake, f"unpublished_{uuid.uuid4().hex}")
    _create_database(lake)
    create_parquet_overwrite_writer(df).bucketBy(
        bucket_spec.count, bucket_spec.key
    ).saveAsTable(temp_table, path=folder)
    bucketed = spark.table(temp_table)
    spark.sql(f"DROP TABLE {temp_table}")
    markers.touch(
        spark, f"{folder}/{_BUCKET_MARKER}-{bucket_spec.key}-{bucket_spec.count}"
    )
    _log.info("Stored Parquet in %s, as %d buckets", folder, bucket_spec.count)
    return bucketed


def _read_bucket_spec(spark: SparkSession, folder: str) -> BucketSpec | None:
    """Read the bucket spec that ``write_bucketed`` recorded for the folder, if any."""
    marker_paths = markers.glob_paths(spark, f"{folder}/{_BUCKET_MARKER}-*")
    if not marker_paths:
        return None
    _, key, count = marker_paths[0].rsplit("-", 2)
    return BucketSpec(key, int(count))


def _get_catalog_bucket_spec(metadata: dict) -> BucketSpec | None:
    columns = metadata.get("bucket_columns")
    return BucketSpec(columns[0], metadata["num_buckets"]) if columns else None


def replace_table(lake: Lake, table: str, df: DataFrame) -> DataFrame:
    """Create or replace a table in the processed zone and return it.

    Writes alternate between two folders. The table switches location only after a write completes,
    so a failed write leaves the previous version active. The active version is recorded in a marker
    file next to the folders, so later sessions can find it.
    """
    version = _get_current_version(lake, table) + 1
    write_parquet(df, _get_version_path(lake, table, version))
    markers.touch(lake.spark, lake.processed(f"{table}/{_VERSION_MARKER}-{version}"))
    publish_table(lake, table, _get_version_path(lake, table, version), df.schema)
    return read_published(lake, table)


def publish_versioned_tables(lake: Lake) -> list[str]:
    """Register the latest committed version of each ``replace_table`` table and return the names."""
    marker_paths = markers.glob_paths(
        lake.spark, lake.processed(f"*/{_VERSION_MARKER}-0")
    )
    tables = [marker.split("/")[-2] for marker in marker_paths]
    for table in tables:
        folder = _get_version_path(lake, table, _get_current_version(lake, table))
        publish_table(lake, table, folder, lake.spark.read.parquet(folder).schema)
    return tables


def _get_current_version(lake: Lake, table: str) -> int:
    marker_paths = markers.glob_paths(
        lake.spark, lake.processed(f"{table}/{_VERSION_MARKER}-*")
    )
    return max((int(marker.rsplit("-", 1)[1]) for marker in marker_paths), default=-1)


def _get_version_path(lake: Lake, table: str, version: int) -> str:
    return lake.processed(f"{table}/{'ab'[version % 2]}")


def create_or_replace_view(lake: Lake, view: str, query: str) -> DataFrame:
    """Create or replace a catalog view from a SQL query and return the view."""
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {qualify_table_name(lake, view)} AS {query}"
    )
    return read_published(lake, view)


def refresh_if_published(lake: Lake, table: str) -> None:
    """Invalidate a published table's cached file listing after its folder is rewritten."""
    name = qualify_table_name(lake, table)
    if lake.spark.catalog.tableExists(name):
        lake.spark.catalog.refreshTable(name)


def run_query(
    spark: SparkSession, query: str, views: Mapping[str, DataFrame | str] | None = None
) -> DataFrame:
    """Run a SQL query.

    ``views`` maps names to DataFrames or SQL text that the query and later views can reference.
    They are registered as session-scoped temporary views, replacing any with the same name.
    """
    for name, view in (views or {}).items():
        (spark.sql(view) if isinstance(view, str) else view).createOrReplaceTempView(
            name
        )
    return spark.sql(query)
