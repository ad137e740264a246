"""Spark session setup for the CLI and local development. Library code accepts any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default, this type has Parquet statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loading ICU case mappings on the first lower() blocks all of an executor's tasks for seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A run generates several hundred classes and reuses many across stages and batches. Artifact
    # isolation would make every stream and every executor session compile its own copies.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM won't JIT-compile larger methods, so those stages run faster without codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, resources and catalog come from ``spark-submit``."""
    options = {**_DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("creditloom").config(map=options).getOrCreate()
