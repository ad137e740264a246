"""Split the wide extract into customer, loan, repayment and defaulter entities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.concurrency import map_concurrently
from creditloom.functions.keys import member_key
from creditloom.operators.columns import explode_rows, clean_text_columns
from creditloom.schemas import ENTITIES, LOAN_EXTRACT
from creditloom.sources.files import read_csv, read_csv_by_name, write_csv
from creditloom.sources.lake import Lake
from creditloom.sources.scratch import stage_as_parquet

_COUNTRY = "USA"


def read_extract_csv(
    spark: SparkSession, path: str, *, multiline: bool = True
) -> DataFrame:
    """Read the extract from CSV files with a header, ignoring extra columns.

    The CSV is parsed once and staged as Parquet, so each entity benefits from column pruning.
    """
    return stage_as_parquet(
        read_csv_by_name(spark, path, LOAN_EXTRACT, multiline=multiline)
    )


def add_entity_keys(extract: DataFrame) -> DataFrame:
    """Add the entity join keys ``member_id`` and ``loan_id`` to the extract."""
    return extract.withColumns({"member_id": member_key(), "loan_id": F.col("id")})


def split_entities(
    extract: DataFrame, member_id: Column | None = None
) -> dict[str, DataFrame]:
    """Return the four entities by name, each with cleaned text and one row per extract row.

    If provided, ``member_id`` overrides the surrogate key derived from the borrower profile.
    """
    keyed = clean_text_columns(
        add_entity_keys(extract), ["loan_id", *LOAN_EXTRACT.names]
    )
    if member_id is not None:
        keyed = keyed.withColumn("member_id", member_id)
    enriched = keyed.withColumn("country", F.lit(_COUNTRY))
    return {name: enriched.select(*schema.names) for name, schema in ENTITIES.items()}


def write_entities(
    lake: Lake, extract: DataFrame, *, single_file: bool = False, gzip: bool = False
) -> None:
    """Write the four entities to the raw zone as CSV with a header."""
    entities = split_entities(extract)

    def write_entity(name: str) -> None:
        write_csv(entities[name], lake.raw(name), single_file=single_file, gzip=gzip)

    map_concurrently(lake.spark, write_entity, entities)


def read_entity(lake: Lake, name: str) -> DataFrame:
    """Read an entity's CSV files from the raw zone. Malformed and missing fields become null."""
    return read_csv(lake.spark, lake.raw(name), ENTITIES[name])


def compare_inferred_types(lake: Lake) -> DataFrame:
    """Return the declared and inferred data type of each column in the stored entities."""
    spark = lake.spark
    inferred = map_concurrently(
        spark, lambda name: read_csv(spark, lake.raw(name)), ENTITIES
    )
    column_types = (
        {
            "entity": entity,
            "column_name": name,
            "declared_type": ENTITIES[entity][name].dataType.simpleString(),
            "inferred_type": inferred_type,
        }
        for entity, df in inferred.items()
        for name, inferred_type in df.dtypes
    )
    return spark.range(1, numPartitions=1).select(explode_rows(*column_types))
