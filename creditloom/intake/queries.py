"""Ingestion jobs over a directory of input tables. Writes default to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.intake import merge, split
from creditloom.operators.columns import union_datasets
from creditloom.schemas import ENTITIES
from creditloom.sources.lake import Lake
from creditloom.sources.tables import read_table


def split_loan_extract(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Add borrower keys to the extract and split it into four CSV datasets in the raw zone.

    Returns the union of all four as read back from the files, labeled by an ``entity`` column.
    """
    lake = lake or Lake.scratch(spark)
    split.write_entities(
        lake, read_table(spark, data_dir, "loan_extract"), single_file=single_file
    )
    df = union_datasets(
        {name: split.read_entity(lake, name) for name in ENTITIES}, "entity"
    )
    return df.select(*dict.fromkeys(["entity", "member_id", "loan_id", *df.columns]))


def infer_entity_types(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Split the extract and compare each entity's inferred CSV schema with its declared schema."""
    lake = lake or Lake.scratch(spark)
    split.write_entities(lake, read_table(spark, data_dir, "loan_extract"))
    return split.compare_inferred_types(lake)


def restated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and count the values it would change, fill or clear in each column."""
    extract = read_table(spark, data_dir, "loan_extract")
    return merge.summarize_column_changes(
        extract, read_table(spark, data_dir, "extract_lines")
    )


def merge_extract_files(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the full extract, then upsert new and updated loans from the delivered files."""
    table = merge.StoredExtract(lake or Lake.scratch(spark))
    table.load(read_table(spark, data_dir, "loan_extract"))
    table.merge(read_table(spark, data_dir, "extract_lines"))
    return table.read()
