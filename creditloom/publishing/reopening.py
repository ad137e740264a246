"""Register a lake's tables in a new catalog using only the stored files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.columns import union_datasets
from creditloom.publishing.consolidated import VIEW, define_consolidated_view
from creditloom.publishing.tables import CLEANED_TABLES, publish_stored
from creditloom.schemas import DATE, MONEY_TOTAL
from creditloom.sources.catalog import publish_versioned_tables, read_published
from creditloom.sources.lake import Lake


def register_stored_tables(lake: Lake) -> list[str]:
    """Register all committed tables, plus the view if its source tables exist; return their names.

    Stored data is not modified, and uncommitted output is not published.
    """
    names = [*publish_stored(lake), *publish_versioned_tables(lake)]
    if set(CLEANED_TABLES.values()) <= set(names):
        define_consolidated_view(lake)
        names.append(VIEW)
    return names


def summarize_tables(lake: Lake, names: list[str]) -> DataFrame:
    """Return row and distinct key counts, total payments and latest ``as_of`` per table or view."""

    def summarize_table(name: str) -> DataFrame:
        df = read_published(lake, name)
        optional_columns = {"total_payment_received": MONEY_TOTAL, "as_of": DATE}
        for missing_column in optional_columns.keys() - df.columns:
            df = df.withColumn(
                missing_column, F.lit(None).cast(optional_columns[missing_column])
            )
        key = "loan_id" if "loan_id" in df.columns else "member_id"
        return df.agg(
            F.lit("view" if name == VIEW else "table").alias("kind"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            F.sum("total_payment_received").cast(MONEY_TOTAL).alias("received_total"),
            F.max("as_of").alias("as_of"),
        )

    return union_datasets(
        {name: summarize_table(name) for name in names}, "object_name"
    )
