"""Group-by operators that benefit from partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.columns import union_datasets
from creditloom.operators.ordered import add_row_number_desc


def value_counts(
    df: DataFrame, keys: Sequence[Column | str], count_col: str = "total"
) -> DataFrame:
    """Count the rows for each distinct combination of ``keys``, including nulls."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_col))


def pad_empty_groups(df: DataFrame, key: str, groups: Sequence[str]) -> DataFrame:
    """Append one row per group, null except for ``key``, so empty groups are still reported."""
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(groups))).alias(key)
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the key values that occur more than once, with their ``total_count``."""
    return value_counts(df, [key], "total_count").filter(F.col("total_count") > 1)


def rank_by_frequency(
    counts_df: DataFrame, key: str, count_col: str = "total"
) -> DataFrame:
    """Sort by count descending, then key ascending, and add a 1-based row number as ``sort_no``."""
    return add_row_number_desc(counts_df, count_col, key, "sort_no")


def count_rows_per_key(datasets: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count the rows per key in each dataset, including null keys.

    Each count column is named after its dataset. Uses a single shuffle for any number of datasets.
    """
    keys_df = union_datasets(
        {name: df.select(key) for name, df in datasets.items()}, "dataset"
    )
    return keys_df.groupBy(key).agg(
        *(F.count_if(F.col("dataset") == name).alias(name) for name in datasets)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order_cols``. Also supports streaming DataFrames."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(*df.columns)
