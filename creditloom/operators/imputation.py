"""Missing value imputation using column-level statistics."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.groups import value_counts
from creditloom.operators.ordered import SlicedWindow, sum_aggregate
from creditloom.sources.scratch import checkpoint


def floor_mean(df: DataFrame, col_name: str) -> DataFrame:
    """Return a one-row DataFrame with the floored mean of an integer column, ignoring nulls."""
    return df.agg(F.floor(F.avg(col_name)).cast("int").alias(col_name))


def fill_with_floor_mean(df: DataFrame, col_name: str) -> DataFrame:
    """Fill nulls in an integer column with its floored mean."""
    return df.withColumn(
        col_name, F.coalesce(F.col(col_name), floor_mean(df, col_name).scalar())
    )


def exact_medians(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return a one-row DataFrame with each given column's exact median, or null if it has no values.

    Spark's built-in ``median`` collects all distinct values in one task. This implementation uses
    a distributed cumulative count to locate the middle values instead.
    """
    values_df = df.unpivot([], list(col_names), "column", "value").dropna()
    counts_df = checkpoint(value_counts(values_df, ["column", "value"], "rows"))
    window = SlicedWindow.fit(counts_df, ["column"], ["value"])
    cumulative_df = window.with_earlier(counts_df, below=sum_aggregate(F.col("rows")))
    # Safe to broadcast: there is only one row per requested column.
    sizes_df = F.broadcast(counts_df.groupBy("column").agg(F.sum("rows").alias("size")))
    spans_midpoint = F.col("size").between(
        2 * F.col("below"), 2 * (F.col("below") + F.col("rows"))
    )
    middle_values_df = cumulative_df.join(sizes_df, "column").filter(spans_midpoint)

    def build_median_expr(col_name: str) -> Column:
        value = F.when(F.col("column") == col_name, F.col("value"))
        return ((F.min(value) + F.max(value)) * Decimal("0.5")).alias(col_name)

    return middle_values_df.agg(*map(build_median_expr, col_names))


def fill_with_medians(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Fill nulls in each given column with its exact median."""
    medians = exact_medians(df, col_names).first()
    return df.withColumns(
        {name: F.coalesce(name, F.lit(medians[name])) for name in col_names}
    )
