"""Column-level data profiling."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from creditloom.functions.numbers import sum_counts, nan_to_null
from creditloom.operators.groups import value_counts, pad_empty_groups


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, blank and exact distinct counts, and its range or maximum length.

    NaN counts as null. Columns of the same type are profiled together, so each is read only once.
    """
    columns_by_type: dict[DataType, list[str]] = {}
    for field in df.schema:
        columns_by_type.setdefault(field.dataType, []).append(field.name)
    profiles = (
        _profile_same_type_columns(df, columns, isinstance(data_type, NumericType))
        for data_type, columns in columns_by_type.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def _profile_same_type_columns(
    df: DataFrame, columns: Sequence[str], is_numeric: bool
) -> DataFrame:
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    value = nan_to_null(F.col("value")) if is_numeric else F.col("value")
    numeric_value = (value if is_numeric else F.lit(None)).cast("double")
    string_value = (F.lit(None) if is_numeric else value).cast("string")
    return (
        pad_empty_groups(
            value_counts(unpivoted, ["column_name", "value"]), "column_name", columns
        )
        .groupBy("column_name")
        .agg(
            sum_counts(F.when(value.isNull(), F.col("total"))).alias("null_count"),
            sum_counts(F.when(F.trim(string_value) == "", F.col("total"))).alias(
                "blank_count"
            ),
            F.count(value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.max(F.length(string_value)).alias("max_length"),
        )
    )
