"""Numeric column helpers for counters, monetary totals and ratios."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.schemas import MONEY_TOTAL

_INT_RANGE = (-(2**31), 2**31 - 1)


def sanitize_counter(col_name: str) -> Column:
    """Return the counter value, or null if it is NaN or outside the 32-bit integer range."""
    counter = F.col(col_name)
    return F.when(counter.between(*_INT_RANGE), counter)


def int_or_zero(col_name: str) -> Column:
    """Cast the counter to int, truncating toward zero. Null or invalid values become 0."""
    return F.coalesce(sanitize_counter(col_name).cast("int"), F.lit(0))


def nan_to_null(col: Column) -> Column:
    """Replace NaN with null, preserving the data type."""
    return F.when(~F.isnan(col), col)


def clip_lower(col: Column, bound: Column | float) -> Column:
    """Clip to a lower bound. Unlike ``greatest``, return null if either input is null."""
    return F.when(col >= bound, col).when(col < bound, bound)


def clip_upper(col: Column, bound: Column | float) -> Column:
    """Clip to an upper bound. Unlike ``least``, return null if either input is null."""
    return F.when(col <= bound, col).when(col > bound, bound)


def sum_columns(cols: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any value is null."""
    return reduce(operator.add, cols)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal division's fixed scale. Return null for a zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate non-null amounts into an exact sum, defaulting to 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def sum_counts(count: Column | str) -> Column:
    """Aggregate partial counts into a total, defaulting to 0."""
    return F.coalesce(F.sum(count), F.lit(0))


def exact_mean(amount: Column | str) -> Column:
    """Aggregate decimals into a mean of type double, using an exact sum and a single division."""
    return safe_divide(F.sum(amount), F.count(amount))
