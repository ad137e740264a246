"""Day bitmasks for processing multiple days in a single pass.

The ``DAY_MASK`` column has a bit set for each day on which the row is valid, with the earliest day
in the least significant bit. A row that never changes is stored once, regardless of the day count.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.conditions import first_match
from creditloom.operators.hot_keys import HotKeys
from creditloom.operators.skew import salted_join

DAY_MASK = "_days"
DAYS_PER_PASS = 63
_ALL_DAYS_MASK = -1


def day_mask_columns(rows: DataFrame) -> list[str]:
    """Return ``[DAY_MASK]`` if the column is present, otherwise an empty list."""
    return [DAY_MASK] if DAY_MASK in rows.columns else []


def with_days_after(
    rows: DataFrame, timestamp_col: str, days: Sequence[date]
) -> DataFrame:
    """Add a mask of the UTC days that start after ``timestamp_col``, dropping rows with none.

    ``days`` must be in ascending order.
    """
    day_starts = (datetime.combine(day, time(), timezone.utc) for day in days)
    mask = first_match(
        (F.col(timestamp_col) < start, _ALL_DAYS_MASK << i)
        for i, start in enumerate(day_starts)
    )
    return rows.withColumn(DAY_MASK, mask.cast("long")).filter(F.isnotnull(DAY_MASK))


def running_max_by_day(rows: DataFrame, key: str, **values: Column) -> DataFrame:
    """Compute running maximums per key, each valid until the first day of the key's next row.

    Expects one row per key and first valid day.
    """
    window = Window.partitionBy(key).orderBy(F.desc(DAY_MASK))
    validity_mask = F.col(DAY_MASK).bitwiseXOR(F.lead(DAY_MASK, default=0).over(window))
    max_cols = (F.max(value).over(window).alias(name) for name, value in values.items())
    return rows.select(key, validity_mask.alias(DAY_MASK), *max_cols)


def left_join_state(
    rows: DataFrame,
    state_df: DataFrame,
    key: str,
    hot_keys: HotKeys,
    salt_cols: Sequence[str] = (),
) -> DataFrame:
    """Left join ``rows`` to ``state_df`` on ``key``.

    If the state has day masks, each row appears once per state and once for any days with no state.
    """
    if DAY_MASK in state_df.columns:
        state_df = state_df.unionByName(
            _get_missing_day_masks(state_df, key), allowMissingColumns=True
        )
    joined_df = salted_join(
        rows, state_df, [key], "left", hot=hot_keys, spread_by=salt_cols
    )
    return (
        _drop_empty_day_masks(joined_df) if DAY_MASK in state_df.columns else joined_df
    )


def anti_join_state(
    rows: DataFrame,
    state_df: DataFrame,
    key: str,
    hot_keys: HotKeys,
    salt_cols: Sequence[str] = (),
) -> DataFrame:
    """Anti join ``rows`` against ``state_df`` on ``key``.

    If the state has day masks, each row is kept only for the days on which its key has no state.
    """
    if DAY_MASK not in state_df.columns:
        keys_df = state_df.select(key)
        return salted_join(
            rows, keys_df, [key], "left_anti", hot=hot_keys, spread_by=salt_cols
        )
    missing_days_df = _get_missing_day_masks(state_df, key)
    return _drop_empty_day_masks(
        salted_join(
            rows, missing_days_df, [key], "left", hot=hot_keys, spread_by=salt_cols
        )
    )


def merge_day_masks(rows: DataFrame) -> DataFrame:
    """Merge otherwise identical rows by ORing their day masks. No-op without a mask column."""
    if DAY_MASK not in rows.columns:
        return rows
    return rows.groupBy(*rows.drop(DAY_MASK).columns).agg(
        F.bit_or(DAY_MASK).alias(DAY_MASK)
    )


def _get_missing_day_masks(state_df: DataFrame, key: str) -> DataFrame:
    return state_df.groupBy(key).agg(F.bitwise_not(F.bit_or(DAY_MASK)).alias(DAY_MASK))


def _drop_empty_day_masks(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        DAY_MASK, F.coalesce(DAY_MASK, F.lit(_ALL_DAYS_MASK))
    ).filter(F.col(DAY_MASK) != 0)
