"""Running totals, lagged values and row numbers for window partitions too large for one task.

A window function processes all rows of a key in one task. This module splits hot keys into slices
at sampled boundaries, evaluates the window within each slice, and merges in the aggregates of the
preceding slices. Other keys are not split and cost no more than with a regular window.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.hot_keys import sample_for_partitioning, piece_count
from creditloom.operators.skew import salt_hash_sql
from creditloom.sources.scratch import cached, checkpoint

_SLICE = "_slice"
_POSITION = "_position"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class MergeableAggregate:
    """A column aggregate whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_aggregate(value: Column) -> MergeableAggregate:
    """Build a mergeable sum that evaluates to 0 when there are no rows."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_aggregate(value: Column) -> MergeableAggregate:
    """Build a mergeable maximum that ignores nulls.

    For a struct whose leading fields are the ordering columns, this selects the latest value.
    """
    return MergeableAggregate(value, F.max, F.greatest)


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, with hot keys sliced.

    ``order`` should be unique within a key. Tied rows stay in the same slice, in arbitrary order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cut_keys: frozenset[int]
    cuts: Column
    cut_count: int

    @classmethod
    def fit(
        cls, rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> SlicedWindow:
        """Choose slice boundaries that split a sample of ``rows`` evenly.

        The boundaries only affect partitioning, so they can be fitted on a cheaper proxy DataFrame.
        """
        positions_df = sample_for_partitioning(rows.select(*keys, *order_cols)).select(
            _position(keys, order_cols)
        )
        with cached(positions_df):
            range_starts = (
                positions_df.repartitionByRange(
                    piece_count(rows.sparkSession), _POSITION
                )
                .groupBy(F.spark_partition_id())
                .agg(F.min(_POSITION).alias("start"))
                .select("start._key", F.to_json("start"))
                .collect()
            )
        # A key that contains two range starts fills at least one whole range partition.
        start_counts = Counter(key for key, _ in range_starts)
        hot_key_hashes = frozenset(key for key in start_counts if start_counts[key] > 1)
        boundaries = [start for key, start in range_starts if key in hot_key_hashes]
        boundary_array = F.from_json(
            F.lit(f"[{','.join(boundaries)}]"), f"array<{positions_df.dtypes[0][1]}>"
        )
        return cls(
            keys,
            order_cols,
            hot_key_hashes,
            F.sort_array(boundary_array),
            len(boundaries),
        )

    def with_earlier(
        self, rows: DataFrame, **aggregates: MergeableAggregate
    ) -> DataFrame:
        """Add one column per aggregate, computed over the preceding rows with the same key.

        The result retains a ``_slice`` column so that a subsequent call avoids another shuffle.
        """
        is_hot_key = F.xxhash64(*self.keys).isin(*self.cut_keys)
        if _SLICE not in rows.columns:
            rows = self._with_slices(rows, is_hot_key)
        slice_window = (
            Window.partitionBy(*self.keys, _SLICE)
            .orderBy(*self.order)
            .rowsBetween(*_PRECEDING_FRAME)
        )
        partial_df = rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(slice_window)
                for name, agg in aggregates.items()
            }
        )
        # Safe to broadcast: one row per hot-key slice, fewer than twice ``piece_count`` in total.
        prefix_df = F.broadcast(
            self._carried_into_slices(rows.filter(is_hot_key), aggregates)
        )
        merged_cols = {
            name: agg.combine(F.col(f"_carried.{name}"), F.col(name))
            for name, agg in aggregates.items()
        }
        return (
            partial_df.join(
                prefix_df, F.struct(*self.keys, _SLICE) == F.col("_into"), "left"
            )
            .withColumns(merged_cols)
            .drop("_into", "_carried")
        )

    def _with_slices(self, rows: DataFrame, is_hot_key: Column) -> DataFrame:
        """Assign each hot-key row a slice index using binary search.

        The index is the number of boundaries at or before the row.
        """
        initial_index = F.when(is_hot_key, 0).alias(_SLICE)
        rows = rows.select("*", _position(self.keys, self.order), initial_index)
        slice_index = F.col(_SLICE)
        for power in reversed(range(self.cut_count.bit_length())):
            candidate_index = slice_index + 2**power
            boundary_reached = F.get(self.cuts, candidate_index - 1) <= F.col(_POSITION)
            rows = rows.withColumn(
                _SLICE, F.when(boundary_reached, candidate_index).otherwise(slice_index)
            )
        return rows.drop(_POSITION)

    def _carried_into_slices(
        self, rows: DataFrame, aggregates: dict[str, MergeableAggregate]
    ) -> DataFrame:
        """Compute each slice's prefix aggregates over the preceding slices of the same key."""
        slice_aggs_df = rows.groupBy(*self.keys, _SLICE).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        prefix_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE)
            .rowsBetween(*_PRECEDING_FRAME)
        )
        prefix_cols = (
            agg.aggregate(F.col(name)).over(prefix_window).alias(name)
            for name, agg in aggregates.items()
        )
        return slice_aggs_df.select(
            F.struct(*self.keys, _SLICE).alias("_into"),
            F.struct(*prefix_cols).alias("_carried"),
        )


def _position(keys: Sequence[str], order_cols: Sequence[str]) -> Column:
    return F.struct(F.xxhash64(*keys).alias("_key"), *order_cols).alias(_POSITION)


def add_row_number_desc(
    rows: DataFrame, order_col: str, tiebreak_col: str, output_col: str
) -> DataFrame:
    """Sort by ``order_col`` descending, then ``tiebreak_col`` ascending, and number rows from 1.

    The rows are globally sorted and checkpointed. Each row number is the row's position in its
    partition plus the size of all preceding partitions, which preserves order without a second sort.
    """
    # Include a salt in the sort key so that tied rows can be split across partitions.
    salted_df = rows.withColumn("_lot", F.expr(salt_hash_sql(rows.columns)))
    position_cols = {
        "_part": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(
        salted_df.orderBy(F.desc(order_col), tiebreak_col, "_lot").withColumns(
            position_cols
        )
    )
    partition_stats = (
        sorted_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets, preceding_count = [], 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        # Empty partitions have no stats row, so pad the list to keep it indexed by partition id.
        offsets += [preceding_count + 1 - first_id] * (partition_id + 1 - len(offsets))
        preceding_count += row_count
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_part")
    return sorted_df.select(*rows.columns, (F.col("_id") + offset).alias(output_col))
