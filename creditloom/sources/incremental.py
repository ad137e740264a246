"""Incrementally updated Parquet datasets. Concurrent writers are not supported.

Each batch is written to its own directory, named by batch ID, and becomes visible only once Spark
commits it. Partial writes are therefore never read, and a retry overwrites the same directory.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from creditloom.operators.groups import latest_per_key
from creditloom.operators.hot_keys import NO_HOT_KEYS, HotKeys, find_hot_keys
from creditloom.operators.skew import salted_join
from creditloom.schemas import LONG
from creditloom.sources import markers
from creditloom.sources.files import write_parquet
from creditloom.sources.tables import create_empty_df

COMPACT_AFTER = 16
MERGE_EVERY = 8
BATCH_NO = "batch_no"
_REMOVED = "is_removed"


@dataclass(frozen=True)
class BatchLog:
    """An append-only dataset partitioned by batch ID (the ``batch_no`` column)."""

    spark: SparkSession
    path: str
    schema: StructType

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        marker_paths = markers.glob_paths(
            self.spark, f"{self.path}/{BATCH_NO}=*/{markers.SUCCESS_MARKER}"
        )
        return sorted(
            int(re.search(r"=(\d+)/[^/]+$", marker)[1]) for marker in marker_paths
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the given batch has been committed."""
        return markers.is_complete(self.spark, self._folder(batch_id))

    def next_number(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        return max(self.numbers(), default=-1) + 1

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame that reads it back."""
        write_parquet(rows.select(*self.schema.names), self._folder(batch_id))
        return self.read([batch_id])

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(
            self.numbers() if batch_ids is None else batch_ids
        ).drop(BATCH_NO)

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_no`` column."""
        schema = StructType([*self.schema, StructField(BATCH_NO, LONG)])
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))

    def unseen(
        self, rows: DataFrame, id_column: str, batch_ids: Sequence[int]
    ) -> DataFrame:
        """Drop exact duplicates and rows whose ID already appears in the given batches."""
        return (
            _filter_new_rows(rows, id_column, self.read(batch_ids))
            if batch_ids
            else rows.distinct()
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_NO}={batch_id}"


def _filter_new_rows(
    rows: DataFrame, id_column: str, existing_df: DataFrame
) -> DataFrame:
    """Return the distinct rows whose ID is not in ``existing_df``.

    IDs increase over time, so filtering on the incoming ID range skips most existing files. When
    the input is small, the lookup does not shuffle the existing data.
    """
    min_id, max_id = rows.agg(F.min(id_column), F.max(id_column)).first()
    in_range_df = existing_df.filter(F.col(id_column).between(min_id, max_id))
    duplicates_df = in_range_df.join(
        rows.select(id_column).distinct(), id_column, "left_semi"
    )
    return rows.distinct().join(duplicates_df, id_column, "left_anti")


class CompactingLog(BatchLog):
    """A batch log for streams that read their own history. Batch IDs must be contiguous from 0.

    Compaction is tiered: every ``MERGE_EVERY`` batches are copied into one segment, that many
    segments into a larger one, and so on. The segments to read are computed from the batch ID, so
    reading history needs no directory listing and opens few directories. The original batch
    directories are retained for readers of the dataset.
    """

    def numbered_before(self, batch_id: int) -> DataFrame:
        """Read all batches before ``batch_id``, including the ``batch_no`` column."""
        batch_ranges, size = [], 1
        while batch_id:
            while batch_id % (size * MERGE_EVERY):
                batch_id -= size
                batch_ranges.append(range(batch_id, batch_id + size))
            size *= MERGE_EVERY
        return self._read_spans(batch_ranges)

    def read_before(self, batch_id: int) -> DataFrame:
        """Read all batches before ``batch_id``."""
        return self.numbered_before(batch_id).drop(BATCH_NO)

    def first_deliveries(
        self, rows: DataFrame, id_column: str, batch_id: int
    ) -> DataFrame:
        """Drop exact duplicates and rows whose ID was logged by an earlier batch.

        This deduplication is correct for any arrival order and needs no streaming state.
        """
        return (
            _filter_new_rows(rows, id_column, self.read_before(batch_id))
            if batch_id
            else rows.distinct()
        )

    def _read_spans(self, batch_ranges: Sequence[range]) -> DataFrame:
        uncompacted_df = self.read_numbered(
            [ids.start for ids in batch_ranges if len(ids) == 1]
        )
        if segment_paths := [
            self._segment(ids) for ids in batch_ranges if len(ids) > 1
        ]:
            return uncompacted_df.union(
                self.spark.read.schema(uncompacted_df.schema).parquet(*segment_paths)
            )
        return uncompacted_df

    def _segment(self, batch_range: range) -> str:
        """Return the path of the compacted segment for these batches, writing it on first use."""
        segment_path = f"{self.path}/_merged/{batch_range[0]}-{batch_range[-1]}"
        if not markers.is_complete(self.spark, segment_path):
            size = len(batch_range) // MERGE_EVERY
            subranges = [range(start, start + size) for start in batch_range[::size]]
            write_parquet(self._read_spans(subranges), segment_path)
        return segment_path


class MergeOnReadTable(ABC):
    """A table stored as a full snapshot plus later change batches, merged at read time.

    Appending a batch doesn't read the table, so its cost depends only on the batch size. After
    ``compact_after`` batches, the table is compacted into a new snapshot. Directories older than
    the latest snapshot are no longer read; expiring them is left to the storage layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        change_schema: StructType,
        compact_after: int = COMPACT_AFTER,
    ) -> None:
        self.path = path
        self._compact_after = compact_after
        self._full = BatchLog(spark, f"{path}/full", schema)
        self._changes = BatchLog(spark, f"{path}/changes", change_schema)

    @abstractmethod
    def _merge(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply the changes, which include a ``batch_no`` column, to the snapshot."""

    def next_number(self) -> int:
        """Return the next batch ID, which equals the number of committed writes."""
        return max(self._full.next_number(), self._changes.next_number())

    def read(self) -> DataFrame:
        """Read the table as of the last commit. Later writes don't affect the result."""
        return self._current(*self._live_batches())

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the table's contents with the given rows."""
        self._full.write(rows, self.next_number())

    def compact(self) -> None:
        """Merge pending changes into a snapshot, so reads are plain scans until the next batch."""
        full, change_ids = self._live_batches()
        if change_ids:
            self._full.write(self._current(full, change_ids), change_ids[-1])

    def _append(self, changes_df: DataFrame) -> None:
        self._changes.write(changes_df, self.next_number())
        if len(self._live_batches()[1]) >= self._compact_after:
            self.compact()

    def _current(self, full: list[int], change_ids: list[int]) -> DataFrame:
        return self._changed(self._full.read(full), change_ids)

    def _changed(self, snapshot_df: DataFrame, change_ids: list[int]) -> DataFrame:
        if not change_ids:
            return snapshot_df
        return self._merge(snapshot_df, self._changes.read_numbered(change_ids)).select(
            *snapshot_df.columns
        )

    def _live_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest full snapshot, if any, and of the changes since."""
        full = self._full.numbers()[-1:]
        snapshot_id = max(full, default=-1)
        return full, [
            batch_id for batch_id in self._changes.numbers() if batch_id > snapshot_id
        ]


class UpsertTable(MergeOnReadTable):
    """A table that supports upserts by key. Rows with a null key are never replaced.

    Set ``skewed`` if a single key, including null, can account for a large share of the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        skewed: bool = False,
        compact_after: int = COMPACT_AFTER,
    ) -> None:
        change_schema = StructType([*schema, StructField(_REMOVED, BooleanType())])
        super().__init__(spark, path, schema, change_schema, compact_after)
        self._keys, self._skewed = list(keys), skewed

    def hot_keys(self) -> HotKeys:
        """Find hot keys by sampling the snapshot and pending changes without merging them."""
        full, change_ids = self._live_batches()
        upserts_df = (
            self._changes.read(change_ids).filter(~F.col(_REMOVED)).drop(_REMOVED)
        )
        return find_hot_keys(self._full.read(full).union(upserts_df), self._keys)

    def read_thinned(
        self, snapshot_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the table, applying ``snapshot_filter`` to the snapshot before merging changes."""
        full, change_ids = self._live_batches()
        return self._changed(snapshot_filter(self._full.read(full)), change_ids)

    def upsert(self, rows: DataFrame, is_removal: Column | None = None) -> None:
        """Insert the given rows, replacing all existing rows with the same key.

        Rows matching ``is_removal`` are tombstones: they delete existing rows but aren't inserted.
        """
        changes_df = rows.withColumn(
            _REMOVED, F.lit(False) if is_removal is None else is_removal
        )
        if self.next_number() == 0:
            self.overwrite(changes_df.filter(~F.col(_REMOVED)))
        else:
            self._append(changes_df)

    def _merge(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        upserts_df = changes_df.filter(~F.col(_REMOVED))
        combined_df = snapshot_df.unionByName(upserts_df, allowMissingColumns=True)
        latest_batch_df = changes_df.groupBy(*self._keys).agg(
            F.max(BATCH_NO).alias("_newest")
        )
        hot_keys = None if self._skewed else NO_HOT_KEYS
        joined_df = salted_join(
            combined_df,
            latest_batch_df,
            self._keys,
            "left",
            hot=hot_keys,
            spread_by=snapshot_df.columns,
        )
        return joined_df.filter(
            F.isnull("_newest") | (F.col(BATCH_NO) == F.col("_newest"))
        )


class LatestRecordTable(MergeOnReadTable):
    """A table that keeps the latest record per key: the one with the highest ``order`` values."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
        compact_after: int = COMPACT_AFTER,
    ) -> None:
        super().__init__(spark, path, schema, schema, compact_after)
        self._columns = schema.names
        self._keys = keys
        self._order = order

    def offer(self, rows: DataFrame) -> None:
        """Write the latest record per key. Safe for replayed and out-of-order rows."""
        write_batch = self._append if self.next_number() else self.overwrite
        write_batch(self._latest(rows))

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows.select(*self._columns), self._keys, self._order)

    def _merge(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return self._latest(snapshot_df.unionByName(changes_df.drop(BATCH_NO)))
