"""Apply the servicing CDC feed to repayments and loan statuses.

Every update carries a loan's full state, so only the latest one matters. If the updates have a day
mask (see ``operators.day_sets``), results are computed for each day in the mask.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.operators import day_sets
from creditloom.operators.columns import as_utc
from creditloom.operators.groups import latest_per_key
from creditloom.operators.hot_keys import HotKeys
from creditloom.operators.skew import salted_join
from creditloom.schemas import RAW_REPAYMENTS, REPAYMENT_UPDATES
from creditloom.servicing.feed import UPDATE_ORDER
from creditloom.sources.incremental import (
    COMPACT_AFTER,
    MergeOnReadTable,
    LatestRecordTable,
)
from creditloom.sources.lake import Lake

_CDC_FIELDS = [REPAYMENT_UPDATES[name] for name in (*UPDATE_ORDER, "is_deleted")]
_SCHEMA = StructType([*RAW_REPAYMENTS, *_CDC_FIELDS])


def deciding_updates(updates: DataFrame) -> DataFrame:
    """Return each loan's latest update, which may be a deletion. Supports streaming DataFrames."""
    keys = ["loan_id", *day_sets.day_mask_columns(updates)]
    latest = latest_per_key(updates.filter(F.isnotnull("loan_id")), keys, UPDATE_ORDER)
    if day_sets.DAY_MASK not in keys:
        return latest
    record = F.struct(*UPDATE_ORDER, *latest.drop(*keys, *UPDATE_ORDER).columns)
    return day_sets.running_max_by_day(latest, "loan_id", latest=record).select(
        *keys, "latest.*"
    )


def apply_repayment_updates(
    raw: DataFrame, latest_updates: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace all raw repayment rows of each updated loan with its latest update, or delete them."""
    unchanged = day_sets.anti_join_state(
        raw, latest_updates, "loan_id", hot_keys, ["total_pymnt"]
    )
    columns = [*RAW_REPAYMENTS.names, *day_sets.day_mask_columns(latest_updates)]
    return unchanged.unionByName(
        latest_updates.filter(~F.col("is_deleted")).select(*columns)
    )


def apply_loan_status_updates(
    raw: DataFrame, latest_updates: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Set each raw loan's status from its latest update, if that update has a status."""
    statuses = latest_updates.filter(~F.col("is_deleted")).select(
        "loan_id",
        F.col("loan_status").alias("new_status"),
        *day_sets.day_mask_columns(latest_updates)
    )
    return (
        day_sets.left_join_state(
            raw, day_sets.merge_day_masks(statuses), "loan_id", hot_keys, ["member_id"]
        )
        .withColumn("loan_status", F.coalesce("new_status", "loan_status"))
        .drop("new_status")
    )


class LatestUpdateStore(LatestRecordTable):
    """A table of each loan's latest update, so that daily jobs only process new arrivals.

    Assumes the feed is appended in ``received_at`` order. Only redeliveries may be out of order.
    """

    def __init__(self, lake: Lake) -> None:
        path = lake.processed("deciding_updates")
        super().__init__(lake.spark, path, REPAYMENT_UPDATES, ["loan_id"], UPDATE_ORDER)

    def catch_up(self, updates: DataFrame, before: datetime | None = None) -> DataFrame:
        """Update the store and return each loan's latest update received ``before`` an optional time.

        The feed is read incrementally from the stored high-water mark. If the store is already past
        the cutoff, loans whose stored update is too recent are recomputed from the feed.
        """
        received_at = F.col("received_at")
        before_cutoff = F.lit(True) if before is None else received_at < as_utc(before)
        high_water_mark, all_before_cutoff = (
            self._unmerged().agg(F.max(received_at), F.every(before_cutoff)).toArrow()
        )
        if all_before_cutoff[0].as_py() is False:
            replay_ids = self.read().filter(~before_cutoff).select("loan_id")
            replay_updates = salted_join(
                updates.filter(before_cutoff), replay_ids, ["loan_id"], "left_semi"
            )
            return (
                self.read()
                .filter(before_cutoff)
                .unionByName(self._latest(replay_updates))
            )
        is_new = (
            F.lit(True)
            if high_water_mark.null_count
            else received_at >= high_water_mark[0].as_py()
        )
        self.offer(updates.filter(before_cutoff & is_new & F.isnotnull("loan_id")))
        return self.read()

    def _unmerged(self) -> DataFrame:
        snapshot_batches, change_batches = self._live_batches()
        return self._full.read(snapshot_batches).union(
            self._changes.read(change_batches)
        )


class RepaymentTable(MergeOnReadTable):
    """A raw repayments table with idempotent, order-independent batch upserts.

    Deleted loans are kept as tombstones, so that an older update can't restore them.
    """

    def __init__(self, lake: Lake, compact_after: int = COMPACT_AFTER) -> None:
        path = lake.raw("current_repayments")
        super().__init__(lake.spark, path, _SCHEMA, _SCHEMA, compact_after)

    def read(self) -> DataFrame:
        """Read the current repayments, each with its source ``update_id``, if any."""
        df = super().read()
        return df.filter(~F.col("is_deleted").eqNullSafe(True)).drop(
            "updated_at", "is_deleted"
        )

    def load(self, raw_repayments: DataFrame) -> None:
        """Overwrite the table with a full snapshot of repayments."""
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in _CDC_FIELDS
        }
        self.overwrite(raw_repayments.withColumns(null_columns))

    def apply(self, updates: DataFrame) -> None:
        """Append each loan's latest update in the batch. Newer stored updates take precedence."""
        self._append(deciding_updates(updates.select(*_SCHEMA.names)))

    def _merge(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        is_from_load = F.isnull("update_id")
        changed_ids = changes.select("loan_id")
        unchanged = salted_join(
            stored.filter(is_from_load),
            changed_ids,
            ["loan_id"],
            "left_anti",
            spread_by=["total_pymnt"],
        )
        versions = stored.filter(~is_from_load).unionByName(
            changes.select(*_SCHEMA.names)
        )
        return unchanged.unionByName(deciding_updates(versions))
