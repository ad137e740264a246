"""Alerts for loans whose status worsens.

An in-order update only needs the loan's latest status, which is kept in a table. A late-arriving
update can create or retract a past alert, so every update is also logged with its previous status.
Each batch reads that log only from its oldest late update onward. The log is kept in storage
because, in the state store, a pooled account's entire history would be a single entry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from creditloom.functions.statuses import BEST_TO_WORST
from creditloom.operators.columns import union_datasets
from creditloom.operators.groups import latest_per_key
from creditloom.operators.ordered import SlicedWindow
from creditloom.operators.skew import salted_join
from creditloom.schemas import LONG, TEXT, TIME, schema_of
from creditloom.servicing.feed import UPDATE_ORDER, reported_status
from creditloom.servicing.history import with_previous_status
from creditloom.sources.incremental import (
    BATCH_NO,
    UpsertTable,
    LatestRecordTable,
    CompactingLog,
)
from creditloom.sources.lake import Lake
from creditloom.sources.scratch import Stage, working_tables
from creditloom.streaming.live_table import LiveTable, create_upsert_sink

_ALERTS_SCHEMA = schema_of(
    update_id=LONG, loan_id=TEXT, updated_at=TIME, from_status=TEXT, to_status=TEXT
)
_STATUS_SCHEMA = schema_of(loan_id=TEXT, updated_at=TIME, update_id=LONG, status=TEXT)
_STATUS_LOG_SCHEMA = StructType(
    [*_STATUS_SCHEMA, *schema_of(previous_status=TEXT, is_correction=BooleanType())]
)


def delinquency_alerts(lake: Lake, updates_df: DataFrame) -> LiveTable:
    """Build a live table with one alert per update that worsens its loan's previous status."""
    spark = lake.spark
    path = lake.processed("delinquency_alerts")
    statuses_df = updates_df.select(
        "loan_id", *UPDATE_ORDER, reported_status().alias("status")
    ).filter(F.isnotnull("loan_id") & F.col("status").isin(*BEST_TO_WORST))
    alerts_table = UpsertTable(spark, path, _ALERTS_SCHEMA, ["update_id"])
    latest_status_table = LatestRecordTable(
        spark, f"{path}/latest", _STATUS_SCHEMA, ["loan_id"], UPDATE_ORDER
    )
    status_log = CompactingLog(spark, f"{path}/statuses", _STATUS_LOG_SCHEMA)

    def append_to_log(batch_df: DataFrame, batch_id: int) -> None:
        with working_tables(spark) as stage:
            new_df = stage(status_log.first_deliveries(batch_df, "update_id", batch_id))
            updates_by_role = {"new": new_df}
            if batch_id:
                updates_by_role |= _get_surrounding_updates(
                    new_df,
                    latest_status_table.read(),
                    status_log.numbered_before(batch_id),
                    stage,
                )
            status_log.write(
                _with_previous_status(union_datasets(updates_by_role, "role")), batch_id
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # On replay, the latest statuses may already include this batch, so reuse its logged rows.
        if not status_log.has(batch_id):
            append_to_log(batch_df, batch_id)
        logged_df = status_log.read([batch_id])
        is_worse = (_severity("to_status") > _severity("from_status")).eqNullSafe(True)
        transitions_df = logged_df.withColumnsRenamed(
            {"previous_status": "from_status", "status": "to_status"}
        )
        latest_status_table.offer(logged_df)
        alerts_table.upsert(
            transitions_df.filter(is_worse | F.col("is_correction")),
            is_removal=~is_worse,
        )

    return create_upsert_sink(statuses_df, alerts_table, process_batch)


def _severity(status_column: str) -> Column:
    return F.array_position(F.lit(list(BEST_TO_WORST)), F.col(status_column))


def _get_surrounding_updates(
    new_df: DataFrame, latest_df: DataFrame, logged_df: DataFrame, stage: Stage
) -> dict[str, DataFrame]:
    """Return the history around each loan's earliest new update, keyed by role.

    'before' holds the preceding status, and 'later' holds the logged updates that follow, if any.
    """
    is_later = F.struct(*UPDATE_ORDER) > F.col("earliest")
    earliest_df = new_df.groupBy("loan_id").agg(
        F.min(F.struct(*UPDATE_ORDER)).alias("earliest")
    )
    known_loans_df = stage(
        latest_df.join(earliest_df, "loan_id", "left_semi").join(earliest_df, "loan_id")
    )
    before_df = known_loans_df.filter(~is_later).drop("earliest")
    out_of_order_df = known_loans_df.filter(is_later).select("loan_id", "earliest")
    oldest_micros = out_of_order_df.agg(
        F.unix_micros(F.min("earliest.updated_at"))
    ).first()[0]
    if oldest_micros is None:
        return {"before": before_df}

    recent_df = logged_df.filter(
        F.col("updated_at") >= F.timestamp_micros(F.lit(oldest_micros))
    )
    versions_df = salted_join(
        recent_df, out_of_order_df, ["loan_id"], spread_by=["update_id"]
    ).filter(is_later)
    later_df = stage(latest_per_key(versions_df, ["update_id"], [BATCH_NO]))
    # Reconstruct the preceding status from the first later update, backdated so it sorts first.
    reconstructed_df = later_df.groupBy("loan_id").agg(
        F.timestamp_micros(F.lit(oldest_micros - 1)).alias("updated_at"),
        F.min("update_id").alias("update_id"),
        F.min_by("previous_status", F.struct(*UPDATE_ORDER)).alias("status"),
    )
    return {
        "before": before_df.unionByName(reconstructed_df),
        "later": later_df.select(
            *_STATUS_SCHEMA.names, F.col("previous_status").alias("as_logged")
        ),
    }


def _with_previous_status(df: DataFrame) -> DataFrame:
    """Add ``previous_status``, keeping new updates and any later updates for which it changed."""
    window = SlicedWindow.fit(df, ["loan_id"], UPDATE_ORDER)
    role = F.col("role")
    logged_previous_status = (
        F.col("as_logged") if "as_logged" in df.columns else F.lit(None)
    )
    has_changed = ~F.equal_null("previous_status", logged_previous_status)
    return (
        with_previous_status(df, window)
        .withColumn("is_correction", (role == "later") & has_changed)
        .filter((role == "new") | F.col("is_correction"))
    )
