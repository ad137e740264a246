"""Sessionization of each loan's servicing updates into spells (periods of continuous reporting)."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.dates import to_micros, micros_between, period_number
from creditloom.operators.columns import union_datasets
from creditloom.schemas import LONG, TEXT, TIME, schema_of
from creditloom.sources.incremental import UpsertTable, CompactingLog
from creditloom.sources.lake import Lake
from creditloom.streaming.live_table import LiveTable, create_upsert_sink

_SPELLS_SCHEMA = schema_of(
    loan_id=TEXT, first_update_at=TIME, last_update_at=TIME, updates=LONG
)
_KEY_COLUMNS = ("loan_id", "first_update_at")


def reporting_spells(
    lake: Lake, updates: DataFrame, max_gap: timedelta = timedelta(days=45)
) -> LiveTable:
    """Build a table with one row per spell, a run of a loan's updates at most ``max_gap`` apart.

    Spark's session windows emit a session only after the watermark has finalized it. Instead, each
    micro-batch is merged with the stored spells within ``max_gap`` of its time range, so a late
    update can still merge two spells. Spells that ended earlier are not read.
    """
    reports = updates.select("loan_id", "update_id", "updated_at").dropna()
    spells = UpsertTable(
        lake.spark, lake.processed("reporting_spells"), _SPELLS_SCHEMA, _KEY_COLUMNS
    )
    log = CompactingLog(lake.spark, f"{spells.path}/counted", reports.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_updates = log.write(
            log.first_deliveries(batch, "update_id", batch_id), batch_id
        )
        partial_spells = _fragments(new_updates, max_gap)
        candidates = spells.read().filter(_is_within_gap(new_updates, max_gap))
        existing = candidates.join(partial_spells, "loan_id", "left_semi")
        changes = {
            "old": existing,
            "new": _merge_spells(existing.unionByName(partial_spells), max_gap),
        }
        spells.upsert(
            union_datasets(changes, "kind"), is_removal=F.col("kind") == "old"
        )

    return create_upsert_sink(reports, spells, write_batch)


def _is_within_gap(updates: DataFrame, max_gap: timedelta) -> Column:
    """Return a predicate matching spells within ``max_gap`` of the updates' time range."""
    event_micros = F.unix_micros("updated_at")
    gap_micros = to_micros(max_gap)
    bounds = updates.agg(
        F.min(event_micros) - gap_micros, F.max(event_micros) + gap_micros
    ).first()
    lower_bound, upper_bound = (F.timestamp_micros(F.lit(bound)) for bound in bounds)
    return (F.col("last_update_at") >= lower_bound) & (
        F.col("first_update_at") <= upper_bound
    )


def _fragments(updates: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate updates into partial spells, using time buckets of length ``max_gap``.

    A loan's updates in one bucket always belong to the same spell. This reduces even a hot key to
    a few rows per year.
    """
    return (
        updates.groupBy("loan_id", period_number("updated_at", max_gap).alias("period"))
        .agg(
            F.min("updated_at").alias("first_update_at"),
            F.max("updated_at").alias("last_update_at"),
            F.count("*").alias("updates"),
        )
        .drop("period")
    )


def _merge_spells(partial_spells: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge partial spells that overlap or are at most ``max_gap`` apart."""
    loan_window = Window.partitionBy("loan_id").orderBy("first_update_at")
    prev_max_end = F.max("last_update_at").over(
        loan_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = micros_between(prev_max_end, "first_update_at") > to_micros(max_gap)
    return (
        partial_spells.withColumn("follows_lapse", exceeds_gap)
        .withColumn("spell_no", F.count_if("follows_lapse").over(loan_window))
        .groupBy("loan_id", "spell_no")
        .agg(
            F.min("first_update_at").alias("first_update_at"),
            F.max("last_update_at").alias("last_update_at"),
            F.sum("updates").alias("updates"),
        )
    )
