"""Current and point-in-time credit records for borrowers."""

from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import nan_to_null
from creditloom.operators import day_sets
from creditloom.operators.hot_keys import NO_HOT_KEYS, find_hot_keys
from creditloom.operators.ordered import SlicedWindow, max_aggregate
from creditloom.operators.skew import salted_join
from creditloom.schemas import (
    CREDIT_COLUMNS,
    CREDIT_UPDATES,
    LONG,
    TEXT,
    TIME,
    schema_of,
)
from creditloom.servicing.feed import REPORT_ORDER
from creditloom.sources.incremental import COMPACT_AFTER, MergeOnReadTable
from creditloom.sources.lake import Lake
from creditloom.sources.scratch import stage_as_parquet

# Each field is a struct that starts with its report's time and ID, so the maximum struct is the
# latest. Values from the defaulter file have nulls for both, so any report overrides them.
_RECORD_SCHEMA = schema_of(
    member_id=TEXT,
    **{
        name: schema_of(
            reported_at=TIME, report_id=LONG, value=CREDIT_UPDATES[name].dataType
        )
        for name in CREDIT_COLUMNS
    },
    reports=LONG,
    last_reported_at=TIME,
)
_AS_OF_REPORT_COLUMNS = (
    "report_id",
    "reported_at",
    "delinq_2yrs",
    "pub_rec",
    "inq_last_6mths",
)


class CreditTable(MergeOnReadTable):
    """A table with one record per member, holding the latest non-null value of each field.

    Applying reports is idempotent and independent of batching and order. Batches since the last
    load are used to deduplicate redeliveries, so they must be retained even after compaction.
    """

    def __init__(self, lake: Lake, compact_after: int = COMPACT_AFTER) -> None:
        path = lake.raw("current_credit")
        super().__init__(
            lake.spark, path, _RECORD_SCHEMA, CREDIT_UPDATES, compact_after
        )

    def read(self) -> DataFrame:
        """Read the current records, including the ``reports`` count and ``last_reported_at``."""
        return (
            super()
            .read()
            .withColumns({name: F.col(name).value for name in CREDIT_COLUMNS})
        )

    def load(self, raw_defaulters: DataFrame) -> None:
        """Overwrite the table from the defaulter file, taking each field's maximum per member."""
        max_values = raw_defaulters.groupBy("member_id").agg(
            *(F.max(nan_to_null(F.col(name))).alias(name) for name in CREDIT_COLUMNS)
        )
        null_columns = {
            name: F.lit(None).cast(CREDIT_UPDATES[name].dataType)
            for name in REPORT_ORDER
        }
        self.overwrite(_reports_to_records(max_values.withColumns(null_columns)))

    def apply(self, reports: DataFrame) -> None:
        """Append reports, deduplicated within the batch and against batches since the last load."""
        self._append(
            self._changes.unseen(reports, "report_id", self._batches_since_load())
        )

    def _merge(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        return get_latest_reported_values(changes, stored)

    def _batches_since_load(self) -> list[int]:
        """Return the change batch numbers since the last load, which leaves a gap in numbering."""
        is_stored = set(self._changes.numbers()).__contains__
        return list(takewhile(is_stored, reversed(range(self.next_number()))))


def get_latest_reported_values(
    reports: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return each member's latest non-null fields as versioned structs, merged with ``existing``.

    If the reports have a day mask (see ``operators.day_sets``), fields are computed for each day.
    """
    records = (
        _reports_to_records(reports)
        if existing is None
        else existing.unionByName(_reports_to_records(reports))
    )
    latest_values = records.groupBy(
        "member_id", *day_sets.day_mask_columns(records)
    ).agg(
        *(F.max(name).alias(name) for name in CREDIT_COLUMNS),
        F.sum("reports").alias("reports"),
        F.max("last_reported_at").alias("last_reported_at"),
    )
    if day_sets.DAY_MASK not in latest_values.columns:
        return latest_values
    fields = {name: F.col(name) for name in CREDIT_COLUMNS}
    return day_sets.running_max_by_day(latest_values, "member_id", **fields)


def apply_credit_updates(raw: DataFrame, latest_values: DataFrame) -> DataFrame:
    """Update each member's raw record with non-null fields from ``get_latest_reported_values``."""
    values = F.struct(*(F.col(name).value.alias(name) for name in CREDIT_COLUMNS))
    updates = latest_values.select(
        "member_id", values.alias("new"), *day_sets.day_mask_columns(latest_values)
    )
    fields = {name: F.coalesce(f"new.{name}", name) for name in CREDIT_COLUMNS}
    return (
        day_sets.left_join_state(raw, updates, "member_id", NO_HOT_KEYS)
        .withColumns(fields)
        .drop("new")
    )


def _reports_to_records(reports: DataFrame) -> DataFrame:
    def to_versioned_field(name: str) -> Column:
        value = nan_to_null(F.col(name))
        return F.when(
            value.isNotNull(), F.struct(*REPORT_ORDER, value.alias("value"))
        ).alias(name)

    return reports.select(
        "member_id",
        *map(to_versioned_field, CREDIT_COLUMNS),
        F.isnotnull("report_id").cast("long").alias("reports"),
        F.col("reported_at").alias("last_reported_at"),
        *day_sets.day_mask_columns(reports),
    )


def join_reports_as_of(
    updates: DataFrame, raw_loans: DataFrame, reports: DataFrame
) -> DataFrame:
    """As-of join each servicing update to its borrower's latest credit report received by then.

    Updates and reports are unioned into one timeline per member, and the latest report is
    forward-filled along it. Each update matches at most one report.
    """
    borrowers = raw_loans.groupBy("loan_id").agg(F.min("member_id").alias("member_id"))
    upserts = updates.filter(~F.col("is_deleted")).select(
        "update_id", "loan_id", "updated_at"
    )
    hot_keys = find_hot_keys(upserts, ["loan_id"])
    member_updates = salted_join(
        upserts.distinct(),
        borrowers,
        ["loan_id"],
        "left",
        hot=hot_keys,
        spread_by=["update_id"],
    )
    # Reports have a null update_id, so they sort before updates with the same timestamp.
    arrivals = reports.distinct().select(
        "member_id",
        F.col("received_at").alias("updated_at"),
        "report_id",
        F.struct(*dict.fromkeys([*REPORT_ORDER, *_AS_OF_REPORT_COLUMNS])).alias(
            "report"
        ),
    )
    timeline = stage_as_parquet(
        member_updates.unionByName(arrivals, allowMissingColumns=True)
    )
    window = SlicedWindow.fit(
        timeline, ["member_id"], ["updated_at", "update_id", "report_id"]
    )
    return (
        window.with_earlier(timeline, known=max_aggregate(F.col("report")))
        .filter(F.isnotnull("update_id"))
        .select(
            *member_updates.columns,
            *(f"known.{name}" for name in _AS_OF_REPORT_COLUMNS),
        )
    )
