"""Tables maintained incrementally from the servicing feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.repayments import clean_repayments
from creditloom.functions.dates import to_micros, micros_between, utc_date
from creditloom.functions.numbers import sum_amounts
from creditloom.operators.hot_keys import find_hot_keys
from creditloom.operators.skew import two_way_salted_join
from creditloom.schemas import (
    DATE,
    INT,
    LONG,
    MONEY_TOTAL,
    PAYMENT_COLUMNS,
    TEXT,
    TIME,
    schema_of,
)
from creditloom.scoring.scorecard import STANDARD, Scorecard
from creditloom.scoring.scores import payment_points
from creditloom.servicing.feed import LATE_ARRIVAL_THRESHOLD, reported_status
from creditloom.servicing.repayments import deciding_updates
from creditloom.sources.incremental import UpsertTable, CompactingLog
from creditloom.sources.lake import Lake
from creditloom.sources.scratch import cached, stage_as_parquet
from creditloom.streaming.live_table import (
    LiveTable,
    create_log_sink,
    create_upsert_sink,
)

LOAN_TERM_COLUMNS = ("loan_id", "member_id", "monthly_installment", "funded_amount")
_STATE_COLUMNS = ("loan_id", "update_id", "loan_status", *PAYMENT_COLUMNS, "updated_at")
_DAILY_COUNTS_SCHEMA = schema_of(
    update_day=DATE,
    status=TEXT,
    timely_updates=LONG,
    late_updates=LONG,
    timely_payments=MONEY_TOTAL,
)
_POINTS_SCHEMA = schema_of(
    update_id=LONG,
    loan_id=TEXT,
    member_id=TEXT,
    updated_at=TIME,
    last_payment_pts=INT,
    total_payment_pts=INT,
)


def _clean_updates(updates: DataFrame) -> DataFrame:
    return clean_repayments(
        updates.filter(~F.col("is_deleted")).drop("is_deleted", "loan_status")
    )


def build_clean_updates_table(lake: Lake, updates: DataFrame) -> LiveTable:
    """Build a table of cleaned, deduplicated repayment updates, excluding deletes."""
    cleaned = _clean_updates(updates).drop("received_at")
    log = CompactingLog(lake.spark, lake.cleaned("repayment_updates"), cleaned.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log.write(log.first_deliveries(batch, "update_id", batch_id), batch_id)

    return create_log_sink(cleaned, log, write_batch)


def latest_loan_states(lake: Lake, updates: DataFrame) -> LiveTable:
    """Build a table of each loan's latest update, omitting loans whose latest update is a delete.

    Deletes stay in the streaming state as tombstones, so an older update cannot restore a loan.
    """
    latest_updates = deciding_updates(updates.select(*_STATE_COLUMNS, "is_deleted"))
    schema = latest_updates.drop("is_deleted").schema
    table = UpsertTable(
        lake.spark, lake.processed("latest_loan_states"), schema, ["loan_id"]
    )
    return create_upsert_sink(
        latest_updates, table, lambda batch, _: table.upsert(batch, F.col("is_deleted"))
    )


def daily_status_counts(
    lake: Lake, updates: DataFrame, late_after: timedelta = LATE_ARRIVAL_THRESHOLD
) -> LiveTable:
    """Count on-time and late updates per UTC day and status, summing payments of on-time updates.

    Lateness depends only on each row's event and arrival times, so replays give the same counts.
    """
    events = updates.filter(~F.col("is_deleted")).select(
        "update_id",
        "last_pymnt_amnt",
        utc_date("updated_at").alias("update_day"),
        F.coalesce(reported_status(), F.lit("missing")).alias("status"),
        (micros_between("updated_at", "received_at") <= to_micros(late_after)).alias(
            "timely"
        ),
    )
    keys = ["update_day", "status"]
    is_timely = F.col("timely")
    counts = UpsertTable(
        lake.spark, lake.processed("daily_status_counts"), _DAILY_COUNTS_SCHEMA, keys
    )
    log = CompactingLog(lake.spark, f"{counts.path}/counted", events.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_updates = log.write(
            log.first_deliveries(batch, "update_id", batch_id), batch_id
        )
        batch_counts = new_updates.groupBy(*keys).agg(
            F.count_if(is_timely).alias("timely_updates"),
            F.count_if(~is_timely).alias("late_updates"),
            F.sum(F.when(is_timely, F.col("last_pymnt_amnt"))).alias("timely_payments"),
        )
        combined_counts = (
            counts.read()
            .join(batch_counts, keys, "left_semi")
            .unionByName(batch_counts)
        )
        counts.upsert(
            combined_counts.groupBy(*keys).agg(
                F.sum("timely_updates").alias("timely_updates"),
                F.sum("late_updates").alias("late_updates"),
                sum_amounts("timely_payments").alias("timely_payments"),
            )
        )

    return create_upsert_sink(events, counts, write_batch)


def update_payment_points(
    lake: Lake, updates: DataFrame, loans: DataFrame, scorecard: Scorecard = STANDARD
) -> LiveTable:
    """Join cleaned updates to the cleaned ``loans`` on loan ID and compute payment points per match.

    ``loans`` is snapshotted at call time. Hot keys in the updates are detected per micro-batch.
    """
    terms = stage_as_parquet(loans.select(*LOAN_TERM_COLUMNS))
    term_hot_keys = find_hot_keys(terms, ["loan_id"])
    points = payment_points(scorecard)
    payments = _clean_updates(updates).select(
        "update_id",
        "loan_id",
        "updated_at",
        "last_payment_amount",
        "total_payment_received",
    )
    log = CompactingLog(
        lake.spark, lake.processed("update_payment_points"), _POINTS_SCHEMA
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(log.first_deliveries(batch, "update_id", batch_id)) as new_updates:
            update_hot_keys = find_hot_keys(new_updates, ["loan_id"])
            joined = two_way_salted_join(
                terms, new_updates, ["loan_id"], term_hot_keys, update_hot_keys
            )
            log.write(joined.withColumns(points), batch_id)

    return create_log_sink(payments, log, write_batch)
