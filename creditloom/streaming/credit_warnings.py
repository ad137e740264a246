"""Join loan updates to credit reports to find loans overdue soon after a borrower's credit warning.

Either side of a match can arrive arbitrarily late, so both are persisted in logs. Each batch is
joined only with the time range it can match, and hot loan keys are salted, which a stateful
stream-stream join would not allow.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.functions.dates import to_micros, micros_between, period_number
from creditloom.functions.numbers import nan_to_null
from creditloom.functions.statuses import status_contains
from creditloom.operators.hot_keys import find_hot_keys
from creditloom.operators.skew import salted_join, two_way_salted_join
from creditloom.schemas import LONG, TEXT, TIME, schema_of
from creditloom.sources.incremental import BatchLog, CompactingLog
from creditloom.sources.lake import Lake
from creditloom.sources.scratch import cached, stage_as_parquet
from creditloom.streaming.live_table import LiveTable, create_log_sink

_OVERDUE_SCHEMA = schema_of(
    loan_id=TEXT, period=LONG, update_id=LONG, loan_status=TEXT, updated_at=TIME
)
_WARNINGS_SCHEMA = schema_of(
    loan_id=TEXT, period=LONG, report_id=LONG, member_id=TEXT, reported_at=TIME
)
_MATCHES_SCHEMA = schema_of(
    update_id=LONG,
    report_id=LONG,
    loan_id=TEXT,
    member_id=TEXT,
    loan_status=TEXT,
    updated_at=TIME,
    reported_at=TIME,
)
_JOIN_KEYS = ["loan_id", "period"]


def late_after_warning(
    lake: Lake,
    updates_df: DataFrame,
    reports_df: DataFrame,
    raw_loans_df: DataFrame,
    max_delay: timedelta = timedelta(days=30),
) -> LiveTable:
    """Match each overdue update to the delinquency reports made up to ``max_delay`` before it.

    Only members with a single loan are included, since only their reports map to a specific loan.
    """
    spark = lake.spark
    member_loans_df = stage_as_parquet(_get_single_loan_members(raw_loans_df))
    match_log = BatchLog(spark, lake.processed("late_after_warning"), _MATCHES_SCHEMA)
    overdue_log = CompactingLog(spark, f"{match_log.path}/_overdue", _OVERDUE_SCHEMA)
    warning_log = CompactingLog(spark, f"{match_log.path}/_warnings", _WARNINGS_SCHEMA)

    def write_overdue(batch_df: DataFrame, batch_id: int) -> DataFrame:
        overdue_df = batch_df.filter(F.isnotnull("update_id"))
        return overdue_log.write(
            overdue_log.first_deliveries(overdue_df, "update_id", batch_id), batch_id
        )

    def write_warnings(batch_df: DataFrame, batch_id: int) -> DataFrame:
        warnings_df = batch_df.filter(F.isnotnull("report_id")).drop("loan_id")
        new_warnings_df = warning_log.first_deliveries(
            warnings_df, "report_id", batch_id
        )
        hot_keys = find_hot_keys(warnings_df, ["member_id"])
        loan_warnings_df = salted_join(
            new_warnings_df,
            member_loans_df,
            ["member_id"],
            hot=hot_keys,
            spread_by=["report_id"],
        )
        return warning_log.write(loan_warnings_df, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_explode_periods(batch_df, max_delay)) as events_df:
            min_period, max_period = events_df.agg(
                F.min("period"), F.max("period")
            ).first()
            new_overdue_df, new_warnings_df = run_concurrently(
                spark,
                lambda: write_overdue(events_df, batch_id),
                lambda: write_warnings(events_df, batch_id),
            )
        in_period_range = F.col("period").between(min_period, max_period)
        old_overdue_df = overdue_log.read_before(batch_id).filter(in_period_range)
        all_warnings_df = warning_log.read_before(batch_id + 1).filter(in_period_range)
        pairs_df = _join_overdue_to_warnings(
            new_overdue_df, all_warnings_df
        ).unionByName(_join_overdue_to_warnings(old_overdue_df, new_warnings_df))
        delay_micros = micros_between("reported_at", "updated_at")
        match_log.write(
            pairs_df.filter(delay_micros.between(0, to_micros(max_delay))), batch_id
        )

    return create_log_sink(
        _union_events(updates_df, reports_df), match_log, process_batch
    )


def _get_single_loan_members(raw_loans_df: DataFrame) -> DataFrame:
    return (
        raw_loans_df.groupBy("member_id")
        .agg(F.max("loan_id").alias("loan_id"), F.count("*").alias("loans"))
        .filter((F.col("loans") == 1) & F.isnotnull("loan_id"))
        .drop("loans")
    )


def _union_events(updates_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Union overdue updates and credit warnings into a single stream."""
    overdue_df = updates_df.filter(
        ~F.col("is_deleted") & status_contains("late")
    ).select("update_id", "loan_id", "loan_status", "updated_at")
    warnings_df = reports_df.filter(nan_to_null(F.col("delinq_2yrs")) >= 1).select(
        "report_id", "member_id", "reported_at"
    )
    return overdue_df.unionByName(warnings_df, allowMissingColumns=True)


def _explode_periods(events_df: DataFrame, max_delay: timedelta) -> DataFrame:
    """Explode each event into one row per ``period`` in which it can match.

    Periods are ``max_delay`` long, so a warning can match in its own period and the next.
    """
    event_period = period_number(F.coalesce("updated_at", "reported_at"), max_delay)
    last_period = event_period + F.isnotnull("report_id").cast("int")
    return events_df.withColumn(
        "period", F.explode(F.sequence(event_period, last_period))
    )


def _join_overdue_to_warnings(
    overdue_df: DataFrame, warnings_df: DataFrame
) -> DataFrame:
    hot_keys = run_concurrently(
        overdue_df.sparkSession,
        lambda: find_hot_keys(overdue_df, _JOIN_KEYS),
        lambda: find_hot_keys(warnings_df, _JOIN_KEYS),
    )
    return two_way_salted_join(overdue_df, warnings_df, _JOIN_KEYS, *hot_keys)
