"""Streaming jobs over a directory of input tables. Output goes to a temporary lake by default.

Each job processes new files incrementally and returns its output table. If ``every`` is set to a
trigger interval such as '1 minute', the job keeps polling for new files until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.cleaning.datasets import MEMBER_DATASETS, clean
from creditloom.quality.exclusions import exclude_members
from creditloom.quality.repeated_members import bad_members
from creditloom.scoring.scorecard import Scorecard
from creditloom.sources.lake import Lake
from creditloom.sources.tables import create_entity_loader, read_table, stream_table
from creditloom.streaming import alerts, credit_warnings, extract, repayments, spells


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "repayment_updates")


def stream_extract_scores(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score loans from incoming CSV lines and quarantine malformed lines."""
    lines = stream_table(spark, data_dir, "extract_lines")
    scorecard = Scorecard.from_session(spark)
    return extract.delivered_scores(lake or Lake.scratch(spark), lines, scorecard).run(
        every
    )


def stream_repeated_members(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the list of duplicate borrower keys as extract rows arrive."""
    extract_df = stream_table(spark, data_dir, "loan_extract")
    return extract.repeated_members(lake or Lake.scratch(spark), extract_df).run(every)


def stream_clean_repayments(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean the servicing feed, deduplicate redelivered updates and write the result to Parquet."""
    lake = lake or Lake.scratch(spark)
    return repayments.build_clean_updates_table(
        lake, _read_update_stream(spark, data_dir)
    ).run(every)


def stream_latest_loan_state(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of each loan's latest status and totals."""
    lake = lake or Lake.scratch(spark)
    return repayments.latest_loan_states(
        lake, _read_update_stream(spark, data_dir)
    ).run(every)


def stream_daily_status_counts(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count servicing updates per day and status, counting those over a week late separately."""
    lake = lake or Lake.scratch(spark)
    return repayments.daily_status_counts(
        lake, _read_update_stream(spark, data_dir)
    ).run(every)


def stream_payment_points(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute payment-history points per update, excluding loans with duplicate borrower keys."""
    lake = lake or Lake.scratch(spark)
    scorecard = Scorecard.from_session(spark)
    cleaned = clean(create_entity_loader(spark, data_dir), ["loans", *MEMBER_DATASETS])
    loans = exclude_members(
        cleaned["loans"].select(*repayments.LOAN_TERM_COLUMNS), bad_members(cleaned)
    )
    return repayments.update_payment_points(
        lake, _read_update_stream(spark, data_dir), loans, scorecard
    ).run(every)


def stream_delinquency_alerts(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise an alert when a loan's status worsens, and correct alerts when late updates arrive."""
    lake = lake or Lake.scratch(spark)
    return alerts.delinquency_alerts(lake, _read_update_stream(spark, data_dir)).run(
        every
    )


def stream_reporting_spells(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each loan's updates with a maximum gap of 45 days to identify reporting lapses."""
    lake = lake or Lake.scratch(spark)
    return spells.reporting_spells(lake, _read_update_stream(spark, data_dir)).run(
        every
    )


def stream_late_after_credit_warning(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join loans reported as late to credit reports of delinquency from the preceding 30 days."""
    matches = credit_warnings.late_after_warning(
        lake or Lake.scratch(spark),
        _read_update_stream(spark, data_dir),
        stream_table(spark, data_dir, "credit_updates"),
        read_table(spark, data_dir, "raw_loans"),
    )
    return matches.run(every)
