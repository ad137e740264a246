"""Servicing jobs over a folder of input tables. Jobs write to a scratch lake by default."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.concurrency import map_concurrently
from creditloom.operators.columns import union_datasets
from creditloom.servicing import checks, credit, history, outlook
from creditloom.servicing.archive import FEEDS, FeedArchive
from creditloom.servicing.feed import split_by_arrival_time
from creditloom.servicing.repayments import RepaymentTable
from creditloom.sources.catalog import replace_table
from creditloom.sources.lake import Lake
from creditloom.sources.tables import read_table

_DAILY_FROM = date(2024, 8, 1)


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repayment_updates")


def upsert_repayments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, num_batches: int = 3
) -> DataFrame:
    """Load the raw repayments, then apply the feed's inserts, updates and deletes."""
    table = RepaymentTable(lake or Lake.scratch(spark))
    table.load(read_table(spark, data_dir, "raw_repayments"))
    for batch in split_by_arrival_time(_read_updates(spark, data_dir), num_batches):
        table.apply(batch)
    table.compact()
    return table.read()


def upsert_credit_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, num_batches: int = 3
) -> DataFrame:
    """Load one credit record per borrower, then upsert partial reports field by field."""
    table = credit.CreditTable(lake or Lake.scratch(spark))
    table.load(read_table(spark, data_dir, "raw_defaulters"))
    for batch in split_by_arrival_time(
        read_table(spark, data_dir, "credit_updates"), num_batches
    ):
        table.apply(batch)
    table.compact()
    return table.read()


def loan_status_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write each loan's status history to an SCD Type 2 catalog table."""
    periods = history.status_periods(_read_updates(spark, data_dir))
    return replace_table(lake or Lake.scratch(spark), "loan_status_history", periods)


def credit_history_as_of_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each servicing update to its borrower's latest credit report received by then."""
    return credit.join_reports_as_of(
        _read_updates(spark, data_dir),
        read_table(spark, data_dir, "raw_loans"),
        read_table(spark, data_dir, "credit_updates"),
    )


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month roll rates between loan statuses."""
    return history.roll_rates(_read_updates(spark, data_dir))


def monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal, interest and late fees collected each month from running totals."""
    raw_repayments = read_table(spark, data_dir, "raw_repayments")
    return history.monthly_collections(_read_updates(spark, data_dir), raw_repayments)


def lifetime_charge_off_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-month and lifetime charge-off probability for each loan status."""
    return outlook.charge_off_probabilities(
        history.status_transitions(_read_updates(spark, data_dir))
    )


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports, late arrivals and redeliveries per feed and month."""
    return checks.audit_deliveries(
        {name: read_table(spark, data_dir, name) for name in checks.FEEDS}
    )


def falling_repayment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates where a loan's total received decreases, for the feed provider to review."""
    return checks.find_decreasing_totals(_read_updates(spark, data_dir))


def archive_feeds_by_arrival(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    daily_from: date = _DAILY_FROM,
) -> DataFrame:
    """Archive both feeds by arrival date, compact completed months, and list the segments.

    Segments stay daily from the month of ``daily_from`` on. Use ``FeedArchive`` to replay a feed.
    """
    lake = lake or Lake.scratch(spark)

    def archive_feed(feed: str) -> DataFrame:
        archive = FeedArchive(lake, feed)
        archive.store(read_table(spark, data_dir, feed))
        archive.compact(daily_from)
        return archive.report()

    return union_datasets(map_concurrently(spark, archive_feed, FEEDS), "feed")
