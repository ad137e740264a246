"""Portfolio report entry points that read from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.dates import EXTRACT_DATE
from creditloom.portfolio import book_reports, cash_flows, extract_reports, sketches
from creditloom.sources.lake import Lake
from creditloom.sources.tables import create_entity_loader, read_table


def _read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_extract")


def loan_repayment_summary(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return each loan's outstanding principal, share paid, installments due and arrears."""
    load_entity = create_entity_loader(spark, data_dir)
    return book_reports.repayment_summary(
        load_entity("loans"), load_entity("repayments"), as_of
    )


def portfolio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned loans by state, grade and purpose, with all subtotals and a grand total."""
    return book_reports.build_loan_cube(create_entity_loader(spark, data_dir))


def borrower_earlier_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each loan, the amount and recency of prior loans with the same borrower key."""
    return book_reports.earlier_loans(read_table(spark, data_dir, "raw_loans"))


def monthly_originations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly loan originations with a running total and year-over-year growth."""
    return extract_reports.monthly_originations(_read_extract(spark, data_dir))


def vintage_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative charge-offs and principal losses by issue year and loan age."""
    return extract_reports.vintage_loss_curves(_read_extract(spark, data_dir))


def charge_off_incidence_by_grade(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Estimate charge-off probability by grade and loan age, treating active loans as censored."""
    return extract_reports.charge_off_incidence(_read_extract(spark, data_dir), as_of)


def top_exposures_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten borrowers by outstanding principal in each state."""
    return extract_reports.top_exposures(_read_extract(spark, data_dir))


def amortization_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project monthly interest and principal payments on current loans through payoff."""
    return cash_flows.projected_cash_flows(_read_extract(spark, data_dir))


def implied_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for each loan's implied annual rate from its amount, term and installment."""
    return cash_flows.implied_rates(_read_extract(spark, data_dir))


def approx_distinct_borrowers(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store HLL sketches by issue year, then estimate yearly and cumulative distinct borrowers."""
    lake = lake or Lake.scratch(spark)
    yearly_sketches = sketches.store_borrower_sketches(
        lake, _read_extract(spark, data_dir)
    )
    return sketches.estimate_borrowers_by_year(yearly_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of income, credit limit, funded amount and rate for each lender grade."""
    return sketches.amount_quantiles(_read_extract(spark, data_dir))


def approx_frequent_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for job titles that appear on at least 0.5% of loans with a title."""
    return sketches.frequent_job_titles(_read_extract(spark, data_dir))
