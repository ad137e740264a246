"""Loan reports built from the wide extract."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.dates import parse_month, calendar_months_between
from creditloom.functions.keys import member_key
from creditloom.functions.numbers import clip_lower, sum_amounts, safe_divide
from creditloom.functions.statuses import (
    CHARGED_OFF,
    charge_off_outcome,
    status_contains,
)
from creditloom.functions.text import trim_to_null
from creditloom.schemas import MONEY_TOTAL


def monthly_originations(extract: DataFrame) -> DataFrame:
    """Compute monthly loan counts, funding and cumulative funding, zero-filling missing months.

    ``funded_vs_prior_year`` is the ratio of a month's funding to that of twelve months earlier.
    """
    originations = (
        extract.filter(F.isnotnull("funded_amnt"))
        .groupBy("issue_d")
        .agg(F.count("*").alias("loans"), F.sum("funded_amnt").alias("funded"))
        .withColumn("month", parse_month(F.col("issue_d")))
        .filter(F.isnotnull("month"))
    )
    # There is now one row per calendar month, so unpartitioned windows are safe.
    fill_end = F.coalesce(
        F.add_months(F.lead("month").over(Window.orderBy("month")), -1), "month"
    )
    calendar = originations.withColumn("until", fill_end).withColumn(
        "issue_month",
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))),
    )
    has_loans = F.col("issue_month") == F.col("month")
    monthly_totals = calendar.select(
        "issue_month",
        F.when(has_loans, F.col("loans")).otherwise(0).alias("loans"),
        F.when(has_loans, F.col("funded"))
        .otherwise(0)
        .cast(MONEY_TOTAL)
        .alias("funded_total"),
    )
    funded = F.col("funded_total")
    month_window = Window.orderBy("issue_month")
    return monthly_totals.withColumns(
        {
            "funded_to_date": F.sum(funded).over(month_window).cast(MONEY_TOTAL),
            "funded_vs_prior_year": safe_divide(
                funded, F.lag(funded, 12).over(month_window)
            ),
        }
    )


def vintage_loss_curves(extract: DataFrame) -> DataFrame:
    """Compute charge-offs and cumulative loss rates by issue year and loan age at last payment."""
    funded = F.col("funded_amnt")
    issue_month = F.col("issue_month")
    age = calendar_months_between(issue_month, parse_month(F.col("last_pymnt_d")))
    # Loans that are not charged off get a null age and count only toward the vintage totals.
    months_on_book = F.when(status_contains(CHARGED_OFF), F.greatest(age, F.lit(0)))
    totals_by_age = (
        extract.withColumn("issue_month", parse_month(F.col("issue_d")))
        .filter((funded > 0) & issue_month.isNotNull())
        .groupBy(
            F.year(issue_month).alias("issue_year"),
            months_on_book.alias("months_on_book"),
        )
        .agg(
            F.count("*").alias("loans"),
            F.sum(funded).alias("funded"),
            sum_amounts(clip_lower(funded - F.zeroifnull("total_rec_prncp"), 0)).alias(
                "unpaid"
            ),
        )
    )
    vintage_window = Window.partitionBy("issue_year")
    running_window = vintage_window.orderBy(F.asc_nulls_last("months_on_book"))
    return totals_by_age.select(
        "issue_year",
        "months_on_book",
        F.col("loans").alias("charged_off"),
        F.col("unpaid").alias("lost_principal"),
        safe_divide(
            F.sum("loans").over(running_window), F.sum("loans").over(vintage_window)
        ).alias("cumulative_rate"),
        safe_divide(
            F.sum("unpaid").over(running_window), F.sum("funded").over(vintage_window)
        ).alias("cumulative_loss_share"),
    ).filter(F.isnotnull("months_on_book"))


def charge_off_incidence(extract: DataFrame, as_of: date) -> DataFrame:
    """Estimate the cumulative incidence of charge-off by lender grade and loan age in months.

    Uses the Aalen-Johansen estimator. Active loans are right-censored at ``as_of``, whereas a naive
    rate would assume they never default. Payoff is treated as a competing risk. A closed loan's age
    is measured at its last payment.
    """
    outcome = charge_off_outcome()
    issue_month = F.col("issue_month")
    end_date = F.when(outcome.isNull(), F.lit(as_of)).otherwise(
        parse_month(F.col("last_pymnt_d"))
    )
    age = F.greatest(calendar_months_between(issue_month, end_date), F.lit(0))
    counts_by_age = (
        extract.withColumn("issue_month", parse_month(F.col("issue_d")))
        .filter(issue_month.isNotNull())
        .groupBy(trim_to_null("grade").alias("grade"), age.alias("months_on_book"))
        .agg(
            F.count("*").alias("loans"),
            F.count_if(outcome == 1).alias("charged_off"),
            F.count_if(outcome == 0).alias("paid_off"),
        )
    )
    # After aggregation the windows have one row per month, however many loans a grade has.
    age_window = Window.partitionBy("grade").orderBy("months_on_book")
    at_risk = F.sum("loans").over(
        Window.partitionBy("grade").orderBy(F.desc("months_on_book"))
    )
    survival_rate = 1 - (F.col("charged_off") + F.col("paid_off")) / F.col("at_risk")
    prior_survival = F.product(survival_rate).over(
        age_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    incidence_increment = (
        F.coalesce(prior_survival, F.lit(1.0)) * F.col("charged_off") / F.col("at_risk")
    )
    return (
        counts_by_age.withColumn("at_risk", at_risk)
        .withColumn("failing_now", incidence_increment)
        .withColumn("incidence", F.sum("failing_now").over(age_window))
        .select(
            "grade", "months_on_book", "at_risk", "charged_off", "paid_off", "incidence"
        )
    )


def top_exposures(extract: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` borrowers in each state by outstanding principal on active loans."""
    outstanding = F.col("funded_amnt") - F.col("total_rec_prncp")
    active_loans = extract.filter(
        (outstanding > 0) & charge_off_outcome().isNull() & F.isnotnull("addr_state")
    )
    exposures = active_loans.groupBy("addr_state", member_key().alias("member_id")).agg(
        F.count("*").alias("loans"), sum_amounts(outstanding).alias("outstanding")
    )
    # Spark pushes the row_number limit down into each task before shuffling by state.
    rank_window = Window.partitionBy("addr_state").orderBy(
        F.desc("outstanding"), "member_id"
    )
    top_members = exposures.withColumn(
        "exposure_rank", F.row_number().over(rank_window)
    ).filter(F.col("exposure_rank") <= top_n)
    state_totals = active_loans.groupBy("addr_state").agg(
        F.sum(outstanding).alias("state_total")
    )
    return top_members.join(state_totals, "addr_state").select(
        "addr_state",
        "exposure_rank",
        "member_id",
        "loans",
        "outstanding",
        safe_divide(F.col("outstanding"), F.col("state_total")).alias("state_share"),
    )
