"""Loan and borrower reports for the loan book."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.cleaning.datasets import LOAN_BOOK_DATASETS, clean
from creditloom.cleaning.loans import clean_loans
from creditloom.cleaning.repayments import clean_repayments
from creditloom.functions.dates import parse_month, calendar_months_between
from creditloom.functions.numbers import clip_lower, clip_upper, safe_divide
from creditloom.operators.skew import salted_join, two_way_salted_join
from creditloom.publishing.consolidated import consolidate
from creditloom.quality.book_skew import BookSkew
from creditloom.schemas import MONEY_TOTAL
from creditloom.sources.tables import EntityLoader


def repayment_summary(
    raw_loans: DataFrame, raw_repayments: DataFrame, as_of: date
) -> DataFrame:
    """Compute outstanding principal, share paid and arrears per cleaned loan-repayment pair."""
    skew = BookSkew.of(raw_loans, raw_repayments)
    loan_repayments = two_way_salted_join(
        clean_loans(raw_loans).drop(
            "loan_amount", "loan_status", "loan_purpose", "loan_title"
        ),
        clean_repayments(raw_repayments).select(
            "loan_id", "total_principal_received", "total_payment_received"
        ),
        ["loan_id"],
        skew.ids_in_loans,
        skew.ids_in_repayments,
    )
    funded = F.col("funded_amount")
    received = F.col("total_payment_received")
    age = calendar_months_between(parse_month(F.col("issue_date")), F.lit(as_of))
    with_metrics = loan_repayments.withColumns(
        {
            "outstanding_principal": clip_lower(
                funded - F.col("total_principal_received"), 0
            ),
            "paid_share": safe_divide(received, funded),
            "installments_due": clip_upper(
                clip_lower(age, 0), F.col("loan_term_years") * 12
            ),
        }
    )
    shortfall = clip_lower(
        F.col("installments_due") * F.col("monthly_installment") - received, 0
    )
    arrears = F.when(F.col("outstanding_principal") == 0, 0).otherwise(shortfall)
    return with_metrics.select(
        "loan_id",
        "member_id",
        "outstanding_principal",
        "paid_share",
        "installments_due",
        arrears.cast(MONEY_TOTAL).alias("arrears"),
    )


def build_loan_cube(load_raw: EntityLoader) -> DataFrame:
    """Aggregate the consolidated loans into a cube over state, grade and purpose.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: state (4), grade (2) and purpose (1).

    A member has one state and one grade, so distinct borrower counts are additive across those two
    dimensions, but not across purposes. Members are therefore shuffled for two grouping sets
    instead of all eight.
    """
    loans = consolidate(
        clean(load_raw, LOAN_BOOK_DATASETS),
        BookSkew.of(load_raw("loans"), load_raw("repayments")),
    )
    member_cols = ["member_id", "address_state", "grade"]
    member_purpose_cols = [*member_cols, "loan_purpose"]
    per_member = loans.groupingSets(
        [member_purpose_cols, member_cols], *member_purpose_cols
    ).agg(
        F.grouping("loan_purpose").alias("all_purposes"),
        F.count("*").alias("loans"),
        F.isnotnull("member_id").cast("long").alias("borrowers"),
        F.sum("funded_amount").alias("funded_total"),
        F.sum("total_payment_received").alias("received_total"),
        F.sum(F.col("interest_rate") * F.col("funded_amount")).alias("rate_mass"),
    )
    measures = ("loans", "borrowers", "funded_total", "received_total", "rate_mass")
    sums = [F.sum(name).alias(name) for name in measures]
    purpose_cols = ["all_purposes", "loan_purpose"]
    member_dims = ["address_state", "grade"]
    grouping_sets = [
        [*purpose_cols, *dims]
        for dims in (member_dims, member_dims[:1], member_dims[1:], [])
    ]
    rollup_mask = 4 * F.grouping("address_state") + 2 * F.grouping("grade")
    return (
        per_member.groupBy(*purpose_cols, *member_dims)
        .agg(*sums)
        .groupingSets(grouping_sets, *purpose_cols, *member_dims)
        .agg(rollup_mask.alias("summed_over"), *sums)
        .select(
            (F.col("summed_over") + F.col("all_purposes")).alias("rolled_up"),
            *member_dims,
            "loan_purpose",
            "loans",
            "borrowers",
            F.col("funded_total").cast(MONEY_TOTAL),
            F.zeroifnull("received_total").cast(MONEY_TOTAL).alias("received_total"),
            safe_divide(F.col("rate_mass"), F.col("funded_total")).alias(
                "weighted_rate"
            ),
        )
    )


def earlier_loans(raw_loans: DataFrame) -> DataFrame:
    """Summarize the member's borrowing in prior months for each loan with a valid issue month."""
    loans = raw_loans.select(
        "loan_id",
        "member_id",
        parse_month(F.col("issue_d")).alias("issue_month"),
        "funded_amnt",
    ).filter(F.isnotnull("issue_month"))
    keys = ["member_id", "issue_month"]
    # Pre-aggregate so the window has one row per month, however many loans a member has.
    monthly_totals = loans.groupBy(*keys).agg(
        F.count("*").alias("loans"), F.sum("funded_amnt").alias("funded")
    )
    prior_window = Window.partitionBy("member_id").orderBy("issue_month")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_month = F.max("issue_month").over(prior_window)
    histories = monthly_totals.select(
        *keys,
        F.zeroifnull(F.sum("loans").over(prior_window)).alias("earlier_loans"),
        F.zeroifnull(F.sum("funded").over(prior_window))
        .cast(MONEY_TOTAL)
        .alias("earlier_funded"),
        calendar_months_between(previous_month, F.col("issue_month")).alias(
            "months_since_previous"
        ),
    )
    return salted_join(
        loans.drop("funded_amnt"), histories, keys, spread_by=["loan_id"]
    )
