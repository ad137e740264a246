"""Scoring coverage: which loans in the book are not scored, and why."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning import loans
from creditloom.cleaning.datasets import MEMBER_DATASETS, clean
from creditloom.cleaning.repayments import clean_repayments
from creditloom.functions.conditions import all_not_null, first_match
from creditloom.operators.groups import count_rows_per_key, value_counts
from creditloom.operators.hot_keys import find_hot_keys
from creditloom.operators.skew import salted_join
from creditloom.sources.tables import EntityLoader


def find_unscored_loans(load_entity: EntityLoader) -> DataFrame:
    """Return each raw loan that is not scored, with the first applicable ``reason``."""
    loan_keys = loans.trim_loan_columns(load_entity("loans")).select(
        "loan_id",
        "member_id",
        all_not_null(loans.REQUIRED_COLUMNS).alias("is_complete"),
    )
    counts_by_key = {
        "loan_id": value_counts(
            clean_repayments(load_entity("repayments")), ["loan_id"], "repayments"
        ),
        "member_id": count_rows_per_key(
            clean(load_entity, MEMBER_DATASETS), "member_id"
        ),
    }
    joined = loan_keys
    for join_key, counts in counts_by_key.items():
        hot_keys = find_hot_keys(loan_keys, [join_key])
        joined = salted_join(
            joined,
            counts,
            [join_key],
            "left",
            hot=hot_keys,
            spread_by=list(counts_by_key),
        )
    reason = first_match(
        [
            (~F.col("is_complete"), "incomplete_loan"),
            (F.greatest(*MEMBER_DATASETS) > 1, "repeated_member"),
            (F.col("repayments") == 0, "no_repayment"),
            (F.col("customers") == 0, "no_customer"),
            (F.col("record_details") == 0, "no_credit_history"),
            (F.col("delinquencies") == 0, "no_delinquency"),
        ]
    )
    loans_with_reason = joined.fillna(0).select(
        "loan_id", "member_id", reason.alias("reason")
    )
    return loans_with_reason.filter(F.isnotnull("reason"))
