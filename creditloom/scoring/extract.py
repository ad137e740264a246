"""Row-level scoring of the extract. Requires no joins and also works on streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.customers import has_income
from creditloom.cleaning.defaulters import COUNTERS
from creditloom.cleaning.loans import clean_loans
from creditloom.cleaning.repayments import clean_repayments
from creditloom.functions.numbers import int_or_zero
from creditloom.intake.split import add_entity_keys
from creditloom.operators.columns import (
    rename_columns,
    clean_text_columns,
    with_columns_once,
)
from creditloom.scoring import scores
from creditloom.scoring.scorecard import STANDARD, Scorecard

LOAN_SCORE_COLUMNS = ("loan_id", "member_id", *scores.SCORE_COLUMNS)


def score_extract(extract: DataFrame, card: Scorecard = STANDARD) -> DataFrame:
    """Clean the extract and add points, score and grade to rows that pass all cleaning filters.

    No member exclusions are applied and no delinquency history is required. Columns outside the
    extract schema are passed through.
    """
    cleaned = clean_loans(
        clean_repayments(add_entity_keys(extract.filter(has_income())))
    )
    facts = rename_columns(
        clean_text_columns(cleaned, ["home_ownership", "grade", "sub_grade"]),
        {"tot_hi_cred_lim": "total_high_credit_limit"},
    ).withColumns({name: int_or_zero(name) for name in COUNTERS})
    return scores.with_scores(with_columns_once(facts, scores.all_points(card)), card)


def get_graded_loans(extract: DataFrame, card: Scorecard = STANDARD) -> DataFrame:
    """Return the rows with a score and grade, which requires non-null points for every rule."""
    return score_extract(extract, card).filter(F.isnotnull("loan_score"))
