"""Extended scorecard with rules for payment recency, credit score and employment length."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.customers import parse_customers
from creditloom.functions.conditions import first_match
from creditloom.functions.dates import parse_month, calendar_months_between, utc_date
from creditloom.functions.numbers import sum_columns
from creditloom.functions.statuses import FULLY_PAID, status_contains
from creditloom.functions.text import matches_fully
from creditloom.operators.groups import latest_per_key
from creditloom.schemas import SCORE
from creditloom.scoring import rules, scores
from creditloom.scoring.book import Book
from creditloom.scoring.scorecard import PAYMENT_WEIGHTED, STANDARD, Scorecard
from creditloom.sources.tables import EntityLoader

# Order must match the scorecard's three weights.
_COMPONENTS = {
    "payment_history_pts": (
        *scores.COMPONENTS["payment_history_pts"],
        "payment_date_pts",
    ),
    "stability_pts": (*scores.COMPONENTS["defaulters_history_pts"], "employment_pts"),
    "financial_health_pts": (
        "loan_status_pts",
        "home_pts",
        "credit_limit_pts",
        "credit_score_pts",
    ),
}

# Thresholds for the levels from excellent to very bad: maximum months since the last payment,
# minimum credit score, and minimum years of employment.
_MONTHS_SINCE_PAYMENT = (0, 1, 2, 3, 6)
_CREDIT_SCORES = (800, 740, 670, 580, 500)
_EMPLOYMENT_YEARS = (10, 6, 3, 2, 0)
_WORST_CREDIT_SCORE, _BEST_CREDIT_SCORE = 300, 850
_SUB_GRADES = [f"{letter}{digit}" for letter in "ABCDEFG" for digit in range(1, 6)]


def score_with_additional_factors(
    load_entity: EntityLoader,
    bureau_scores: DataFrame,
    as_of: date,
    card: Scorecard = PAYMENT_WEIGHTED,
) -> DataFrame:
    """Score each repaid loan with three extra rules: payment date, credit score and employment.

    The credit score is the member's latest valid ``bureau_score`` on or before ``as_of``. It falls
    back to ``sub_grade_score``, which maps the lender's 35 sub-grades linearly onto the same scale.
    Credit score points replace grade points. Employment length is not imputed, so a missing value
    gets the lowest points.

    Each component is normalized by its maximum points and then weighted. This preserves the
    standard score range, so the same cutoffs apply. Members with no delinquency history are also
    scored.
    """
    book = Book.from_raw(
        load_entity, customers=parse_customers(load_entity("customers"))
    )
    members = book.members.filter("in_customers AND in_record_details")
    members = members.join(
        _get_latest_bureau_scores(bureau_scores, as_of), "member_id", "left"
    )
    derived_columns = {
        "delinq_2yrs": F.zeroifnull("delinq_2yrs"),
        "sub_grade_score": _sub_grade_score(),
        "idle_months": _months_since_last_payment(as_of),
    }
    facts = book.repaid_loans(
        "loan_status", "last_payment_date", of=members
    ).withColumns(derived_columns)
    extra_points = _additional_points(card)
    max_points = scores.best_points(card) | dict.fromkeys(
        extra_points, card.excellent_pts
    )

    def score_component(point_columns: tuple[str, ...], weight: Decimal) -> Column:
        scaled = sum_columns(map(F.col, point_columns)) * (
            weight * scores.best_score(STANDARD)
        )
        return (scaled / sum(max_points[name] for name in point_columns)).cast(SCORE)

    components = map(
        score_component, _COMPONENTS.values(), scores.component_weights(card).values()
    )
    return (
        facts.withColumns(scores.all_points(card) | extra_points)
        .withColumns(dict(zip(_COMPONENTS, components)))
        .select(
            "loan_id",
            "member_id",
            "bureau_score",
            "sub_grade_score",
            *extra_points,
            *_COMPONENTS,
        )
        .withColumn("loan_score", sum_columns(map(F.col, _COMPONENTS)).cast(SCORE))
        .withColumn("loan_final_grade", rules.final_grade(F.col("loan_score"), card))
    )


def _get_latest_bureau_scores(bureau_scores: DataFrame, as_of: date) -> DataFrame:
    is_valid = F.col("credit_score").between(_WORST_CREDIT_SCORE, _BEST_CREDIT_SCORE)
    valid_scores = bureau_scores.filter(is_valid & (utc_date("scored_at") <= as_of))
    latest = latest_per_key(valid_scores, ["member_id"], ["scored_at", "score_id"])
    return latest.select("member_id", F.col("credit_score").alias("bureau_score"))


def _sub_grade_score() -> Column:
    sub_grade = F.col("sub_grade")
    sub_grade_index = F.array_position(F.lit(_SUB_GRADES), sub_grade) - 1
    step = (_BEST_CREDIT_SCORE - _WORST_CREDIT_SCORE) / (len(_SUB_GRADES) - 1)
    is_valid = matches_fully(sub_grade, "[A-G][1-5]") & (
        F.substring(sub_grade, 1, 1) == F.col("grade")
    )
    return F.when(
        is_valid, F.round(_BEST_CREDIT_SCORE - sub_grade_index * step).cast("int")
    )


def _months_since_last_payment(as_of: date) -> Column:
    """Return the months since the last payment, or 0 for fully paid loans, where none is due."""
    elapsed_months = calendar_months_between(
        parse_month(F.col("last_payment_date")), F.lit(as_of)
    )
    return F.when(status_contains(FULLY_PAID), 0).otherwise(elapsed_months)


def _additional_points(card: Scorecard) -> dict[str, Column]:
    levels = rules.point_levels_desc(card)
    elapsed_months = F.col("idle_months")
    credit_score = F.coalesce("bureau_score", "sub_grade_score")
    return {
        "payment_date_pts": first_match(
            zip(
                (elapsed_months <= max_months for max_months in _MONTHS_SINCE_PAYMENT),
                levels,
            ),
            card.unacceptable_pts,
        ),
        "credit_score_pts": first_match(
            zip((credit_score >= min_score for min_score in _CREDIT_SCORES), levels)
        ).when(credit_score.isNotNull(), card.unacceptable_pts),
        "employment_pts": first_match(
            zip(
                (F.col("emp_length") >= min_years for min_years in _EMPLOYMENT_YEARS),
                levels,
            ),
            card.unacceptable_pts,
        ),
    }
