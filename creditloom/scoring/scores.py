"""Compute rule points, the three components, the score and the grade from loan facts.

Facts must use the cleaned column names and values, regardless of how they were joined into one row.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from creditloom.functions.numbers import sum_columns
from creditloom.schemas import SCORE, TEXT
from creditloom.scoring import rules
from creditloom.scoring.scorecard import STANDARD, Scorecard

COMPONENTS = {
    "payment_history_pts": ("last_payment_pts", "total_payment_pts"),
    "defaulters_history_pts": (
        "delinq_pts",
        "public_records_pts",
        "public_bankruptcies_pts",
        "enq_pts",
    ),
    "financial_health_pts": (
        "loan_status_pts",
        "home_pts",
        "credit_limit_pts",
        "grade_pts",
    ),
}
POINT_COLUMNS = tuple(name for names in COMPONENTS.values() for name in names)
SCORE_TYPES = dict.fromkeys([*COMPONENTS, "loan_score"], SCORE) | {
    "loan_final_grade": TEXT
}
SCORE_COLUMNS = tuple(SCORE_TYPES)


def payment_points(
    card: Scorecard = STANDARD, funded: str = "funded_amount"
) -> dict[str, Column]:
    """Return the two payment-history rules by name. ``funded`` names the loan principal column."""
    return {
        "last_payment_pts": rules.last_payment_pts(
            F.col("last_payment_amount"), F.col("monthly_installment"), card
        ),
        "total_payment_pts": rules.total_payment_pts(
            F.col("total_payment_received"), F.col(funded), card
        ),
    }


def default_points(card: Scorecard = STANDARD) -> dict[str, Column]:
    """Return the four default-history rules by name."""
    return {
        "delinq_pts": rules.delinq_pts(F.col("delinq_2yrs"), card),
        "public_records_pts": rules.public_records_pts(F.col("pub_rec"), card),
        "public_bankruptcies_pts": rules.public_records_pts(
            F.col("pub_rec_bankruptcies"), card
        ),
        "enq_pts": rules.enq_pts(F.col("inq_last_6mths"), card),
    }


def financial_points(card: Scorecard = STANDARD) -> dict[str, Column]:
    """Return the four financial-health rules by name."""
    return {
        "loan_status_pts": rules.loan_status_pts(F.col("loan_status"), card),
        "home_pts": rules.home_pts(F.col("home_ownership"), card),
        "credit_limit_pts": rules.credit_limit_pts(
            F.col("funded_amount"), F.col("total_high_credit_limit"), card
        ),
        "grade_pts": rules.grade_pts(F.col("grade"), F.col("sub_grade"), card),
    }


def all_points(
    card: Scorecard = STANDARD, funded: str = "funded_amount"
) -> dict[str, Column]:
    """Return all ten rules by name."""
    return payment_points(card, funded) | default_points(card) | financial_points(card)


def component_weights(card: Scorecard = STANDARD) -> dict[str, Decimal | Column]:
    """Return the weight of each component."""
    return dict(
        zip(
            COMPONENTS,
            (card.payment_weight, card.default_weight, card.financial_weight),
        )
    )


def best_points(card: Scorecard = STANDARD) -> dict[str, int | Column]:
    """Return the points for each rule's best band."""
    points_by_rule = dict.fromkeys(POINT_COLUMNS, card.excellent_pts)
    return points_by_rule | {"total_payment_pts": card.very_good_pts}


def best_score(card: Scorecard = STANDARD) -> Decimal | Column:
    """Return the score of a loan in the best band of every rule."""
    points_by_rule = best_points(card)
    return sum(
        weight * points_by_rule[rule]
        for component, weight in component_weights(card).items()
        for rule in COMPONENTS[component]
    )


def with_scores(
    points: DataFrame, card: Scorecard = STANDARD, score_type: DecimalType = SCORE
) -> DataFrame:
    """Add the weighted components, total score and final grade. Null points propagate."""
    components = {
        # Start from a long so that summing large point values doesn't overflow.
        name: sum_columns([F.lit(0).cast("long"), *map(F.col, COMPONENTS[name])])
        * weight
        for name, weight in component_weights(card).items()
    }
    return (
        points.withColumns(
            {name: value.cast(score_type) for name, value in components.items()}
        )
        .withColumn("loan_score", sum_columns(map(F.col, COMPONENTS)).cast(score_type))
        .withColumn("loan_final_grade", rules.final_grade(F.col("loan_score"), card))
    )
