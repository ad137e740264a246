"""Column expressions for the ten scoring rules and the final grade.

Each rule uses the first matching band. A value that matches no band yields null rather than low
points, so that bad data leaves a loan ungraded instead of giving it a failing grade.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions import statuses
from creditloom.functions.conditions import first_match
from creditloom.scoring.scorecard import STANDARD, Scorecard

_HALF = Decimal("0.5")
_ONE_AND_A_HALF = Decimal("1.5")

# Maximum credit utilization for each point level, from excellent to very bad.
_UTILIZATION_THRESHOLDS = tuple(map(Decimal, ("0.1", "0.2", "0.3", "0.5", "0.7")))
# Lender grades for the same levels, and the point multipliers for sub-grades 1 to 5.
_LENDER_GRADES = ("A", "B", "C", "D", "E")
_SUB_GRADE_FACTORS = tuple(map(Decimal, ("1.00", "0.95", "0.90", "0.85", "0.80")))
_UNACCEPTABLE_GRADES = ("F", "G")

FINAL_GRADES = ("A", "B", "C", "D", "E", "F")
NO_GRADE = "none"


def point_levels_desc(card: Scorecard) -> tuple[int | Column, ...]:
    """Return the points for the five levels from excellent to very bad."""
    return (
        card.excellent_pts,
        card.very_good_pts,
        card.good_pts,
        card.bad_pts,
        card.very_bad_pts,
    )


def last_payment_pts(
    payment: Column, installment: Column, card: Scorecard = STANDARD
) -> Column:
    """Return points for the last payment amount relative to the installment."""
    return first_match(
        [
            (
                (payment < installment) | (payment < installment * _HALF),
                card.very_bad_pts,
            ),
            (payment == installment, card.good_pts),
            (payment <= installment * _ONE_AND_A_HALF, card.very_good_pts),
            (payment > installment, card.excellent_pts),
        ],
        card.unacceptable_pts,
    )


def total_payment_pts(
    received: Column, funded: Column, card: Scorecard = STANDARD
) -> Column:
    """Return points for the fraction of the loan that has been repaid."""
    return first_match(
        [
            (received >= funded * _HALF, card.very_good_pts),
            (received > 0, card.good_pts),
            ((received == 0) | received.isNull(), card.unacceptable_pts),
        ]
    )


def _incident_pts(
    count: Column, card: Scorecard, above_five_pts: int | Column
) -> Column:
    return first_match(
        [
            (count.isNull() | (count > 5), above_five_pts),
            (count >= 3, card.very_bad_pts),
            (count >= 1, card.bad_pts),
            (count == 0, card.excellent_pts),
        ]
    )


def delinq_pts(count: Column, card: Scorecard = STANDARD) -> Column:
    """Return points for delinquencies in the last two years.

    Counts above five get the grade E cutoff as points, which by default is close to the maximum.
    This is kept because existing scores depend on it; set ``many_delinquencies_pts`` to override it.
    """
    override_pts = card.many_delinquencies_pts
    return _incident_pts(
        count, card, card.cutoff_e if override_pts is None else override_pts
    )


def public_records_pts(count: Column, card: Scorecard = STANDARD) -> Column:
    """Return points for the number of public records. Bankruptcies use the same bands."""
    return _incident_pts(count, card, card.very_bad_pts)


def enq_pts(count: Column, card: Scorecard = STANDARD) -> Column:
    """Return points for credit enquiries in the last six months."""
    return _incident_pts(count, card, card.unacceptable_pts)


def loan_status_pts(status: Column, card: Scorecard = STANDARD) -> Column:
    """Return points for the loan status, using a case-insensitive substring match."""
    points = {
        statuses.FULLY_PAID: card.excellent_pts,
        statuses.CURRENT: card.good_pts,
        statuses.IN_GRACE: card.bad_pts,
        statuses.LATE_ONE_MONTH: card.very_bad_pts,
        statuses.LATE_FOUR_MONTHS: card.very_bad_pts,
    }
    normalized = F.lower(status)
    return first_match(
        ((normalized.contains(phrase), value) for phrase, value in points.items()),
        card.unacceptable_pts,
    )


def home_pts(ownership: Column, card: Scorecard = STANDARD) -> Column:
    """Return points for home ownership, matched by suffix. Null is treated as 'any'."""
    points = {
        "own": card.excellent_pts,
        "rent": card.good_pts,
        "mortgage": card.bad_pts,
        "any": card.very_bad_pts,
    }
    normalized = F.coalesce(F.lower(ownership), F.lit("any"))
    return first_match(
        (normalized.endswith(suffix), value) for suffix, value in points.items()
    )


def credit_limit_pts(
    funded: Column, credit_limit: Column, card: Scorecard = STANDARD
) -> Column:
    """Return points for credit utilization, where lower is better. The limit may be zero."""
    conditions = (
        funded <= credit_limit * threshold for threshold in _UTILIZATION_THRESHOLDS
    )
    return first_match(zip(conditions, point_levels_desc(card)), card.unacceptable_pts)


def grade_pts(grade: Column, sub_grade: Column, card: Scorecard = STANDARD) -> Column:
    """Return points for the lender grade, scaled down by sub-grade."""
    base_pts = first_match(
        zip((grade == letter for letter in _LENDER_GRADES), point_levels_desc(card))
    )
    factor = first_match(
        (sub_grade == F.concat(grade, F.lit(str(level))), factor)
        for level, factor in enumerate(_SUB_GRADE_FACTORS, start=1)
    )
    return F.when(grade.isin(*_UNACCEPTABLE_GRADES), card.unacceptable_pts).otherwise(
        base_pts * factor
    )


def final_grade(score: Column, card: Scorecard = STANDARD) -> Column:
    """Return the best grade whose cutoff the score exceeds, else 'F'. A null score yields null."""
    cutoffs = (
        card.cutoff_a,
        card.cutoff_b,
        card.cutoff_c,
        card.cutoff_d,
        card.cutoff_e,
    )
    conditions = [*(score > cutoff for cutoff in cutoffs), score.isNotNull()]
    return first_match(zip(conditions, FINAL_GRADES))
