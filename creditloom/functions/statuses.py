"""Loan status parsing that ignores case and prefixes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FULLY_PAID = "fully paid"
CURRENT = "current"
IN_GRACE = "in grace period"
LATE_ONE_MONTH = "late (16-30 days)"
LATE_FOUR_MONTHS = "late (31-120 days)"
DEFAULT = "default"
CHARGED_OFF = "charged off"

BEST_TO_WORST = (
    FULLY_PAID,
    CURRENT,
    IN_GRACE,
    LATE_ONE_MONTH,
    LATE_FOUR_MONTHS,
    DEFAULT,
    CHARGED_OFF,
)


def status_contains(substring: str) -> Column:
    """Check whether lowercased ``loan_status`` contains the substring, preserving nulls."""
    return F.lower("loan_status").contains(substring)


def charge_off_outcome() -> Column:
    """Return the outcome label: 1 if charged off, 0 if fully paid, otherwise null."""
    return F.when(status_contains(CHARGED_OFF), 1).when(status_contains(FULLY_PAID), 0)
