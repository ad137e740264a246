"""Scorecard configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from creditloom.schemas import SCORECARDS

SETTING_PREFIX = "spark.creditloom.scorecard."


@dataclass(frozen=True)
class Scorecard:
    """Six point levels, grade cutoffs (exclusive lower bounds) and component weights.

    Each setting is a number, or a Column if it varies by row.
    """

    unacceptable_pts: int | Column = 0
    very_bad_pts: int | Column = 100
    bad_pts: int | Column = 250
    good_pts: int | Column = 500
    very_good_pts: int | Column = 650
    excellent_pts: int | Column = 800

    cutoff_e: int | Column = 750
    cutoff_d: int | Column = 1000
    cutoff_c: int | Column = 1500
    cutoff_b: int | Column = 2000
    cutoff_a: int | Column = 2500

    payment_weight: Decimal | Column = Decimal("0.20")
    default_weight: Decimal | Column = Decimal("0.45")
    financial_weight: Decimal | Column = Decimal("0.35")

    many_delinquencies_pts: int | None = None

    @classmethod
    def from_text(cls, settings: Mapping[str, str]) -> Scorecard:
        """Parse string settings as overrides to the defaults. Unknown names raise ValueError."""
        if unknown := sorted(set(settings) - {field.name for field in fields(cls)}):
            raise ValueError(f"No such scorecard settings: {', '.join(unknown)}")
        return cls(
            **{
                name: Decimal(value) if name.endswith("_weight") else int(value)
                for name, value in settings.items()
            }
        )

    @classmethod
    def from_session(cls, spark: SparkSession) -> Scorecard:
        """Build a scorecard from the session's ``spark.creditloom.scorecard.*`` settings."""
        return cls.from_text(
            {
                key.removeprefix(SETTING_PREFIX): value
                for key, value in spark.conf.getAll.items()
                if key.startswith(SETTING_PREFIX)
            }
        )

    @classmethod
    def from_columns(cls) -> Scorecard:
        """Build a per-row scorecard that references the columns of the ``scorecards`` table."""
        return cls(
            **{name: F.col(name) for name in SCORECARDS.names if name != "scorecard"}
        )

    def payment_weighted(self) -> Scorecard:
        """Return a copy with the same points and cutoffs that weights payment history highest."""
        return replace(
            self,
            payment_weight=Decimal("0.50"),
            default_weight=Decimal("0.20"),
            financial_weight=Decimal("0.30"),
        )


STANDARD = Scorecard()

# The maximum score with these weights is 2325, below the grade A cutoff.
PAYMENT_WEIGHTED = STANDARD.payment_weighted()
