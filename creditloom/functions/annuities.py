"""Annuity formulas for loans repaid in equal monthly installments."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def payment_per_unit(monthly_rate: Column, months: Column) -> Column:
    """Compute the installment per unit of principal. The monthly rate must be positive."""
    return monthly_rate / -F.expm1(-months * F.log1p(monthly_rate))


def newton_rate_step(
    monthly_rate: Column, months: Column, target_payment: Column
) -> Column:
    """Take one Newton step toward the rate at which ``payment_per_unit`` equals the target.

    The true derivative lies in [0.5, 1]. Clamping the computed slope to that range keeps the step
    stable at very small rates, where the formula suffers from catastrophic cancellation.
    """
    payment = payment_per_unit(monthly_rate, months)
    slope = (
        payment
        / monthly_rate
        * (1 - months * (payment - monthly_rate) / (1 + monthly_rate))
    )
    slope = F.least(F.greatest(slope, F.lit(0.5)), F.lit(1.0))
    return monthly_rate - (payment - target_payment) / slope
