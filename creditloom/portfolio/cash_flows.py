"""Loan cash flow projections and the interest rates implied by installments."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.annuities import newton_rate_step
from creditloom.functions.numbers import safe_divide
from creditloom.functions.statuses import CURRENT, status_contains
from creditloom.functions.text import digits_to_int
from creditloom.schemas import MONEY_TOTAL

MAX_TERM_MONTHS = 60
_MAX_PLAUSIBLE_TERM_MONTHS = 600
_NEWTON_STEPS = 6
_AMOUNTS = ("interest", "principal", "closing_balance")
# Converts an annual rate in basis points to a monthly rate.
_RATE_DIVISOR = 12 * 100 * 100

Batches = Iterator[pa.RecordBatch]


def projected_cash_flows(
    extract: DataFrame, horizon_months: int = MAX_TERM_MONTHS
) -> DataFrame:
    """Project the active count, payments and balance of current loans for each future month.

    Interest is rounded to cents every month, so there is no closed-form solution. Each task
    amortizes its loans in integer cents and emits only monthly totals. Any balance remaining in
    month ``horizon_months`` is repaid as a balloon payment.
    """
    balance = F.col("funded_amnt") - F.col("total_rec_prncp")
    rate = F.col("int_rate")
    installment = F.col("installment")
    has_schedule = (installment > 0) & (rate >= 0) & (balance > 0)
    scaled_loans = extract.filter(status_contains(CURRENT) & has_schedule).select(
        *((column * 100).cast("long") for column in (balance, rate, installment))
    )
    schema = "month_no int, loans long, " + ", ".join(
        f"{name} decimal(30,0)" for name in _AMOUNTS
    )
    return (
        scaled_loans.mapInArrow(_make_schedule_aggregator(horizon_months), schema)
        .groupBy("month_no")
        .agg(
            F.sum("loans").alias("loans"),
            *((F.sum(name) / 100).cast(MONEY_TOTAL).alias(name) for name in _AMOUNTS),
        )
        .filter(F.col("loans") > 0)
    )


def _make_schedule_aggregator(horizon_months: int) -> Callable[[Batches], Batches]:
    # A nested function is pickled by value, so executors don't need this package installed.
    def sum_by_month(batches: Batches) -> Batches:
        sums = np.zeros((horizon_months, 1 + len(_AMOUNTS)), dtype=object)
        for batch in batches:
            balance, rate, installment = (column.to_numpy() for column in batch.columns)
            # Fall back to arbitrary-precision Python integers if int64 could overflow.
            if (
                int(balance.max(initial=0)) * (int(rate.max(initial=0)) + len(rate))
                >= 2**62
            ):
                balance, rate = balance.astype(object), rate.astype(object)
            for month in range(horizon_months):
                interest = (balance * rate + _RATE_DIVISOR // 2) // _RATE_DIVISOR
                principal_due = (
                    balance if month == horizon_months - 1 else installment - interest
                )
                principal = np.minimum(np.maximum(principal_due, 0), balance)
                loan_count, balance = np.count_nonzero(balance), balance - principal
                amounts = (
                    int(values.sum()) for values in (interest, principal, balance)
                )
                sums[month] += np.array([int(loan_count), *amounts], dtype=object)
        counts = {"month_no": pa.array(range(1, horizon_months + 1), pa.int32())}
        counts["loans"] = pa.array(sums[:, 0], pa.int64())
        cents = (pa.array(column, pa.decimal128(30, 0)) for column in sums.T[1:])
        yield pa.record_batch(counts | dict(zip(_AMOUNTS, cents)))

    return sum_by_month


def implied_rates(extract: DataFrame) -> DataFrame:
    """Return each loan's stated rate and the annual rate implied by its installments.

    The implied rate is 0 if the installments sum to the funded amount, and null if they fall short.
    """
    months = F.col("term_months")
    funded = F.col("funded_amnt")
    installment = F.col("installment")
    loans = extract.withColumn("term_months", digits_to_int("term")).filter(
        (funded > 0) & (installment > 0) & months.between(1, _MAX_PLAUSIBLE_TERM_MONTHS)
    )
    interest_ratio = F.col("surplus")
    payment_ratio = F.col("payment")
    estimates = loans.withColumns(
        {
            "surplus": safe_divide(months * installment - funded, funded),
            "payment": safe_divide(installment, funded),
        }
    )
    # Both guesses are upper bounds. Payment is convex in the rate, so Newton steps never overshoot.
    initial_guess = F.least(payment_ratio, 2 * interest_ratio / (months + 1))
    estimates = estimates.withColumn("rate", F.when(interest_ratio > 0, initial_guess))
    for _ in range(_NEWTON_STEPS):
        estimates = estimates.withColumn(
            "rate", newton_rate_step(F.col("rate"), months, payment_ratio)
        )
    annual_rate = F.when(interest_ratio == 0, 0.0).otherwise(F.col("rate") * 1200)
    return estimates.select(
        "id", "term_months", "int_rate", annual_rate.alias("implied_rate")
    )
