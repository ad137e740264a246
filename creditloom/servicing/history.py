"""Loan status history, roll rates and monthly collections derived from the servicing feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.cleaning.repayments import PAYMENT_COMPONENTS
from creditloom.functions.dates import utc_month
from creditloom.functions.numbers import sum_amounts
from creditloom.operators.columns import explode_rows
from creditloom.operators.groups import latest_per_key, value_counts
from creditloom.operators.ordered import SlicedWindow, max_aggregate, sum_aggregate
from creditloom.servicing.feed import UPDATE_ORDER, reported_status

_DELETED = "deleted"
_COLLECTION_COLUMNS = dict(
    zip(("principal", "interest", "late_fees"), PAYMENT_COMPONENTS)
)


def with_previous_status(statuses: DataFrame, window: SlicedWindow) -> DataFrame:
    """Add ``previous_status``: the ``status`` of the loan's previous update, if any."""
    previous = max_aggregate(F.struct(*UPDATE_ORDER, "status"))
    return window.with_earlier(statuses, previous_status=previous).withColumn(
        "previous_status", F.col("previous_status.status")
    )


def status_periods(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each loan's status, treating deletion as a status."""
    status = F.when(F.col("is_deleted"), _DELETED).otherwise(reported_status())
    statuses = updates.select("loan_id", *UPDATE_ORDER, status.alias("status")).dropna()
    window = SlicedWindow.fit(updates, ["loan_id"], UPDATE_ORDER)

    opens_period = ~F.col("status").eqNullSafe(F.col("previous_status"))
    with_previous = with_previous_status(statuses.distinct(), window)
    numbered = window.with_earlier(
        with_previous, periods_before=sum_aggregate(opens_period.cast("int"))
    )

    # Each update belongs to one period. An update that opens a period also closes the previous one.
    period_events = numbered.select(
        "loan_id",
        "updated_at",
        opens_period.alias("opens_period"),
        explode_rows(
            {
                "period_no": F.col("periods_before") + opens_period.cast("int"),
                "status": F.col("status"),
                "belongs": True,
            },
            {
                "period_no": F.col("periods_before"),
                "status": F.col("previous_status"),
                "belongs": False,
            },
        ),
    )
    is_in_period = F.col("belongs")
    ended_at = F.min(F.when(~is_in_period, F.col("updated_at")))
    return (
        period_events.filter(
            is_in_period | (F.col("opens_period") & (F.col("period_no") > 0))
        )
        .groupBy("loan_id", "period_no", "status")
        .agg(
            F.min("updated_at").alias("valid_from"),
            ended_at.alias("valid_to"),
            ended_at.isNull().alias("is_current"),
            F.count_if(is_in_period).alias("updates"),
        )
    )


def _get_month_end_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update with no null columns for each loan and UTC ``month``.

    Even a hot key is reduced to one row per month, so a regular window can handle the result.
    """
    with_month = updates.dropna().withColumn("month", utc_month("updated_at"))
    return latest_per_key(with_month, ["loan_id", "month"], UPDATE_ORDER)


def status_transitions(updates: DataFrame) -> DataFrame:
    """Return one row per loan and pair of consecutive months that both have a status."""
    statuses = updates.select(
        "loan_id", *UPDATE_ORDER, reported_status().alias("status")
    )
    by_month = Window.partitionBy("loan_id").orderBy("month")
    return (
        _get_month_end_updates(statuses)
        .select(
            F.col("month").alias("from_month"),
            F.col("status").alias("from_status"),
            F.lead("status").over(by_month).alias("to_status"),
            F.lead("month").over(by_month).alias("to_month"),
        )
        .filter(F.col("to_month") == F.add_months("from_month", 1))
        .drop("to_month")
    )


def roll_rates(updates: DataFrame) -> DataFrame:
    """Compute the count and share of loans rolling to each status, by month and starting status."""
    transitions = status_transitions(updates)
    counts = value_counts(transitions, transitions.columns, "loans")
    total_loans = F.sum("loans").over(Window.partitionBy("from_month", "from_status"))
    return counts.withColumn("roll_rate", F.col("loans") / total_loans)


def monthly_collections(updates: DataFrame, raw_repayments: DataFrame) -> DataFrame:
    """Sum the monthly changes in the loans' running totals of principal, interest and late fees.

    A loan's first month uses its stored repayments as the baseline.
    """
    totals = updates.filter(~F.col("is_deleted")).select(
        "loan_id", *UPDATE_ORDER, *PAYMENT_COMPONENTS
    )
    # Opening totals have a null month, so they sort first within each loan.
    opening_totals = raw_repayments.groupBy("loan_id").agg(
        *(F.max(name).alias(name) for name in PAYMENT_COMPONENTS)
    )
    by_month = Window.partitionBy("loan_id").orderBy("month")
    deltas = {
        name: F.col(total) - F.zeroifnull(F.lag(total).over(by_month))
        for name, total in _COLLECTION_COLUMNS.items()
    }
    return (
        _get_month_end_updates(totals)
        .unionByName(opening_totals, allowMissingColumns=True)
        .withColumns(deltas)
        .filter(F.isnotnull("month"))
        .groupBy(F.col("month").alias("month_start"))
        .agg(
            F.count("*").alias("loans"),
            *(sum_amounts(name).alias(name) for name in deltas)
        )
    )
