"""Data quality checks for feed delivery and running totals."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import to_micros, micros_between, utc_month
from creditloom.operators.columns import union_datasets
from creditloom.operators.groups import value_counts
from creditloom.operators.ordered import SlicedWindow, max_aggregate
from creditloom.servicing.feed import LATE_ARRIVAL_THRESHOLD, REPORT_ORDER, UPDATE_ORDER

# The event time and ID columns of each feed.
FEEDS = {"repayment_updates": UPDATE_ORDER, "credit_updates": REPORT_ORDER}


def audit_deliveries(
    feeds: Mapping[str, DataFrame], late_after: timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Count reports, redeliveries and late arrivals per feed and UTC arrival month.

    The longest delay shows how far back late data can change previously reported figures.
    """
    columns = ["made_at", "id", "received_at"]
    arrivals = {
        name: df.select(*FEEDS[name], "received_at").toDF(*columns)
        for name, df in feeds.items()
    }
    delay = micros_between("made_at", "received_at")
    return (
        value_counts(union_datasets(arrivals, "feed"), ["feed", *columns], "copies")
        .groupBy("feed", utc_month("received_at").alias("received_month"))
        .agg(
            F.count("*").alias("reports"),
            F.sum(F.col("copies") - 1).alias("redeliveries"),
            F.count_if(delay > to_micros(late_after)).alias("late_reports"),
            (F.max(delay) / to_micros(timedelta(days=1))).alias("longest_delay_days"),
        )
    )


def find_decreasing_totals(updates: DataFrame) -> DataFrame:
    """Return updates whose total received is lower than in the loan's previous update.

    A running total should never decrease, so either one update is wrong or a payment was reversed.
    Deletions and updates with a null total are ignored.
    """
    totals = updates.filter(~F.col("is_deleted")).select(
        "loan_id", *UPDATE_ORDER, "total_pymnt"
    )
    window = SlicedWindow.fit(updates, ["loan_id"], UPDATE_ORDER)
    previous = max_aggregate(F.struct(*UPDATE_ORDER, "total_pymnt"))
    return (
        window.with_earlier(totals.dropna().distinct(), previous=previous)
        .filter(F.col("total_pymnt") < F.col("previous.total_pymnt"))
        .select(
            *totals.columns,
            F.col("previous.update_id").alias("previous_update_id"),
            F.col("previous.total_pymnt").alias("previous_total"),
        )
    )
