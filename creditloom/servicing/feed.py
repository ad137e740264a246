"""Constants and helpers shared by the repayment and credit feeds."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.text import normalize_text

# A loan's updates are ordered by event time and ID, regardless of arrival order.
UPDATE_ORDER = ("updated_at", "update_id")
REPORT_ORDER = ("reported_at", "report_id")
# A report is late if it arrives more than this long after its event time.
LATE_ARRIVAL_THRESHOLD = timedelta(days=7)


def reported_status() -> Column:
    """Return an update's normalized, lower-case status, or null if missing or a deletion."""
    return F.when(~F.col("is_deleted"), normalize_text("loan_status"))


def split_by_arrival_time(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a feed into batches covering equal ranges of ``received_at``, oldest first.

    Feeds are stored roughly in arrival order, so each batch scans little data outside its range.
    """
    received_micros = F.unix_micros("received_at")
    first, last = feed.agg(F.min(received_micros), F.max(received_micros)).first()
    if first is None:
        return []
    bounds = (
        F.timestamp_micros(F.lit(first + (last + 1 - first) * i // num_batches))
        for i in range(num_batches + 1)
    )
    return [
        feed.filter((F.col("received_at") >= start) & (F.col("received_at") < end))
        for start, end in pairwise(bounds)
    ]
