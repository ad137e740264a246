"""Helpers for parsing month strings like 'Mar-2019' and bucketing timestamps in UTC."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.text import matches_fully

# Default as-of date for the extract and the loan book.
EXTRACT_DATE = date(2023, 12, 31)

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS)})-[1-9][0-9]{{3}}"


def parse_year(text: Column) -> Column:
    """Extract the year from a string like 'Mar-2019'. Any other format returns null."""
    return F.when(
        matches_fully(text, _MONTH_PATTERN), F.substring(text, 5, 4).try_cast("int")
    )


def parse_month(text: Column) -> Column:
    """Parse a string like 'Mar-2019' to the month's first day. Any other format returns null."""
    month = F.find_in_set(F.substring(text, 1, 3), F.lit(",".join(_MONTHS)))
    return F.make_date(parse_year(text), month, F.lit(1))


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds between two timestamps."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")
