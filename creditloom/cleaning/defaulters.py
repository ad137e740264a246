"""Cleaning rules for credit histories, which are split into three datasets."""

from pyspark.sql import Column, DataFrame

from creditloom.functions.conditions import any_of
from creditloom.functions.numbers import int_or_zero, sanitize_counter
from creditloom.operators.columns import clean_text_columns

RECORD_COUNTERS = ("pub_rec", "pub_rec_bankruptcies", "inq_last_6mths")
COUNTERS = ("delinq_2yrs", *RECORD_COUNTERS)


def was_delinquent() -> Column:
    """Check whether a raw row has a delinquency, either in the last two years or earlier."""
    return (int_or_zero("delinq_2yrs") > 0) | (
        sanitize_counter("mths_since_last_delinq") > 0
    )


def is_flagged() -> Column:
    """Check whether a raw row has a public record, a bankruptcy or a recent credit enquiry."""
    return any_of(sanitize_counter(name) > 0 for name in RECORD_COUNTERS)


def delinquencies(raw: DataFrame) -> DataFrame:
    """Return rows with a delinquency, casting their counts to integers."""
    return clean_text_columns(raw.filter(was_delinquent())).select(
        "member_id",
        int_or_zero("delinq_2yrs").alias("delinq_2yrs"),
        "delinq_amnt",
        sanitize_counter("mths_since_last_delinq")
        .cast("int")
        .alias("mths_since_last_delinq"),
    )


def get_flagged_records(raw: DataFrame) -> DataFrame:
    """Return flagged rows without truncating their counts or filling nulls."""
    counters = (sanitize_counter(name).alias(name) for name in RECORD_COUNTERS)
    return clean_text_columns(raw.filter(is_flagged())).select("member_id", *counters)


def record_members(raw: DataFrame) -> DataFrame:
    """Return the member ID of each flagged row."""
    return get_flagged_records(raw).select("member_id")


def record_details(raw: DataFrame) -> DataFrame:
    """Return each row's public record, bankruptcy and enquiry counts as integers (0 if unknown)."""
    counters = (int_or_zero(name).alias(name) for name in RECORD_COUNTERS)
    return clean_text_columns(raw).select("member_id", *counters)
