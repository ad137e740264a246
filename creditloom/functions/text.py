"""String normalization and numeric parsing helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces and return null if the result is empty. Preserve tabs and case."""
    return null_if_empty(F.trim(text))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparison, returning null if the result is empty."""
    return F.lower(trim_to_null(text))


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def digits_to_int(text: Column | str) -> Column:
    """Parse the digits as an int ('10+ years' -> 10). Return null for no digits or on overflow."""
    return null_if_empty(F.regexp_replace(text, "[^0-9]+", "")).try_cast("int")


def is_zero_string(text: Column) -> Column:
    """Check whether the string is a decimal representation of zero, such as '0' or '-0.00'."""
    return matches_fully(text, r"[+-]?(?:0++(?:\.0*+)?|\.0++)")


def replace_overlong(text: Column, max_length: int, replacement: str) -> Column:
    """Replace strings longer than ``max_length`` with ``replacement``, preserving nulls."""
    return F.when(F.length(text) > max_length, replacement).otherwise(text)


def restrict_to(text: Column, allowed: Sequence[str], fallback: str | None) -> Column:
    """Return the string if it exactly matches an allowed value, otherwise ``fallback``."""
    return F.when(text.isin(*allowed), text).otherwise(fallback)
