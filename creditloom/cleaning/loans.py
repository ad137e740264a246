"""Cleaning rules for loans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.conditions import all_not_null
from creditloom.functions.text import digits_to_int, restrict_to
from creditloom.operators.columns import rename_columns, clean_text_columns
from creditloom.schemas import RAW_LOANS

# Valid loan purpose codes.
PURPOSES = (
    "debt_consolidation",
    "credit_card",
    "home_improvement",
    "other",
    "major_purchase",
    "medical",
    "small_business",
    "car",
    "vacation",
    "moving",
    "house",
    "wedding",
    "renewable_energy",
    "educational",
)
# Fallback for unrecognized purposes, distinct from the borrower-selected code 'other'.
UNKNOWN_PURPOSE = "Other"

REQUIRED_COLUMNS = tuple(
    name for name in RAW_LOANS.names if name not in ("loan_id", "member_id", "title")
)

_COLUMN_RENAMES = {
    "loan_amnt": "loan_amount",
    "funded_amnt": "funded_amount",
    "term": "loan_term_years",
    "int_rate": "interest_rate",
    "installment": "monthly_installment",
    "issue_d": "issue_date",
    "purpose": "loan_purpose",
    "title": "loan_title",
}


def parse_term_years(term: Column | str) -> Column:
    """Parse a term like '42 months' into whole years, or null if it contains no number."""
    return (digits_to_int(term) / 12).cast("int")


def trim_loan_columns(raw: DataFrame) -> DataFrame:
    """Clean the text columns that belong to the raw loan schema."""
    return clean_text_columns(raw, RAW_LOANS.names)


def clean_loans(raw: DataFrame) -> DataFrame:
    """Drop incomplete loans, convert terms to years and replace unrecognized purposes.

    Columns outside the loan schema pass through, so this also works on wider DataFrames.
    """
    complete_df = trim_loan_columns(raw).filter(all_not_null(REQUIRED_COLUMNS))
    normalized_df = complete_df.withColumns(
        {
            "term": parse_term_years("term"),
            "purpose": restrict_to(F.col("purpose"), PURPOSES, UNKNOWN_PURPOSE),
        }
    )
    return rename_columns(normalized_df, _COLUMN_RENAMES)
