"""Cleaning rules for repayments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.conditions import all_not_null
from creditloom.functions.numbers import sum_columns
from creditloom.functions.text import is_zero_string
from creditloom.operators.columns import rename_columns, clean_text_columns
from creditloom.schemas import MONEY, RAW_REPAYMENTS

PAYMENT_COMPONENTS = ("total_rec_prncp", "total_rec_int", "total_rec_late_fee")
REQUIRED = (*PAYMENT_COMPONENTS, "total_pymnt", "last_pymnt_amnt")
DATE_COLUMNS = ("last_payment_date", "next_payment_date")

_COLUMN_RENAMES = {
    "total_rec_prncp": "total_principal_received",
    "total_rec_int": "total_interest_received",
    "total_rec_late_fee": "total_late_fee_received",
    "total_pymnt": "total_payment_received",
    "last_pymnt_amnt": "last_payment_amount",
    "last_pymnt_d": "last_payment_date",
    "next_pymnt_d": "next_payment_date",
}


def is_total_missing() -> Column:
    """Check whether a raw row has principal received but a total payment of zero."""
    return (F.col("total_pymnt") == 0) & (F.col("total_rec_prncp") != 0)


def _repaired_total() -> Column:
    component_sum = sum_columns(map(F.col, PAYMENT_COMPONENTS))
    return F.when(is_total_missing(), component_sum).otherwise(F.col("total_pymnt"))


def has_payments() -> Column:
    """Check whether a raw row's total payment is nonzero after repair."""
    return _repaired_total() != 0


def trim_repayment_columns(raw: DataFrame) -> DataFrame:
    """Clean the text columns that belong to the raw repayment schema."""
    return clean_text_columns(raw, RAW_REPAYMENTS.names)


def get_valid_repayments(raw: DataFrame) -> DataFrame:
    """Return complete, nonzero repayments with totals repaired and columns renamed."""
    valid_df = trim_repayment_columns(
        raw.filter(all_not_null(REQUIRED) & has_payments())
    )
    repaired_df = valid_df.withColumn("total_pymnt", _repaired_total().try_cast(MONEY))
    return rename_columns(repaired_df, _COLUMN_RENAMES)


def clean_repayments(raw: DataFrame) -> DataFrame:
    """Return valid repayments with placeholder dates like '0.0' set to null.

    Columns outside the repayment schema pass through, so this also works on the extract and the
    servicing feed.
    """
    return get_valid_repayments(raw).withColumns(
        {
            name: F.when(~is_zero_string(F.col(name)), F.col(name))
            for name in DATE_COLUMNS
        }
    )


def inconsistent_payments(raw: DataFrame) -> DataFrame:
    """Return complete rows whose total needs repair, adding a ``repaired_total`` column."""
    invalid_df = trim_repayment_columns(
        raw.filter(all_not_null(REQUIRED) & is_total_missing())
    )
    return rename_columns(
        invalid_df.withColumn("repaired_total", _repaired_total()), _COLUMN_RENAMES
    )
