"""Cleaning rules for customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.text import digits_to_int, replace_overlong
from creditloom.operators.columns import rename_columns, clean_text_columns
from creditloom.operators.imputation import fill_with_floor_mean, fill_with_medians
from creditloom.sources.scratch import checkpoint

_COLUMN_RENAMES = {
    "annual_inc": "annual_income",
    "addr_state": "address_state",
    "zip_code": "address_zipcode",
    "country": "address_country",
    "tot_hi_cred_lim": "total_high_credit_limit",
    "annual_inc_joint": "joint_annual_income",
}
STATE_CODE_LENGTH = 2
_UNKNOWN_STATE = "NA"


def has_income() -> Column:
    """Check whether a raw row has an income. Customers without one can't be assessed."""
    return F.isnotnull("annual_inc")


def get_valid_customers(raw: DataFrame) -> DataFrame:
    """Drop rows without an income, clean text, deduplicate and rename columns."""
    return rename_columns(
        clean_text_columns(raw.filter(has_income())).distinct(), _COLUMN_RENAMES
    )


def parse_customers(raw: DataFrame) -> DataFrame:
    """Apply ``clean_customers`` rules without imputation; unknown employment lengths stay null."""
    return get_valid_customers(raw).withColumns(
        {
            "emp_length": digits_to_int("emp_length"),
            "address_state": replace_overlong(
                F.col("address_state"), STATE_CODE_LENGTH, _UNKNOWN_STATE
            ),
        }
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Return valid customers with employment length in years and overlong states set to 'NA'.

    Missing employment lengths are imputed with the floor of the mean over the valid rows.
    """
    return fill_with_floor_mean(parse_customers(raw), "emp_length")


def impute_medians(raw: DataFrame) -> DataFrame:
    """Return valid customers' employment lengths and credit limits with median imputation."""
    measures_df = checkpoint(
        parse_customers(raw).select(
            "member_id",
            "emp_length",
            "total_high_credit_limit",
            F.isnull("emp_length").alias("length_missing"),
            F.isnull("total_high_credit_limit").alias("limit_missing"),
        )
    )
    # Averaging the two middle values requires one extra decimal place.
    dtypes = {"emp_length": "decimal(11,1)", "total_high_credit_limit": "decimal(19,3)"}
    imputed_df = fill_with_medians(measures_df, list(dtypes))
    return imputed_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in dtypes.items()}
    )
