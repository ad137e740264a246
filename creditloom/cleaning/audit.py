"""Data quality audits of the rows dropped and the values changed during cleaning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.cleaning import customers, defaulters, loans, repayments
from creditloom.cleaning.datasets import DATASETS, read_cleaned, read_csv_copy
from creditloom.concurrency import map_concurrently
from creditloom.functions.conditions import all_not_null, any_of, first_match
from creditloom.functions.numbers import sum_counts, safe_divide, sanitize_counter
from creditloom.functions.text import digits_to_int, is_zero_string
from creditloom.operators.columns import (
    explode_rows,
    union_datasets,
    clean_text_columns,
)
from creditloom.operators.groups import value_counts
from creditloom.operators.skew import repeat_rows
from creditloom.sources.files import write_parquet
from creditloom.sources.lake import Lake
from creditloom.sources.tables import EntityLoader


def row_counts(raw: EntityLoader) -> DataFrame:
    """Count the input and output rows of each filtering step, in one pass per entity."""
    total = F.count("*")
    complete_loans = F.count_if(all_not_null(loans.REQUIRED_COLUMNS))
    is_complete = all_not_null(repayments.REQUIRED)
    complete = F.count_if(is_complete)
    paid = F.count_if(is_complete & repayments.has_payments())
    counts = {
        "customers": _count_rows_per_step(
            _count_customer_duplicates(raw("customers")),
            {
                "distinct": (sum_counts("copies"), total),
                "income": (total, F.count_if(customers.has_income())),
            },
        ),
        "loans": _count_rows_per_step(
            loans.trim_loan_columns(raw("loans")), {"complete": (total, complete_loans)}
        ),
        "repayments": _count_rows_per_step(
            raw("repayments"), {"complete": (total, complete), "paid": (complete, paid)}
        ),
        "defaulters": _count_rows_per_step(
            raw("defaulters"),
            {
                "delinquencies": (total, F.count_if(defaulters.was_delinquent())),
                "record_members": (total, F.count_if(defaulters.is_flagged())),
                "record_details": (total, total),
            },
        ),
    }
    return union_datasets(counts, "dataset").withColumn(
        "rows_dropped", F.col("rows_in") - F.col("rows_out")
    )


def _count_rows_per_step(
    df: DataFrame, steps: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Return one row per step, given aggregate expressions for its input and output counts."""
    step_counts = (
        F.struct(
            F.lit(step).alias("step"),
            rows_in.alias("rows_in"),
            rows_out.alias("rows_out"),
        )
        for step, (rows_in, rows_out) in steps.items()
    )
    return df.agg(F.array(*step_counts).alias("steps")).select(F.inline("steps"))


def repair_counts(raw: EntityLoader) -> DataFrame:
    """For each repair, count the retained rows and those with a value changed or nulled.

    A spike in the changed share between loads indicates a problem in the source data.
    """
    counters = [sanitize_counter(name) for name in defaulters.COUNTERS]
    is_valid_repayment = all_not_null(repayments.REQUIRED) & repayments.has_payments()
    counts = {
        "customers": _count_repairs(
            customers.get_valid_customers(raw("customers")),
            length_filled=digits_to_int("emp_length").isNull(),
            state_replaced=F.length("address_state") > customers.STATE_CODE_LENGTH,
        ),
        "loans": _count_repairs(
            loans.trim_loan_columns(raw("loans")).filter(
                all_not_null(loans.REQUIRED_COLUMNS)
            ),
            term_lost=loans.parse_term_years("term").isNull(),
            purpose_replaced=~F.col("purpose").isin(
                *loans.PURPOSES, loans.UNKNOWN_PURPOSE
            ),
        ),
        "repayments": _count_repairs(
            repayments.trim_repayment_columns(
                raw("repayments").filter(is_valid_repayment)
            ),
            total_repaired=repayments.is_total_missing(),
            date_cleared=is_zero_string(F.col("last_pymnt_d"))
            | is_zero_string(F.col("next_pymnt_d")),
        ),
        "defaulters": _count_repairs(
            raw("defaulters"),
            counter_filled=any_of(counter.isNull() for counter in counters),
            counter_truncated=any_of(counter % 1 != 0 for counter in counters),
        ),
    }
    changed_share = safe_divide(F.col("rows_changed"), F.col("rows_kept"))
    return union_datasets(counts, "dataset").withColumn("changed_share", changed_share)


def _count_repairs(df: DataFrame, **repairs: Column) -> DataFrame:
    """Return one row of counts per repair, given the condition that triggers each repair."""
    change_counts = (
        F.count_if(condition).alias(name) for name, condition in repairs.items()
    )
    counts_df = df.agg(F.count("*").alias("rows_kept"), *change_counts)
    unpivoted_df = counts_df.unpivot(
        "rows_kept", list(repairs), "repair", "rows_changed"
    )
    return unpivoted_df.select("repair", "rows_kept", "rows_changed")


def _count_customer_duplicates(raw: DataFrame) -> DataFrame:
    return value_counts(clean_text_columns(raw), raw.columns, "copies")


def rejected_customers(raw: DataFrame) -> DataFrame:
    """Return rejected customer rows with cleaned text and a rejection ``reason``."""
    rejections = explode_rows(
        {"reason": "duplicate", "times": F.col("copies") - 1},
        {
            "reason": "missing_annual_inc",
            "times": (~customers.has_income()).cast("long"),
        },
    )
    return repeat_rows(
        _count_customer_duplicates(raw).select(*raw.columns, rejections), "times"
    )


def rejected_loans(raw: DataFrame) -> DataFrame:
    """Return rejected loan rows with cleaned text and a rejection ``reason``."""
    reason = first_match(_missing_value_checks(loans.REQUIRED_COLUMNS))
    return (
        loans.trim_loan_columns(raw)
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
    )


def rejected_repayments(raw: DataFrame) -> DataFrame:
    """Return rejected repayment rows with cleaned text and a rejection ``reason``."""
    zero_total_check = (~repayments.has_payments(), "zero_total")
    reason = first_match(
        [*_missing_value_checks(repayments.REQUIRED), zero_total_check]
    )
    return (
        repayments.trim_repayment_columns(raw)
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
    )


def _missing_value_checks(required_columns: Sequence[str]) -> list[tuple[Column, str]]:
    return [(F.isnull(name), f"missing_{name}") for name in required_columns]


def write_rejected_rows(lake: Lake, raw: EntityLoader) -> DataFrame:
    """Quarantine each entity's rejected rows in the bad zone and return their keys and reasons."""
    rejections = {
        "customers": (rejected_customers, "member_id"),
        "loans": (rejected_loans, "loan_id"),
        "repayments": (rejected_repayments, "loan_id"),
    }

    def quarantine_rows(entity: str) -> DataFrame:
        get_rejected, key_column = rejections[entity]
        rejected_df = write_parquet(
            get_rejected(raw(entity)), lake.bad(f"rejected_{entity}")
        )
        return rejected_df.select(F.col(key_column).alias("record_key"), "reason")

    return union_datasets(
        map_concurrently(lake.spark, quarantine_rows, rejections), "dataset"
    )


def reconcile_csv_copies(lake: Lake) -> DataFrame:
    """Return the Parquet and CSV row counts of each dataset and whether the copies match.

    Compares sums of row hashes, which is order-independent and avoids shuffling the rows.
    """

    def hash_rows(df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        return df.select(F.xxhash64("*", *map(F.isnull, df.columns)).alias("hash"))

    def compare_copies(name: str) -> DataFrame:
        copies = {"parquet": read_cleaned(lake, name), "csv": read_csv_copy(lake, name)}
        hashes_df = union_datasets(
            {fmt: hash_rows(df) for fmt, df in copies.items()}, "kind"
        )
        is_csv = F.col("kind") == "csv"
        row_hash = F.col("hash").cast("decimal(28,0)")
        return hashes_df.agg(
            F.count_if(~is_csv).alias("parquet_rows"),
            F.count_if(is_csv).alias("csv_rows"),
            (sum_counts(F.when(is_csv, -row_hash).otherwise(row_hash)) == 0).alias(
                "identical"
            ),
        )

    return union_datasets({name: compare_copies(name) for name in DATASETS}, "dataset")


def purpose_counts(cleaned_loans: DataFrame) -> DataFrame:
    """Count loans per purpose, most frequent first, with the rank in ``sort_no``."""
    # At most 15 purposes remain after cleaning, so an unpartitioned window is safe.
    rank = (
        F.row_number()
        .over(Window.orderBy(F.desc("total"), "loan_purpose"))
        .cast("long")
    )
    counts_df = value_counts(cleaned_loans, ["loan_purpose"])
    return counts_df.withColumn("sort_no", rank).orderBy("sort_no")


def profile_employment_lengths(raw_customers: DataFrame) -> DataFrame:
    """Return each distinct employment length with its row count, parsed years and imputed years."""
    counts_df = value_counts(
        customers.get_valid_customers(raw_customers), ["emp_length"]
    )
    parsed_df = counts_df.withColumn("parsed_years", digits_to_int("emp_length"))
    years = F.col("parsed_years")
    row_count = F.col("total")
    mean = safe_divide(
        F.sum(years * row_count), F.sum(F.when(years.isNotNull(), row_count))
    )
    fill_value = parsed_df.agg(F.floor(mean).cast("int")).scalar()
    return parsed_df.withColumn("filled_years", F.coalesce(years, fill_value))


def profile_payment_dates(raw_repayments: DataFrame) -> DataFrame:
    """Count null, zero and other values in both payment date columns of valid repayments."""

    def profile_column(name: str) -> Column:
        is_zero = is_zero_string(F.col(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(F.isnull(name)).alias("null_dates"),
            F.count_if(is_zero).alias("zero_dates"),
            F.count_if(~is_zero).alias("other_dates"),
        )

    profiles = F.array(*map(profile_column, repayments.DATE_COLUMNS)).alias("audits")
    return (
        repayments.get_valid_repayments(raw_repayments)
        .agg(profiles)
        .select(F.inline("audits"))
    )
