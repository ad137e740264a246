"""Rules that extract rows must meet for cleaning and scoring to make sense of them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.customers import STATE_CODE_LENGTH, has_income
from creditloom.cleaning.defaulters import COUNTERS
from creditloom.cleaning.repayments import is_total_missing
from creditloom.functions.conditions import any_of
from creditloom.functions.text import matches_fully, trim_to_null
from creditloom.operators.groups import find_duplicate_keys
from creditloom.operators.skew import salted_join
from creditloom.sources.files import write_parquet
from creditloom.sources.lake import Lake
from creditloom.sources.scratch import stage_as_parquet


def _violation_conditions() -> dict[str, Column]:
    """For each rule, whether the row breaks it; null means that it doesn't."""
    grade = trim_to_null("grade")
    sub_grade = trim_to_null("sub_grade")
    grades_fit = matches_fully(sub_grade, "[A-G][1-5]") & (
        F.substring(sub_grade, 1, 1) == grade
    )
    return {
        "id_missing": F.isnull("tidy_id"),
        "id_repeated": F.isnotnull("total_count"),
        "income_missing": ~has_income(),
        "state_too_long": F.length(trim_to_null("addr_state")) > STATE_CODE_LENGTH,
        "negative_total": F.col("total_pymnt") < 0,
        "zero_total_with_principal": is_total_missing(),
        "sub_grade_mismatch": ~grades_fit.eqNullSafe(True),
        # The remainder of NaN and of infinity is NaN, which differs from 0.
        "counter_not_whole": any_of(
            (each < 0) | (each % 1 != 0) for each in map(F.col, COUNTERS)
        ),
    }


def find_invalid_rows(extract: DataFrame) -> DataFrame:
    """The rows that break a rule, as given, each with the names of its ``broken_rules``."""
    keyed = extract.withColumn("tidy_id", trim_to_null("id"))
    # Once stored, the list has a known size, and if it is short the extract need not be shuffled.
    repeated = stage_as_parquet(find_duplicate_keys(keyed, "tidy_id"))
    broken = F.array_compact(
        F.array(*(F.when(rule, name) for name, rule in _violation_conditions().items()))
    )
    return (
        salted_join(keyed, repeated, ["tidy_id"], "left", spread_by=["total_pymnt"])
        .filter(any_of(_violation_conditions().values()))
        .select(*extract.columns, broken.alias("broken_rules"))
    )


def validate(lake: Lake, extract: DataFrame) -> DataFrame:
    """Write the offending rows to the bad zone, and count the violations of each rule."""
    quarantined = write_parquet(
        find_invalid_rows(extract), lake.bad("invalid_extract_rows")
    )
    names = list(_violation_conditions())
    violations = quarantined.agg(
        *(
            F.count_if(F.array_contains("broken_rules", name)).alias(name)
            for name in names
        )
    )
    return violations.unpivot([], names, "rule_name", "violations").withColumn(
        "total_rows", extract.agg(F.count("*")).scalar()
    )
