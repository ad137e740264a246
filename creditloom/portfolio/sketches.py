"""Approximate aggregates from mergeable sketches, built in one pass without shuffling the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.dates import parse_year
from creditloom.functions.keys import member_key
from creditloom.functions.text import normalize_text
from creditloom.operators.hot_keys import get_shuffle_partitions
from creditloom.sources.files import write_parquet
from creditloom.sources.lake import Lake

MEASURES = ("annual_inc", "tot_hi_cred_lim", "funded_amnt", "int_rate")
PERCENTILES = (1, 25, 50, 75, 99)

# 2^14 HyperLogLog (HLL) registers take 16 kB and have a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5000
# With this many counters, a title's count is off by at most 0.03% of all rows.
_MAX_TRACKED_TITLES = 10_000


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count based on cluster size, since each task adds a sketch to merge."""
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def store_borrower_sketches(lake: Lake, extract: DataFrame) -> DataFrame:
    """Write the count of ``loans`` and an HLL ``sketch`` of borrowers for each ``issue_year``."""
    sketches = (
        _limit_partitions(extract)
        .groupBy(parse_year(F.col("issue_d")).alias("issue_year"))
        .agg(
            F.count("*").alias("loans"),
            F.hll_sketch_agg(member_key(), _REGISTER_BITS).alias("sketch"),
        )
        .filter(F.isnotnull("issue_year"))
    )
    return write_parquet(sketches, lake.processed("borrower_sketches"))


def estimate_distinct_borrowers(sketches: DataFrame, years: Sequence[int]) -> int:
    """Estimate distinct borrowers across the given years without rescanning the loans."""
    selected_sketches = sketches.filter(F.col("issue_year").isin(*years))
    return selected_sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).first()[0]


def estimate_borrowers_by_year(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct borrower counts."""
    # An unpartitioned window is safe: four-digit years bound the sketches to what fits in one task.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("issue_year"))
    return sketches.select(
        "issue_year",
        "loans",
        F.hll_sketch_estimate("sketch").alias("borrowers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("borrowers_to_date"),
    )


def amount_quantiles(
    extract: DataFrame,
    measures: Sequence[str] = MEASURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles per lender grade and measure. Each estimate is an observed value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(measure, probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for measure in measures
    )
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        _limit_partitions(extract)
        .groupBy("grade")
        .agg(F.array(*summaries).alias("summaries"))
        .select("grade", F.inline("summaries"))
        .select("*", F.explode(estimates_by_percentile).alias("percentile", "estimate"))
        .select("grade", "measure", "percentile", "value_count", "estimate")
    )


def frequent_job_titles(extract: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return job titles on at least ``min_share`` of rows with a title, ignoring case and spacing.

    The sketch never undercounts, so none are missed, but titles just below the threshold may appear.
    """
    title = F.regexp_replace(normalize_text("emp_title"), " {2,}", " ")
    num_candidates = math.ceil(2 / min_share)
    summary = _limit_partitions(extract.select(title.alias("title")).dropna()).agg(
        F.count("*").alias("titled_rows"),
        F.expr(f"approx_top_k(title, {num_candidates}, {_MAX_TRACKED_TITLES})").alias(
            "top"
        ),
    )
    return (
        summary.select(
            "titled_rows", F.inline("top").alias("job_title", "estimated_loans")
        )
        .filter(F.col("estimated_loans") / F.col("titled_rows") >= min_share)
        .drop("titled_rows")
    )
