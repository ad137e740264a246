"""Weight of evidence (WoE) and information value (IV) of charge-off risk factors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.defaulters import COUNTERS
from creditloom.functions.conditions import first_match
from creditloom.functions.text import trim_to_null
from creditloom.learning.risk import finished_loans
from creditloom.sources.scratch import checkpoint

_CATEGORICAL_FACTORS = (
    "grade",
    "home_ownership",
    "emp_length",
    "verification_status",
    "purpose",
    "term",
)
_COUNTER_BANDS = {"6+": 6, "3-5": 3, "1-2": 1, "0": 0}
_MISSING = "missing"
# Additive smoothing for both outcome counts, so WoE stays finite in single-outcome bands.
_PSEUDO_COUNT = 0.5


def _bin_counter(counter: Column) -> Column:
    cases = (
        (counter >= lower_bound, band) for band, lower_bound in _COUNTER_BANDS.items()
    )
    return first_match([(F.isnan(counter), _MISSING), *cases], _MISSING)


def compute_factor_strength(extract: DataFrame) -> DataFrame:
    """Compute outcome counts and weight of evidence per band, and information value per factor."""
    bands = {
        name: F.coalesce(trim_to_null(name), F.lit(_MISSING))
        for name in _CATEGORICAL_FACTORS
    }
    bands |= {name: _bin_counter(F.col(name)) for name in COUNTERS}
    outcome = F.col("charged_off")
    counts = checkpoint(
        finished_loans(extract)
        .withColumns(bands)
        .unpivot("charged_off", list(bands), "factor", "band")
        .groupBy("factor", "band")
        .agg(F.sum(1 - outcome).alias("paid"), F.sum(outcome).alias("charged_off"))
    )
    good_count = F.col("paid") + _PSEUDO_COUNT
    bad_count = F.col("charged_off") + _PSEUDO_COUNT
    good_share = good_count / F.col("all_paid")
    bad_share = bad_count / F.col("all_lost")
    with_woe = _with_factor_sums(
        counts, all_paid=good_count, all_lost=bad_count
    ).withColumn("weight_of_evidence", F.log(good_share / bad_share))
    iv_term = (good_share - bad_share) * F.col("weight_of_evidence")
    return _with_factor_sums(with_woe, information_value=iv_term).drop(
        "all_paid", "all_lost"
    )


def _with_factor_sums(bands: DataFrame, **exprs: Column) -> DataFrame:
    """Add per-factor sums to each band. Unexpected free text can make band cardinality very high."""
    sums = bands.groupBy("factor").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    # Safe to broadcast: there is only one row for each of the ten factors.
    return bands.join(F.broadcast(sums), "factor")
