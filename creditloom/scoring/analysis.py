"""Reason codes, ranking, drift monitoring and audit sampling for extract scores.

A score comes from ten rules with a few outcomes each, so score cardinality doesn't grow with the
loan count: the standard scorecard only produces multiples of 1/8 up to 2850. Exact ranks are
therefore computed from counts per score, without sorting the loans.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.dates import parse_year
from creditloom.functions.numbers import sum_columns, exact_mean
from creditloom.operators.groups import value_counts
from creditloom.schemas import SCORE
from creditloom.scoring import scores
from creditloom.scoring.extract import get_graded_loans, score_extract
from creditloom.scoring.rules import FINAL_GRADES, NO_GRADE
from creditloom.scoring.scorecard import STANDARD, Scorecard
from creditloom.sources.scratch import checkpoint

_MAX_REASON_CODES = 3
# Additive smoothing for grade counts, which avoids log(0) when a grade has no loans.
_PSEUDO_COUNT = 0.5


def _grade_counts() -> dict[str, Column]:
    """Return count aggregates for each final grade and for ungraded rows."""
    grade = F.col("loan_final_grade")
    counts = {
        f"final_{letter.lower()}": F.count_if(grade == letter)
        for letter in FINAL_GRADES
    }
    return counts | {"ungraded": F.count_if(grade.isNull())}


def reason_codes(extract: DataFrame, card: Scorecard = STANDARD) -> DataFrame:
    """Return the three rules that lower each graded loan's score the most, with their losses."""
    max_points = scores.best_points(card)
    score_deltas = (
        F.struct(
            ((F.col(rule) - max_points[rule]) * weight).cast(SCORE).alias("change"),
            F.lit(rule).alias("rule"),
        )
        for component, weight in scores.component_weights(card).items()
        for rule in scores.COMPONENTS[component]
    )
    sorted_shortfalls = F.sort_array(
        F.filter(F.array(*score_deltas), lambda x: x["change"] < 0)
    )
    reason_columns = []
    for index in range(_MAX_REASON_CODES):
        shortfall = F.get("shortfalls", index)
        reason_columns.append(shortfall["rule"].alias(f"reason_{index + 1}"))
        reason_columns.append((-shortfall["change"]).alias(f"loss_{index + 1}"))
    ranked = get_graded_loans(extract, card).withColumn("shortfalls", sorted_shortfalls)
    return ranked.select("loan_id", "loan_score", *reason_columns)


def percentile_ranks(extract: DataFrame, card: Scorecard = STANDARD) -> DataFrame:
    """Return each graded loan's rank, percentile and decile in the extract; decile 1 is best."""
    loans = checkpoint(get_graded_loans(extract, card).select("loan_id", "loan_score"))
    running_count = F.sum("total").over(Window.orderBy("loan_score"))
    total_count = F.sum("total").over(Window.partitionBy())
    ranks = value_counts(loans, ["loan_score"]).select(
        "loan_score",
        (total_count - running_count + 1).alias("score_rank"),
        (running_count / total_count).alias("percentile"),
        (F.call_function("div", 10 * (total_count - running_count), total_count) + 1)
        .cast("int")
        .alias("decile"),
    )
    # Safe to broadcast: there is at most one row per possible score, regardless of the loan count.
    return loans.join(F.broadcast(ranks), "loan_score").select(
        "loan_id", *ranks.columns
    )


def grade_agreement(extract: DataFrame, card: Scorecard = STANDARD) -> DataFrame:
    """Return the loan counts by final grade and the mean score for each lender grade."""
    return (
        score_extract(extract, card)
        .groupBy(F.coalesce("grade", F.lit("missing")).alias("lender_grade"))
        .agg(
            F.count("*").alias("loans"),
            *(count.alias(name) for name, count in _grade_counts().items()),
            exact_mean("loan_score").alias("mean_score"),
        )
    )


def grade_drift(extract: DataFrame, card: Scorecard = STANDARD) -> DataFrame:
    """Compute the population stability index (PSI) of grades per issue year vs. the prior year."""
    extract_with_year = extract.withColumn("issue_year", parse_year(F.col("issue_d")))
    counts = _grade_counts()
    smoothed_total = F.count("*") + _PSEUDO_COUNT * len(counts)
    yearly_shares = (
        score_extract(extract_with_year.filter(F.isnotnull("issue_year")), card)
        .groupBy("issue_year")
        .agg(
            F.count("*").alias("loans"),
            *(
                ((count + _PSEUDO_COUNT) / smoothed_total).alias(name)
                for name, count in counts.items()
            ),
        )
    )
    # An unpartitioned window is safe here: there is at most one row per four-digit year.
    previous_year_window = Window.orderBy("issue_year").rangeBetween(-1, -1)

    def compute_psi_term(name: str) -> Column:
        current_share = F.col(name)
        previous_share = F.first(name).over(previous_year_window)
        return (current_share - previous_share) * F.log(current_share / previous_share)

    return yearly_shares.select(
        "issue_year",
        "loans",
        sum_columns(map(compute_psi_term, counts)).alias("stability_index"),
    )


def audit_sample(
    extract: DataFrame,
    fraction: float = 0.02,
    seed: int = 42,
    card: Scorecard = STANDARD,
) -> DataFrame:
    """Sample distinct loans, stratified by final grade, with at least one loan per stratum.

    Sampling uses a hash of the loan ID, grade and seed, so it doesn't depend on row order.
    """
    grade = F.coalesce("loan_final_grade", F.lit(NO_GRADE)).alias("loan_final_grade")
    sample_key = F.xxhash64(F.lit(seed), "loan_id", "loan_final_grade") / 2.0**64 + 0.5
    loans_with_id = score_extract(extract, card).filter(F.isnotnull("loan_id"))
    population = checkpoint(
        loans_with_id.select("loan_id", grade).distinct()
    ).withColumn("lot", sample_key)
    # Safe to broadcast: there are at most seven strata.
    strata = population.groupBy("loan_final_grade").agg(
        F.count("*").alias("stratum_size"), F.min("lot").alias("lowest_lot")
    )
    return (
        population.join(F.broadcast(strata), "loan_final_grade")
        .filter((F.col("lot") < fraction) | (F.col("lot") == F.col("lowest_lot")))
        .select("loan_id", "loan_final_grade", "stratum_size")
    )
