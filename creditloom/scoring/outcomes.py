"""Scorecard validation against actual loan outcomes.

Every report first aggregates the extract to counts per score or point value. The number of groups
doesn't grow with the number of loans, so the windows over them stay small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import sum_counts, safe_divide
from creditloom.functions.statuses import charge_off_outcome
from creditloom.operators.columns import explode_rows
from creditloom.operators.groups import pad_empty_groups
from creditloom.schemas import SCORE
from creditloom.scoring.extract import get_graded_loans, score_extract
from creditloom.scoring.scorecard import STANDARD, Scorecard
from creditloom.scoring.scores import POINT_COLUMNS


def _get_closed_loans(extract: DataFrame, card: Scorecard) -> DataFrame:
    closed_loans = extract.withColumn("outcome", charge_off_outcome()).filter(
        F.isnotnull("outcome")
    )
    return get_graded_loans(closed_loans, card)


def _score_at_issue(card: Scorecard) -> Column:
    """Return the score excluding payment history and loan status, which leak the outcome."""
    leakage_pts = (
        F.col("payment_history_pts") + F.col("loan_status_pts") * card.financial_weight
    )
    return F.col("loan_score") - leakage_pts


def backtest(extract: DataFrame, card: Scorecard = STANDARD) -> DataFrame:
    """Measure how well the score separates repaid from charged-off loans, using exact AUC and KS.

    The 'full' variant uses the complete score; 'at_issue' excludes rules that leak the outcome.
    """
    variants = {"full": F.col("loan_score"), "at_issue": _score_at_issue(card)}
    variant_rows = explode_rows(
        *(
            {"variant": name, "score": score.cast(SCORE)}
            for name, score in variants.items()
        )
    )
    score_counts = (
        _get_closed_loans(extract, card)
        .select("outcome", variant_rows)
        .groupBy("variant", "score")
        .agg(
            F.count_if(F.col("outcome") == 0).alias("paid"),
            F.sum("outcome").alias("lost"),
        )
    )
    window = Window.partitionBy("variant")
    total_paid = F.sum("paid").over(window)
    total_charged_off = F.sum("lost").over(window)
    distributions = pad_empty_groups(
        score_counts, "variant", list(variants)
    ).withColumns(
        {
            "paid_here": safe_divide(F.col("paid"), total_paid),
            "lost_here": safe_divide(F.col("lost"), total_charged_off),
            "paid_so_far": safe_divide(
                F.sum("paid").over(window.orderBy("score")), total_paid
            ),
            "lost_so_far": safe_divide(
                F.sum("lost").over(window.orderBy("score")), total_charged_off
            ),
        }
    )
    return distributions.groupBy("variant").agg(
        sum_counts("paid").alias("paid"),
        sum_counts("lost").alias("charged_off"),
        F.sum(
            F.col("paid_here") * (F.col("lost_so_far") - F.col("lost_here") / 2)
        ).alias("auc"),
        F.max(F.abs(F.col("paid_so_far") - F.col("lost_so_far"))).alias("ks"),
    )


def cutoff_tradeoffs(
    extract: DataFrame, step: int = 50, card: Scorecard = STANDARD
) -> DataFrame:
    """Compute approval and charge-off rates for each cutoff on the score at issue.

    Closed loans are bucketed by rounding their score down to a multiple of ``step``. Each bucket's
    row gives the loans at or above its ``min_score``, their share of the total and their charge-offs.
    """
    min_score = (
        (F.floor(_score_at_issue(card) / step) * step).cast("int").alias("min_score")
    )
    bands = (
        _get_closed_loans(extract, card)
        .groupBy(min_score)
        .agg(F.count("*").alias("loans"), F.sum("outcome").alias("lost"))
    )
    window = Window.orderBy(F.desc("min_score"))
    approved = F.sum("loans").over(window)
    charged_off = F.sum("lost").over(window)
    return bands.select(
        "min_score",
        approved.alias("approved"),
        (approved / F.sum("loans").over(Window.partitionBy())).alias("approval_rate"),
        charged_off.alias("charged_off"),
        (charged_off / approved).alias("charge_off_rate"),
    )


def rule_outcomes(extract: DataFrame, card: Scorecard = STANDARD) -> DataFrame:
    """Compute loan counts and the charge-off rate per rule and point value.

    For a sound rule, the rate decreases as points increase. Null points form their own group.
    """
    return (
        score_extract(extract.withColumn("outcome", charge_off_outcome()), card)
        .unpivot("outcome", list(POINT_COLUMNS), "rule", "points")
        .groupBy("rule", F.col("points").cast(SCORE).alias("points"))
        .agg(
            F.count("*").alias("loans"),
            F.count("outcome").alias("finished_loans"),
            F.avg("outcome").alias("charge_off_rate"),
        )
    )
