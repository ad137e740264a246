"""Score the book with alternative scorecards, or including borrowers that the main job skips."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import exact_mean
from creditloom.schemas import WIDE_SCORE
from creditloom.scoring import scores
from creditloom.scoring.book import Book, score_facts, build_scoring_facts
from creditloom.scoring.rules import NO_GRADE
from creditloom.scoring.scorecard import STANDARD, Scorecard
from creditloom.sources.scratch import stage_as_parquet

# Approximate maximum batch size, since each batch of scorecards is sent to every task.
_SCORECARDS_PER_PASS = 1000


def _apply_scorecards(facts: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Score each fact row once per scorecard. The book's joins run only once."""
    num_batches = math.ceil(scorecards.count() / _SCORECARDS_PER_PASS) or 1
    if num_batches > 1:
        facts = stage_as_parquet(facts)
    batch_id = F.pmod(F.xxhash64("scorecard"), F.lit(num_batches))

    def cross_join_batch(index: int) -> DataFrame:
        cards = scorecards.filter(batch_id == index).agg(F.collect_list(F.struct("*")))
        return facts.select("*", F.inline(cards.scalar()))

    facts_with_cards = reduce(
        DataFrame.union, map(cross_join_batch, range(num_batches))
    )
    return score_facts(facts_with_cards, Scorecard.from_columns(), WIDE_SCORE)


def scores_by_scorecard(book: Book, scorecards: DataFrame) -> DataFrame:
    """Score the book with each scorecard in the ``scorecards`` table."""
    scored = _apply_scorecards(build_scoring_facts(book), scorecards)
    return scored.select("scorecard", "member_id", *scores.SCORE_COLUMNS)


def grade_migration(
    book: Book, scorecards: DataFrame, current_card: Scorecard = STANDARD
) -> DataFrame:
    """Compute the loan count and mean score change per scorecard and grade transition."""
    baseline = score_facts(build_scoring_facts(book), current_card).withColumnsRenamed(
        {"loan_score": "current_score", "loan_final_grade": "current_grade"}
    )
    return (
        _apply_scorecards(baseline, scorecards)
        .groupBy(
            "scorecard",
            F.coalesce("current_grade", F.lit(NO_GRADE)).alias("from_grade"),
            F.coalesce("loan_final_grade", F.lit(NO_GRADE)).alias("to_grade"),
        )
        .agg(
            F.count("*").alias("loans"),
            exact_mean(F.col("loan_score") - F.col("current_score")).alias(
                "mean_score_change"
            ),
        )
    )


def scores_with_clean_borrowers(book: Book, card: Scorecard = STANDARD) -> DataFrame:
    """The book's scores, also for members who were never delinquent."""
    return score_facts(build_scoring_facts(book, clean_borrowers=True), card).select(
        "member_id",
        *scores.SCORE_COLUMNS,
        F.col("in_delinquencies").alias("has_delinquency_history"),
    )
