"""Scoring jobs over a directory of input tables. Writes go to a scratch lake if none is given.

Unless noted otherwise, jobs use the standard scorecard with overrides from the session's
``spark.creditloom.scorecard.*`` settings.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.cleaning.datasets import LOAN_BOOK_DATASETS, clean_and_write
from creditloom.concurrency import run_concurrently
from creditloom.functions.dates import EXTRACT_DATE
from creditloom.publishing.tables import CLEANED_TABLES, publish_cleaned
from creditloom.quality.repeated_members import bad_members, store_bad_members
from creditloom.scoring import analysis, book, coverage, history, outcomes, variants
from creditloom.scoring.extract import LOAN_SCORE_COLUMNS, score_extract
from creditloom.scoring.further_factors import score_with_additional_factors
from creditloom.scoring.rescoring import CurrentScores, find_score_changes
from creditloom.scoring.scorecard import Scorecard
from creditloom.sources.lake import Lake
from creditloom.sources.tables import (
    create_entity_loader,
    read_table,
    read_table_if_present,
)


def _read_book(spark: SparkSession, data_dir: str) -> book.Book:
    return book.Book.from_raw(create_entity_loader(spark, data_dir))


def _read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_extract")


def loan_scores(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Clean and publish the loan book, then write each loan's score and grade (A to F).

    Borrowers with duplicate keys or no delinquency history are not scored.
    """
    lake = lake or Lake.scratch(spark)
    cleaned = clean_and_write(
        lake, create_entity_loader(spark, data_dir), LOAN_BOOK_DATASETS, csv_copy=False
    )
    run_concurrently(
        spark,
        lambda: publish_cleaned(lake),
        lambda: store_bad_members(lake, bad_members(cleaned)),
    )
    return book.score_published(lake, Scorecard.from_session(spark), CLEANED_TABLES)


def payment_history_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run scoring stage 1: compute points for the last payment and the fraction repaid."""
    return book.payment_history_points(
        _read_book(spark, data_dir), Scorecard.from_session(spark)
    )


def default_history_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run scoring stage 2: add points for delinquencies, records, bankruptcies and enquiries."""
    return book.default_history_points(
        _read_book(spark, data_dir), Scorecard.from_session(spark)
    )


def financial_health_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run scoring stage 3: add points for status, home ownership, utilization and lender grade."""
    return book.financial_health_points(
        _read_book(spark, data_dir), Scorecard.from_session(spark)
    )


def score_payment_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the book, weighting payment history 50%, financial health 30%, default history 20%."""
    card = Scorecard.from_session(spark).payment_weighted()
    return book.loan_scores(_read_book(spark, data_dir), card)


def score_including_clean_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book's scores, also for the never delinquent borrowers whom the main job passes over."""
    card = Scorecard.from_session(spark)
    return variants.scores_with_clean_borrowers(_read_book(spark, data_dir), card)


def score_unlisted_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the book, also excluding members on a manually maintained exclusion list."""
    filtered_book = _read_book(spark, data_dir).excluding(
        read_table(spark, data_dir, "exclusion_lists")
    )
    return book.loan_scores(filtered_book, Scorecard.from_session(spark))


def score_with_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the book with each scorecard in the ``scorecards`` table."""
    scorecards = read_table(spark, data_dir, "scorecards")
    return variants.scores_by_scorecard(_read_book(spark, data_dir), scorecards)


def scorecard_grade_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans that would migrate between each pair of grades under each scorecard."""
    scorecards = read_table(spark, data_dir, "scorecards")
    current_card = Scorecard.from_session(spark)
    return variants.grade_migration(
        _read_book(spark, data_dir), scorecards, current_card
    )


def score_with_described_factors(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute payment-weighted scores, adding last payment date, credit score and employment."""
    load_raw = create_entity_loader(spark, data_dir)
    card = Scorecard.from_session(spark).payment_weighted()
    bureau_scores = read_table_if_present(spark, data_dir, "bureau_scores")
    return score_with_additional_factors(load_raw, bureau_scores, as_of, card)


def unscored_loan_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first applicable exclusion reason for each unscored loan."""
    return coverage.find_unscored_loans(create_entity_loader(spark, data_dir))


def rescore_after_updates(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the book's scores, apply the servicing feed and return members whose score changed."""
    card = Scorecard.from_session(spark)
    current_scores = CurrentScores(
        lake or Lake.scratch(spark), create_entity_loader(spark, data_dir), card
    )
    current_scores.score_all()
    old_scores = current_scores.read()
    current_scores.rescore(read_table(spark, data_dir, "repayment_updates"))
    return find_score_changes(old_scores, current_scores.read(), card)


def monthly_score_history(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Write each borrower's point-in-time score and grade as of the start of each month.

    If ``days`` is given, only those partitions are added or rebuilt.
    """
    score_history = history.ScoreHistory(
        lake or Lake.scratch(spark), Scorecard.from_session(spark)
    )
    feeds = [
        read_table(spark, data_dir, name)
        for name in ("repayment_updates", "credit_updates")
    ]
    score_history.build(
        create_entity_loader(spark, data_dir),
        *feeds,
        days or history.get_month_starts(*feeds)
    )
    return score_history.read()


def score_each_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and grade every usable extract row, including repeat and never-delinquent borrowers."""
    scored = score_extract(
        _read_extract(spark, data_dir), Scorecard.from_session(spark)
    )
    return scored.select(*LOAN_SCORE_COLUMNS)


def score_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract loan's score with the three rules that lowered it the most."""
    return analysis.reason_codes(
        _read_extract(spark, data_dir), Scorecard.from_session(spark)
    )


def score_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank, percentile and decile of each extract loan's score."""
    return analysis.percentile_ranks(
        _read_extract(spark, data_dir), Scorecard.from_session(spark)
    )


def grade_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate lender grades against computed grades."""
    return analysis.grade_agreement(
        _read_extract(spark, data_dir), Scorecard.from_session(spark)
    )


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the score on repaid versus charged-off loans, with and without target leakage."""
    return outcomes.backtest(
        _read_extract(spark, data_dir), Scorecard.from_session(spark)
    )


def score_cutoff_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval and charge-off rates for each cutoff on the score at issue."""
    return outcomes.cutoff_tradeoffs(
        _read_extract(spark, data_dir), card=Scorecard.from_session(spark)
    )


def rule_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan counts and charge-off rates per rule band to identify miscalibrated bands."""
    return outcomes.rule_outcomes(
        _read_extract(spark, data_dir), Scorecard.from_session(spark)
    )


def grade_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the final grade distribution between consecutive issue years."""
    return analysis.grade_drift(
        _read_extract(spark, data_dir), Scorecard.from_session(spark)
    )


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Draw a reproducible 2% sample of loans, stratified by final grade, for manual audit."""
    card = Scorecard.from_session(spark)
    return analysis.audit_sample(_read_extract(spark, data_dir), seed=seed, card=card)
