"""Scoring for the loan book: the cleaned datasets, joined on loan and member keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from creditloom.cleaning.datasets import (
    LOAN_BOOK_DATASETS,
    MEMBER_DATASETS,
    Datasets,
    clean,
)
from creditloom.cleaning.defaulters import COUNTERS
from creditloom.concurrency import run_concurrently
from creditloom.operators.hot_keys import (
    NO_HOT_KEYS,
    HotValues,
    find_hot_values,
    lookup_hot_values,
)
from creditloom.operators.skew import salted_join, two_way_salted_join
from creditloom.publishing.tables import SCORING_TABLES
from creditloom.quality.book_skew import BookSkew
from creditloom.quality.exclusions import exclude_members
from creditloom.quality.repeated_members import (
    bad_members,
    read_bad_members,
    sound_members,
)
from creditloom.schemas import SCORE, TEXT, schema_of
from creditloom.scoring import scores
from creditloom.scoring.scorecard import STANDARD, Scorecard
from creditloom.sources.catalog import read_published
from creditloom.sources.files import write_parquet
from creditloom.sources.lake import Lake
from creditloom.sources.tables import EntityLoader

SCORES_DATASET = "loan_scores"
SCORES_SCHEMA = schema_of(member_id=TEXT, **scores.SCORE_TYPES)

CUSTOMER_FACTS = ("home_ownership", "total_high_credit_limit", "grade", "sub_grade")
_PRESENCE_COLUMNS = tuple(f"in_{name}" for name in MEMBER_DATASETS)
MEMBER_FACTS = ("member_id", *_PRESENCE_COLUMNS, *COUNTERS, *CUSTOMER_FACTS)
_PAYMENT_FACTS = (
    "monthly_installment",
    "funded_amount",
    "last_payment_amount",
    "total_payment_received",
)


@dataclass(frozen=True)
class Book:
    """Cleaned loans and repayments, the ``excluded`` members, and one row per remaining member.

    Hot member keys that can never be scored, such as placeholders, are filtered out at read time.
    This keeps them out of every shuffle and usually lets joins on the member key skip salting and
    reuse the same partitioning.
    """

    loans: DataFrame
    repayments: DataFrame
    excluded: DataFrame
    members: DataFrame
    skew: BookSkew

    @classmethod
    def from_raw(cls, load_entity: EntityLoader, **overrides: DataFrame) -> Book:
        """Clean raw data, apply any dataset ``overrides``, and exclude duplicate members."""
        cleaned = clean(load_entity, LOAN_BOOK_DATASETS) | overrides
        skew, hot_duplicates = run_concurrently(
            cleaned["loans"].sparkSession,
            lambda: BookSkew.of(load_entity("loans"), load_entity("repayments")),
            lambda: find_hot_values(cleaned["record_details"], "member_id"),
        )
        cleaned, skew = _drop_members(hot_duplicates, cleaned, skew)
        excluded = bad_members(cleaned)
        members = sound_members(cleaned)
        return cls(cleaned["loans"], cleaned["repayments"], excluded, members, skew)

    @classmethod
    def from_cleaned(cls, cleaned: Datasets, excluded: DataFrame) -> Book:
        """Build a book with the given exclusion list. Duplicate members are never scored."""
        skew = BookSkew.of(cleaned["loans"], cleaned["repayments"])
        hot_excluded = lookup_hot_values(excluded, "member_id", skew.members_in_pairs)
        cleaned, skew = _drop_members(hot_excluded, cleaned, skew)
        members = exclude_members(sound_members(cleaned), excluded, hot=NO_HOT_KEYS)
        return cls(cleaned["loans"], cleaned["repayments"], excluded, members, skew)

    def excluding(self, exclusion_list: DataFrame) -> Book:
        """Return a copy with an additional exclusion list applied. Null entries are ignored."""
        excluded = self.excluded.select("member_id").union(
            exclusion_list.select("member_id")
        )
        members = exclude_members(self.members, exclusion_list, hot=NO_HOT_KEYS)
        return replace(self, excluded=excluded, members=members)

    def repaid_loans(
        self, *extra_columns: str, of: DataFrame | None = None
    ) -> DataFrame:
        """Join loans to repayments on ``loan_id``, returning both keys and the payment facts.

        If given, ``of`` must have one row per member. Loans are joined to it first, which limits
        the result to those members and adds their columns.
        """
        selected_columns = {"loan_id", "member_id", *_PAYMENT_FACTS, *extra_columns}
        skew = self.skew
        loans, repayments = (
            df.select(*(name for name in df.columns if name in selected_columns))
            for df in (self.loans, self.repayments)
        )
        if of is not None:
            hot_keys = skew.members_in_loans
            loans = salted_join(
                loans, of, ["member_id"], hot=hot_keys, spread_by=["loan_id"]
            )
        return two_way_salted_join(
            loans, repayments, ["loan_id"], skew.ids_in_loans, skew.ids_in_repayments
        )


def _drop_members(
    members: HotValues, cleaned: Datasets, skew: BookSkew
) -> tuple[Datasets, BookSkew]:
    """Remove the given members from the datasets and skew statistics. Null keys are kept."""
    members = {key: member for key, member in members.items() if member is not None}
    keep_condition = F.isnull("member_id") | ~F.col("member_id").isin(*members.values())
    filtered = {
        name: cleaned[name].filter(keep_condition)
        for name in ("loans", *MEMBER_DATASETS)
    }
    return {**cleaned, **filtered}, skew.without_members(members)


def payment_history_points(book: Book, card: Scorecard = STANDARD) -> DataFrame:
    """Compute points for both payment rules for each repaid loan whose member is not excluded."""
    points = scores.payment_points(card)
    scored = (
        book.repaid_loans().withColumns(points).select("loan_id", "member_id", *points)
    )
    return exclude_members(scored, book.excluded, hot=book.skew.members_in_pairs).drop(
        "loan_id"
    )


def default_history_points(book: Book, card: Scorecard = STANDARD) -> DataFrame:
    """Compute payment and default-history points for members with a delinquency on record."""
    delinquent_members = book.members.filter(
        F.col("in_delinquencies") & F.col("in_record_details")
    )
    points = scores.payment_points(card) | scores.default_points(card)
    return (
        book.repaid_loans(of=delinquent_members)
        .withColumns(points)
        .select("member_id", *points)
    )


def build_scoring_facts(
    book: Book,
    *,
    clean_borrowers: bool = False,
    of_member: Sequence[str] = (),
    of_repaid: Sequence[str] = (),
    of_rated: Sequence[str] = (),
) -> DataFrame:
    """Build the inputs for all ten rules, with one row per score to compute.

    Financial health is scored at member level, so each repaid loan is joined to the status and
    amount of every loan of the same member. A member with multiple loans normally also has multiple
    credit histories and is excluded, which leaves one row per loan.

    Members without a delinquency on record are filtered out unless ``clean_borrowers`` is set.
    Extra columns can be selected from the member (``of_member``), the repaid loan and its repayment
    (``of_repaid``), and the loan whose status and amount are scored (``of_rated``).
    """
    members = book.members.select(*MEMBER_FACTS, *of_member)
    members = members.filter("in_customers AND in_record_details")
    if clean_borrowers:
        delinquency_count = F.when(
            F.col("in_delinquencies"), F.col("delinq_2yrs")
        ).otherwise(0)
        members = members.withColumn("delinq_2yrs", delinquency_count)
    else:
        members = members.filter("in_delinquencies")
    repaid = book.repaid_loans(*of_repaid, of=members).drop("loan_id")
    histories = repaid.withColumnRenamed("funded_amount", "amount_to_repay")
    loans = book.loans.select(
        "loan_id", "member_id", "loan_status", "funded_amount", *of_rated
    )
    hot_keys = book.skew.members_in_loans, book.skew.members_in_repayments
    return two_way_salted_join(loans, histories, ["member_id"], *hot_keys).drop(
        "loan_id"
    )


def score_facts(
    facts: DataFrame, card: Scorecard = STANDARD, score_type: DecimalType = SCORE
) -> DataFrame:
    """Add rule points, components, score and grade to the output of ``build_scoring_facts``."""
    points = facts.withColumns(scores.all_points(card, funded="amount_to_repay"))
    return scores.with_scores(points, card, score_type)


def financial_health_points(book: Book, card: Scorecard = STANDARD) -> DataFrame:
    """Return the points from all ten rules for each score in the book."""
    points = score_facts(build_scoring_facts(book), card).select(
        "member_id", *scores.POINT_COLUMNS
    )
    return points.withColumn("grade_pts", F.col("grade_pts").cast(SCORE))


def loan_scores(book: Book, card: Scorecard = STANDARD) -> DataFrame:
    """Score the book, returning the member ID, three weighted components, total score and grade."""
    return score_facts(build_scoring_facts(book), card).select(
        "member_id", *scores.SCORE_COLUMNS
    )


def score_published(
    lake: Lake, card: Scorecard = STANDARD, tables: Mapping[str, str] = SCORING_TABLES
) -> DataFrame:
    """Score the catalog tables, excluding stored bad members, and write to the processed zone."""
    cleaned = {name: read_published(lake, table) for name, table in tables.items()}
    book = Book.from_cleaned(cleaned, read_bad_members(lake))
    return write_parquet(loan_scores(book, card), lake.processed(SCORES_DATASET))


def read_scores(lake: Lake) -> DataFrame:
    """Read the scores from the processed zone."""
    return lake.spark.read.schema(SCORES_SCHEMA).parquet(lake.processed(SCORES_DATASET))
