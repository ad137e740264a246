"""Incremental updates to stored scores from the servicing feed, without a full recompute."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.loans import clean_loans
from creditloom.cleaning.repayments import clean_repayments
from creditloom.concurrency import run_concurrently
from creditloom.operators.columns import as_utc, union_datasets, clean_text_columns
from creditloom.operators.hot_keys import NO_HOT_KEYS, get_shuffle_partitions
from creditloom.operators.skew import salted_join, semi_join_on_clean_key
from creditloom.quality.book_skew import BookSkew
from creditloom.scoring.book import MEMBER_FACTS, SCORES_SCHEMA, Book, loan_scores
from creditloom.scoring.rules import final_grade
from creditloom.scoring.scorecard import STANDARD, Scorecard
from creditloom.servicing.repayments import (
    LatestUpdateStore,
    apply_loan_status_updates,
    apply_repayment_updates,
)
from creditloom.sources.files import write_parquet
from creditloom.sources.incremental import UpsertTable
from creditloom.sources.lake import Lake
from creditloom.sources.scratch import checkpoint, stage_as_parquet
from creditloom.sources.tables import EntityLoader


class CurrentScores:
    """Current scores for a raw loan book, in a table that is upserted by member.

    The feed carries no member data, so scorable members and their raw loans are stored alongside
    the scores, and rescoring reads neither customers nor credit histories.
    """

    def __init__(
        self, lake: Lake, load_raw: EntityLoader, card: Scorecard = STANDARD
    ) -> None:
        self._spark = lake.spark
        self._raw = load_raw
        self._card = card
        table_path = lake.processed("current_scores")
        self._table = UpsertTable(lake.spark, table_path, SCORES_SCHEMA, ["member_id"])
        self._deciding = LatestUpdateStore(lake)
        self._members_folder = f"{table_path}/members"
        self._loans_folder = f"{table_path}/loans"

    def read(self) -> DataFrame:
        """Return a snapshot of the stored scores. Later writes don't affect the DataFrame."""
        return self._table.read()

    def score_all(self) -> None:
        """Overwrite the table with scores for the whole book, with no updates applied."""
        book = Book.from_raw(self._raw)
        scorable = book.members.filter("in_customers AND in_delinquencies").select(
            *MEMBER_FACTS
        )
        members = write_parquet(scorable, self._members_folder)
        all_loans = clean_text_columns(self._raw("loans"), ["member_id"])
        member_loans = salted_join(
            all_loans, members, ["member_id"], "left_semi", spread_by=["loan_id"]
        )
        loans = clean_loans(write_parquet(member_loans, self._loans_folder))
        self._table.overwrite(
            loan_scores(replace(book, loans=loans, members=members), self._card)
        )

    def rescore(
        self, updates: DataFrame, received_since: datetime | None = None
    ) -> None:
        """Rescore members whose loans have updates. ``updates`` is the full feed to date.

        Only newly received records are read. If ``received_since`` is given, only members with a
        loan whose state has changed since then are rescored; other repayments are not processed.
        """
        members, loans = map(
            self._spark.read.parquet, (self._members_folder, self._loans_folder)
        )
        repayments = self._raw("repayments")
        latest_updates, skew = run_concurrently(
            self._spark,
            lambda: self._deciding.catch_up(updates),
            lambda: BookSkew.of(loans, repayments),
        )
        new_updates = latest_updates
        if received_since is not None:
            new_updates = latest_updates.filter(
                F.col("received_at") >= as_utc(received_since)
            )
        # Repartition because identical rows get the same salt unless they're in different partitions.
        affected_loans = checkpoint(
            _repartition_evenly(_get_loans_of_updated_members(loans, new_updates, skew))
        )
        latest_updates = stage_as_parquet(
            semi_join_on_clean_key(
                latest_updates, affected_loans, "loan_id", NO_HOT_KEYS
            )
        )
        affected_repayments = _repartition_evenly(
            semi_join_on_clean_key(
                repayments, affected_loans, "loan_id", skew.ids_in_repayments
            )
        )
        book = Book(
            clean_loans(
                apply_loan_status_updates(
                    affected_loans, latest_updates, skew.ids_in_loans
                )
            ),
            clean_repayments(
                apply_repayment_updates(
                    affected_repayments, latest_updates, skew.ids_in_repayments
                )
            ),
            excluded=members.limit(0),
            members=members,
            skew=skew,
        )
        # Delete an affected member's stored scores even if there are no new ones to replace them.
        changes = {
            "score": loan_scores(book, self._card),
            "removal": affected_loans.select("member_id"),
        }
        self._table.upsert(
            union_datasets(changes, "kind"), is_removal=F.col("kind") == "removal"
        )


def _repartition_evenly(df: DataFrame) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df.sparkSession))


def _get_loans_of_updated_members(
    loans: DataFrame, updates: DataFrame, skew: BookSkew
) -> DataFrame:
    """Return all loans of members with at least one updated loan."""
    loan_keys = loans.select("loan_id", "member_id")
    updated_loans = semi_join_on_clean_key(
        loan_keys, updates, "loan_id", skew.ids_in_loans
    )
    members = updated_loans.select("member_id").distinct()
    hot_keys = skew.members_in_loans
    return salted_join(
        loans, members, ["member_id"], "left_semi", hot=hot_keys, spread_by=["loan_id"]
    )


def find_score_changes(
    old_scores: DataFrame, new_scores: DataFrame, card: Scorecard = STANDARD
) -> DataFrame:
    """Return members whose minimum score changed, with the old and new score and grade."""
    min_scores = (
        union_datasets({"old_score": old_scores, "new_score": new_scores}, "side")
        .groupBy("member_id")
        .agg(
            *(
                F.min(F.when(F.col("side") == side, F.col("loan_score"))).alias(side)
                for side in ("old_score", "new_score")
            )
        )
    )
    old_score = F.col("old_score")
    new_score = F.col("new_score")
    return min_scores.filter(~old_score.eqNullSafe(new_score)).withColumns(
        {
            "old_grade": final_grade(old_score, card),
            "new_grade": final_grade(new_score, card),
        }
    )
