"""Point-in-time borrower scores as of the start of each month."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.cleaning.datasets import clean
from creditloom.cleaning.defaulters import COUNTERS, was_delinquent
from creditloom.concurrency import map_concurrently, run_concurrently
from creditloom.functions.dates import utc_month
from creditloom.functions.keys import pack_key, unpack_key
from creditloom.functions.numbers import int_or_zero
from creditloom.functions.text import trim_to_null
from creditloom.operators.columns import with_columns_once
from creditloom.operators.day_sets import DAY_MASK, DAYS_PER_PASS, with_days_after
from creditloom.operators.skew import salted_join
from creditloom.quality.book_skew import BookSkew
from creditloom.schemas import DATE, SCORE, TEXT, schema_of
from creditloom.scoring.book import (
    CUSTOMER_FACTS,
    Book,
    score_facts,
    build_scoring_facts,
)
from creditloom.scoring.rules import final_grade
from creditloom.scoring.scorecard import STANDARD, Scorecard
from creditloom.servicing.credit import get_latest_reported_values, apply_credit_updates
from creditloom.servicing.feed import UPDATE_ORDER
from creditloom.servicing.repayments import (
    deciding_updates,
    apply_loan_status_updates,
    apply_repayment_updates,
)
from creditloom.sources import markers
from creditloom.sources.files import write_parquet
from creditloom.sources.lake import Lake
from creditloom.sources.scratch import Stage, working_tables
from creditloom.sources.tables import EntityLoader, create_empty_df

_SCHEMA = schema_of(member_id=TEXT, loan_score=SCORE, loan_final_grade=TEXT, as_of=DATE)
_LOAN_FACTS = (
    "loan_id",
    "member_id",
    "loan_status",
    "funded_amount",
    "monthly_installment",
)


def get_month_starts(updates: DataFrame, credit_reports: DataFrame) -> list[date]:
    """Return the first day after each UTC month in which either feed received records."""
    received_times = updates.select("received_at").union(
        credit_reports.select("received_at")
    )
    month_starts = received_times.select(
        F.add_months(utc_month("received_at"), 1)
    ).distinct()
    return sorted(day for (day,) in month_starts.collect())


class ScoreHistory:
    """Score snapshots partitioned by as-of date. A partition is visible only once committed."""

    def __init__(self, lake: Lake, card: Scorecard = STANDARD) -> None:
        self._spark = lake.spark
        self._card = card
        self.path = lake.processed("score_history")

    def build(
        self,
        load_raw: EntityLoader,
        updates: DataFrame,
        credit_reports: DataFrame,
        days: Sequence[date],
    ) -> None:
        """Add or overwrite the partitions for ``days``, using records received before each day.

        Other partitions are left untouched. The book is joined and scored once per batch of days,
        with one row per version of a loan or member. The cost scales with the size of the book plus
        the feeds, rather than the size of the book times the number of days.
        """
        days = sorted(set(days))
        for offset in range(0, len(days), DAYS_PER_PASS):
            batch_days = days[offset : offset + DAYS_PER_PASS]
            feeds = (
                with_days_after(feed, "received_at", batch_days)
                for feed in (updates, credit_reports)
            )
            with working_tables(self._spark) as stage:
                min_scores = stage(
                    self._lowest(_build_daily_book(load_raw, *feeds, stage), batch_days)
                )
                map_concurrently(
                    self._spark, partial(self._store, min_scores), batch_days
                )

    def read(self) -> DataFrame:
        """Return each member's minimum score per day, with their grade in the previous snapshot."""
        marker_paths = markers.glob_paths(
            self._spark, f"{self._folder('*')}/{markers.SUCCESS_MARKER}"
        )
        days = sorted(
            date.fromisoformat(path.split("/")[-2].split("=")[1])
            for path in marker_paths
        )
        reader = self._spark.read.schema(_SCHEMA).option("basePath", self.path)
        snapshots = (
            reader.parquet(*map(self._folder, days))
            if days
            else create_empty_df(self._spark, _SCHEMA)
        )
        day_index = F.array_position(F.lit(days).cast("array<date>"), F.col("as_of"))
        previous_window = (
            Window.partitionBy("key").orderBy(day_index).rangeBetween(-1, -1)
        )
        previous_grade = (
            F.max("loan_final_grade").over(previous_window).alias("previous_grade")
        )
        keyed = snapshots.withColumn("key", pack_key(F.col("member_id"))).drop(
            "member_id"
        )
        graded = keyed.select("*", previous_grade).withColumn(
            "member_id", unpack_key(F.col("key"))
        )
        return graded.select("as_of", *_SCHEMA.names[:-1], "previous_grade")

    def _folder(self, day: date | str) -> str:
        return f"{self.path}/as_of={day}"

    def _lowest(self, book: Book, days: Sequence[date]) -> DataFrame:
        """Return each member's minimum scores, pivoted to one column per day."""
        facts = build_scoring_facts(
            book,
            of_member=["known_on"],
            of_repaid=["owed_on", "paid_on"],
            of_rated=["rated_on"],
        )
        # Use one filter per join so that versions with no days in common are dropped early.
        masks = map(F.col, ("known_on", "owed_on", "paid_on", "rated_on"))
        for overlap_mask in accumulate(masks, lambda acc, mask: acc.bitwiseAND(mask)):
            facts = facts.withColumn(DAY_MASK, overlap_mask).filter(
                F.col(DAY_MASK) != 0
            )

        def get_min_score(day_index: int, day: date) -> Column:
            is_valid = F.bit_get(DAY_MASK, F.lit(day_index)) == 1
            return F.min(F.when(is_valid, F.col("score"))).alias(str(day))

        scored = score_facts(facts, self._card).select(
            "member_id", DAY_MASK, "loan_score"
        )
        return (
            with_columns_once(scored, {"score": F.col("loan_score")})
            .groupBy("member_id")
            .agg(*(get_min_score(day_index, day) for day_index, day in enumerate(days)))
            .withColumn("member_id", unpack_key(F.col("member_id")))
        )

    def _store(self, min_scores: DataFrame, day: date) -> None:
        scored = min_scores.select("member_id", F.col(str(day)).alias("loan_score"))
        graded = scored.withColumn(
            "loan_final_grade", final_grade(F.col("loan_score"), self._card)
        )
        write_parquet(graded.filter(F.isnotnull("loan_score")), self._folder(day))


def _build_daily_book(
    load_raw: EntityLoader, updates: DataFrame, credit_reports: DataFrame, stage: Stage
) -> Book:
    """Build the cleaned book with packed member keys and a bitmask of each row's valid days."""
    clean_key = pack_key(trim_to_null("member_id"))
    raw_key = pack_key(F.col("member_id"))
    tables = {
        "customers": load_raw("customers").withColumn("member_id", clean_key),
        "loans": load_raw("loans").withColumn("member_id", clean_key),
        "repayments": load_raw("repayments"),
        "defaulters": load_raw("defaulters").withColumns(
            {"member_id": clean_key, "as_given": raw_key}
        ),
    }
    latest_updates, reported_values, histories, skew = run_concurrently(
        updates.sparkSession,
        lambda: stage(deciding_updates(updates).drop(*UPDATE_ORDER, "received_at")),
        lambda: stage(
            get_latest_reported_values(credit_reports.withColumn("member_id", raw_key))
        ),
        lambda: _get_scorable_histories(tables.get),
        lambda: BookSkew.of(tables["loans"], tables["repayments"]),
    )
    updated = {
        "loans": apply_loan_status_updates(
            tables["loans"], latest_updates, skew.ids_in_loans
        ),
        "repayments": apply_repayment_updates(
            tables["repayments"], latest_updates, skew.ids_in_repayments
        ),
    }
    cleaned = clean(updated.get, updated)
    loans = stage(cleaned["loans"].select(*_LOAN_FACTS, DAY_MASK))
    members = apply_credit_updates(histories, reported_values).select(
        F.col("owner").alias("member_id"),
        F.col(DAY_MASK).alias("known_on"),
        "in_customers",
        "in_record_details",
        was_delinquent().alias("in_delinquencies"),
        *(int_or_zero(name).alias(name) for name in COUNTERS),
        *CUSTOMER_FACTS,
    )
    return Book(
        loans.withColumns({"owed_on": F.col(DAY_MASK), "rated_on": F.col(DAY_MASK)}),
        cleaned["repayments"].withColumnRenamed(DAY_MASK, "paid_on"),
        excluded=members.limit(0),
        members=members,
        skew=skew,
    )


def _get_scorable_histories(load_raw: EntityLoader) -> DataFrame:
    """Return raw, feed-independent credit histories for cleaned customers with a unique key.

    ``member_id`` is the raw key, which credit reports join on. ``owner`` is the normalized key.
    """
    members = Book.from_raw(load_raw).members.filter("in_customers")
    customers = members.select(
        "member_id", "in_customers", "in_record_details", *CUSTOMER_FACTS
    )
    histories = salted_join(
        load_raw("defaulters"), customers, ["member_id"], spread_by=COUNTERS
    )
    return histories.withColumnRenamed("member_id", "owner").withColumnRenamed(
        "as_given", "member_id"
    )
