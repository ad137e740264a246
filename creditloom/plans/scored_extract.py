"""The stored extract, its duplicate members and its scores, updated incrementally from deliveries.

A member's scores depend only on its own rows and on rows with the same loan IDs, so a delivery
rescores only the members linked to the IDs it contains.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.cleaning.defaulters import was_delinquent
from creditloom.functions.keys import member_key
from creditloom.functions.text import trim_to_null
from creditloom.intake.deliveries import BALANCED, PLACE, reconcile
from creditloom.intake.merge import StoredExtract
from creditloom.intake.split import split_entities, add_entity_keys
from creditloom.operators.columns import union_datasets
from creditloom.operators.skew import (
    bloom_filter_by_key,
    salted_join,
    semi_join_on_clean_key,
)
from creditloom.schemas import ENTITIES, LOAN_EXTRACT, TEXT, schema_of
from creditloom.scoring.book import SCORES_SCHEMA, Book, loan_scores
from creditloom.scoring.scorecard import STANDARD, Scorecard
from creditloom.sources.incremental import BatchLog, UpsertTable
from creditloom.sources.lake import Lake
from creditloom.sources.scratch import Stage, working_tables

_MEMBERS_SCHEMA = schema_of(member_id=TEXT)
_REJECTED_LINES_SCHEMA = StructType([*PLACE, *schema_of(line=TEXT, verdict=TEXT)])
_ENTITY_COLUMNS = {
    "id",
    *(name for schema in ENTITIES.values() for name in schema.names),
}
_SPLIT_COLUMNS = [name for name in LOAN_EXTRACT.names if name in _ENTITY_COLUMNS]


class ScoredExtract:
    """Manages four tables: ``extract``, ``bad_members``, ``scores`` and ``refused`` lines."""

    def __init__(self, lake: Lake, card: Scorecard = STANDARD) -> None:
        spark = lake.spark
        key_cols = _MEMBERS_SCHEMA.names
        self._spark, self._card = spark, card
        self.extract = StoredExtract(lake)
        self.bad_members = UpsertTable(
            spark, lake.bad("extract_members"), _MEMBERS_SCHEMA, key_cols
        )
        self.scores = UpsertTable(
            spark, lake.processed("extract_scores"), SCORES_SCHEMA, key_cols
        )
        self.refused = UpsertTable(
            spark, lake.bad("refused_files"), _REJECTED_LINES_SCHEMA, PLACE.names
        )

    def load(self, extract: DataFrame) -> None:
        """Run a full load, overwriting the stored extract, bad members and scores."""
        self.extract.load(extract)
        with working_tables(self._spark) as materialize:
            duplicates, scores = self._judged(
                add_entity_keys(self.extract.read()), materialize
            )
            self.bad_members.overwrite(duplicates)
            self.scores.overwrite(scores)

    def take(self, lines: DataFrame) -> None:
        """Merge the files that match their control totals, quarantine the rest, and rescore."""
        # The merge loses the old rows' member IDs. For crash recovery, first record the members to
        # rescore in a write-ahead log, keyed by the next batch number of the scores table.
        log_path = f"{self.scores.path}/due/{self.scores.next_number()}"
        rescore_log = BatchLog(self._spark, log_path, _MEMBERS_SCHEMA)
        is_accepted = F.col("verdict") == BALANCED
        with working_tables(self._spark) as materialize:
            file_statuses = materialize(reconcile(lines).select("file_name", "verdict"))
            with_status = salted_join(
                lines, file_statuses, ["file_name"], spread_by=["line_no"]
            )
            self.refused.upsert(with_status.filter(~is_accepted))
            accepted = with_status.filter(is_accepted).drop("verdict")
            self.extract.merge(
                accepted, prepare=partial(self._log_members, rescore_log, materialize)
            )
            self._rescore(materialize(rescore_log.read().distinct()), materialize)

    def _log_members(
        self, rescore_log: BatchLog, materialize: Stage, records: DataFrame
    ) -> DataFrame:
        """Log the old and new members for incoming IDs and return the rows that may be replaced."""
        candidates = self._likely(
            trim_to_null("id"), records.select(trim_to_null("id")), materialize
        )
        matched = semi_join_on_clean_key(candidates, records, "id")
        old_members, new_members = (
            add_entity_keys(df).select("member_id") for df in (matched, records)
        )
        rescore_log.write(old_members.union(new_members), rescore_log.next_number())
        return candidates

    def _likely(
        self, key: Column, lookup_keys: DataFrame, materialize: Stage
    ) -> DataFrame:
        """Return all extract rows matching ``lookup_keys``, plus Bloom filter false positives."""

        def prefilter(rows: DataFrame) -> DataFrame:
            candidates = bloom_filter_by_key(
                rows.withColumn("_key", key), lookup_keys.toDF("_key"), "_key"
            )
            return materialize(candidates.drop("_key"))

        return self.extract.read_thinned(prefilter)

    def _rescore(self, members: DataFrame, materialize: Stage) -> None:
        candidates = add_entity_keys(self._likely(member_key(), members, materialize))
        member_rows = salted_join(
            candidates, members, ["member_id"], "left_semi", spread_by=["id"]
        )
        results = self._judged(member_rows, materialize, few=True)
        for table, rows in zip((self.bad_members, self.scores), results):
            changes = union_datasets({"new": rows, "old": members}, "kind")
            table.upsert(changes, is_removal=F.col("kind") == "old")

    def _judged(
        self, member_rows: DataFrame, materialize: Stage, *, few: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return the IDs of duplicate members and the scores of the remaining members.

        ``member_rows`` must contain every extract row for the members it covers.

        Scoring reads and shuffles each member many times, so the long member ID is replaced with a
        materialized surrogate key. Never-delinquent members get no score and are only counted.
        """
        scorable_row = F.any_value(F.when(was_delinquent(), F.struct(*_SPLIT_COLUMNS)))
        is_duplicate = F.count("*") > 1
        grouped = (
            member_rows.groupBy("member_id")
            .agg(
                is_duplicate.alias("repeats"),
                F.when(~is_duplicate, scorable_row).alias("row"),
            )
            .filter(F.col("repeats") | F.isnotnull("row"))
        )
        members = materialize(
            grouped.withColumn("member_no", F.monotonically_increasing_id())
        )
        unique_members = members.filter(~F.col("repeats")).select(
            "member_id", "member_no", "row.*"
        )
        entities = split_entities(unique_members, F.col("member_no"))
        if few:
            candidates = self._likely(
                trim_to_null("id"),
                unique_members.select(trim_to_null("id")),
                materialize,
            )
            matched_entities = split_entities(
                semi_join_on_clean_key(candidates, unique_members, "id")
            )
            entities["repayments"] = materialize(matched_entities["repayments"])
        else:
            # Most repayments are needed, and the join on loan ID during scoring drops the rest.
            entities["repayments"] = split_entities(self.extract.read())["repayments"]
        # Use a sort-merge join: a broadcast would put the sorts of both adjacent joins in one task.
        entities["repayments"] = entities["repayments"].hint("merge")
        book = Book.from_raw(entities.get)
        scores = materialize(loan_scores(book, self._card)).withColumnRenamed(
            "member_id", "member_no"
        )
        id_lookup = unique_members.select("member_no", "member_id")
        hot = book.skew.members_in_pairs
        scores_with_ids = salted_join(scores, id_lookup, ["member_no"], hot=hot)
        return members.filter("repeats").select("member_id"), scores_with_ids.select(
            *SCORES_SCHEMA.names
        )
