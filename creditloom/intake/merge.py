"""Incremental upserts of delivered files into the stored loan extract."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.concurrency import run_concurrently
from creditloom.functions.numbers import sum_counts
from creditloom.intake.deliveries import PLACE, load_deliveries, parse_records
from creditloom.operators.groups import latest_per_key, value_counts, pad_empty_groups
from creditloom.operators.skew import bloom_filter_by_key, salted_join
from creditloom.schemas import LOAN_EXTRACT, TEXT, schema_of
from creditloom.sources.incremental import UpsertTable
from creditloom.sources.lake import Lake
from creditloom.sources.scratch import stage_as_parquet

_STORED_SCHEMA = StructType(
    [*LOAN_EXTRACT, *schema_of(merge_action=TEXT, source_file=TEXT)]
)
_UNMERGED_SCHEMA = StructType([*PLACE, *LOAN_EXTRACT, *schema_of(problem=TEXT)])
_CHANGE_SYMBOLS = {"changed": "~", "filled": "+", "cleared": "-"}


def _is_valid_record() -> Column:
    return F.isnull("problem") & F.isnotnull("id")


def _get_latest_valid_records(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each id, by file name and line number."""
    return latest_per_key(
        records.filter(_is_valid_record()), ["id"], ["file_name", "line_no"]
    )


class StoredExtract(UpsertTable):
    """Loan extract table with the lineage columns ``merge_action`` and ``source_file``.

    ``unmerged`` quarantines delivered records that are malformed or have no id, storing each once.
    """

    def __init__(self, lake: Lake) -> None:
        super().__init__(
            lake.spark, lake.raw("extract"), _STORED_SCHEMA, ["id"], skewed=True
        )
        self._lake = lake
        self.unmerged = UpsertTable(
            lake.spark, lake.bad("unmerged_records"), _UNMERGED_SCHEMA, PLACE.names
        )

    def load(self, extract: DataFrame) -> None:
        """Overwrite the table with a full extract, setting ``merge_action`` to 'kept'."""
        lineage_cols = {
            "merge_action": F.lit("kept"),
            "source_file": F.lit(None).cast(TEXT),
        }
        self.overwrite(extract.withColumns(lineage_cols))

    def merge(
        self, lines: DataFrame, prepare: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Upsert the latest valid record for each id, replacing all stored rows with that id.

        Records that are malformed or have no id are quarantined in the bad zone. A late-arriving
        file does not overwrite data from a newer file.

        ``prepare`` is a pre-merge hook for callers that also need the existing rows. It receives
        the parsed records before any row is replaced and must return a subset of the table that
        includes all rows with their ids. The merge reuses this subset to avoid its own lookup.
        """
        records = load_deliveries(self._lake, lines).drop("line")
        candidates = prepare(records) if prepare else None
        run_concurrently(
            self._lake.spark,
            lambda: self.unmerged.upsert(records.filter(~_is_valid_record())),
            lambda: self.upsert(self._to_store(records, candidates)),
        )

    def _to_store(self, records: DataFrame, candidates: DataFrame | None) -> DataFrame:
        """Return the latest valid records not superseded by a newer file, with ``merge_action``."""
        incoming_ids = records.filter(_is_valid_record()).select("id").distinct()
        hot_keys = None
        if candidates is None:
            candidates = bloom_filter_by_key(self.read(), incoming_ids, "id")
            hot_keys = self.hot_keys()
        matched = salted_join(
            candidates, incoming_ids, ["id"], "left_semi", hot=hot_keys
        )
        stored_versions = matched.groupBy("id").agg(
            F.max(F.coalesce("source_file", F.lit(""))).alias("stored_from")
        )
        is_new = F.isnull("stored_from")
        return (
            _get_latest_valid_records(records)
            .join(stored_versions, "id", "left")
            .filter(is_new | (F.col("file_name") >= F.col("stored_from")))
            .withColumn(
                "merge_action", F.when(is_new, "inserted").otherwise("replaced")
            )
            .withColumnRenamed("file_name", "source_file")
        )


def summarize_column_changes(extract: DataFrame, lines: DataFrame) -> DataFrame:
    """Count, per column, the changes that merging ``lines`` would make to existing rows.

    ``restated_rows`` counts matched rows. Changes are classified as ``changed`` (value to another
    value), ``filled`` (null to value) or ``cleared`` (value to null). Payments are expected to
    change; amounts, terms and profiles are not.
    """
    col_names = [name for name in LOAN_EXTRACT.names if name != "id"]
    # Staging gives Spark the size of the updates, so a small batch avoids shuffling the extract.
    latest_records = stage_as_parquet(
        _get_latest_valid_records(parse_records(lines).drop("line"))
    )
    updates = latest_records.select("id", F.struct(*col_names).alias("new"))
    matched = salted_join(extract, updates, ["id"], spread_by=["total_pymnt"])
    # Change patterns have low cardinality, so pre-aggregate to reduce the rows to explode.
    pattern = F.concat(*map(_classify_change, col_names)).alias("pattern")
    change_by_column = F.map_from_arrays(F.lit(col_names), F.split("pattern", ""))
    changes = value_counts(matched, [pattern]).select(
        "total", F.explode(change_by_column).alias("column_name", "effect")
    )
    count_exprs = (
        sum_counts(F.when(F.col("effect") == symbol, F.col("total"))).alias(change_type)
        for change_type, symbol in _CHANGE_SYMBOLS.items()
    )
    return (
        pad_empty_groups(changes, "column_name", col_names)
        .groupBy("column_name")
        .agg(sum_counts("total").alias("restated_rows"), *count_exprs)
    )


def _classify_change(name: str) -> Column:
    old, new = F.col(name), F.col(f"new.{name}")
    return (
        F.when(old.eqNullSafe(new), "=")
        .when(old.isNull(), _CHANGE_SYMBOLS["filled"])
        .when(new.isNull(), _CHANGE_SYMBOLS["cleared"])
        .otherwise(_CHANGE_SYMBOLS["changed"])
    )
