"""Streaming jobs over loan extract rows and delivered CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.keys import member_key
from creditloom.functions.numbers import sum_amounts
from creditloom.intake.deliveries import damaged_lines, parse_records
from creditloom.schemas import LONG, TEXT, schema_of
from creditloom.scoring.extract import score_extract
from creditloom.scoring.scorecard import STANDARD, Scorecard
from creditloom.scoring.scores import SCORE_TYPES
from creditloom.sources.incremental import BatchLog
from creditloom.sources.lake import Lake
from creditloom.sources.scratch import cached
from creditloom.streaming.live_table import (
    LiveTable,
    create_log_sink,
    create_aggregate_sink,
)

_SCORES_SCHEMA = schema_of(
    file_name=TEXT, line_no=LONG, loan_id=TEXT, member_id=TEXT, **SCORE_TYPES
)


def delivered_scores(
    lake: Lake, lines_df: DataFrame, scorecard: Scorecard = STANDARD
) -> LiveTable:
    """Parse CSV lines, score the valid records, and quarantine malformed lines in the bad zone."""
    records_df = parse_records(lines_df)
    score_log = BatchLog(lake.spark, lake.processed("delivered_scores"), _SCORES_SCHEMA)
    quarantine_log = BatchLog(
        lake.spark, lake.bad("streamed_lines"), damaged_lines(records_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine_log.write(damaged_lines(batch_df), batch_id)
            score_log.write(
                score_extract(batch_df.filter(F.isnull("problem")), scorecard), batch_id
            )

    return create_log_sink(records_df, score_log, process_batch)


def repeated_members(lake: Lake, extract_df: DataFrame) -> LiveTable:
    """Track duplicate member keys with their running row count and total funded amount."""
    member_totals_df = extract_df.groupBy(member_key().alias("member_id")).agg(
        F.count("*").alias("total_count"),
        sum_amounts("funded_amnt").alias("funded_total"),
    )
    duplicates_df = member_totals_df.filter(F.col("total_count") > 1)
    return create_aggregate_sink(
        duplicates_df, lake.processed("repeated_members"), "member_id"
    )
