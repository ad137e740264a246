"""End-to-end runs over a directory of input tables. Output goes to a scratch lake by default."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.skew import salted_join
from creditloom.plans.runs import ScoringRun
from creditloom.plans.scored_extract import ScoredExtract
from creditloom.scoring.book import read_scores
from creditloom.scoring.scorecard import Scorecard
from creditloom.sources.lake import Lake
from creditloom.sources.tables import read_table


def extract_to_scores(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Split the wide extract, clean, quarantine duplicate members, publish, score and grade."""
    lake = lake or Lake.scratch(spark)
    read_extract = partial(read_table, spark, data_dir, "loan_extract")
    ScoringRun.from_extract(lake, read_extract, Scorecard.from_session(spark)).start(
        load_time
    )
    return read_scores(lake)


def ingest_and_score_deliveries(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load and score the extract, then merge the delivered files that reconcile and rescore.

    ``newly_scored`` flags members who had no score before the deliveries.
    """
    store = ScoredExtract(lake or Lake.scratch(spark), Scorecard.from_session(spark))
    store.load(read_table(spark, data_dir, "loan_extract"))
    already_scored = (
        store.scores.read()
        .select("member_id", F.lit(False).alias("newly_scored"))
        .distinct()
    )
    store.take(read_table(spark, data_dir, "extract_lines"))
    hot = store.scores.hot_keys()
    return salted_join(
        store.scores.read(), already_scored, ["member_id"], "left", hot=hot
    ).fillna(True)
