"""Tests that check composite jobs against other jobs' reference SQL run on modified inputs."""

from datetime import date

import pyarrow as pa
import pytest

from creditloom import definitions
from creditloom.jobs import get_all_jobs
from creditloom.schemas import CREDIT_COLUMNS
from tests.building import read_tables, write_tables
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    run_sql,
)

JOBS = get_all_jobs()


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def altered(data_dir, tmp_path_factory):
    """Return a function that copies the input directory, replacing the given tables."""
    return lambda **tables: write_tables(
        tmp_path_factory.mktemp("altered"), **read_tables(data_dir) | tables
    )


def test_snapshot_matches_view_over_repayments_as_of_snapshot_date(
    spark, data_dir, altered
):
    updates = run_sql(
        "FROM repayment_updates WHERE received_at < '2024-03-31 00:00:00Z'", data_dir
    )
    repayments = run_reference_sql(
        "upsert_repayments", altered(repayment_updates=updates)
    )
    days = [date(2024, 9, 1), date(2024, 3, 31)]
    snapshot_df = JOBS["refresh_loan_snapshot"](spark, data_dir, days=days)
    view_input_dir = altered(raw_repayments=repayments)
    assert_matches_reference(
        snapshot_df.drop("as_of"), "consolidated_loan_view", view_input_dir
    )
    assert set(collect_rows(snapshot_df.select("as_of"))) <= {(days[-1],)}


def test_rescoring_matches_diff_of_two_full_scoring_runs(spark, data_dir, altered):
    loans = run_sql(
        f"""
        SELECT loan.* REPLACE (coalesce(latest.loan_status, loan.loan_status) AS loan_status)
        FROM raw_loans AS loan
        LEFT JOIN ({definitions.build_statement("stream_latest_loan_state")}) AS latest USING (loan_id)
        """,
        data_dir,
    )
    updated_dir = altered(
        raw_loans=loans, raw_repayments=run_reference_sql("upsert_repayments", data_dir)
    )

    def get_lowest_scores(input_dir):
        scores = collect_rows(run_reference_sql("loan_scores", input_dir).drop_null())
        return {row[0]: row[-2:] for row in sorted(scores, key=lambda row: -row[-2])}

    old = get_lowest_scores(data_dir)
    new = get_lowest_scores(updated_dir)
    unscored = (None, None)
    pairs = {
        member: (old.get(member, unscored), new.get(member, unscored))
        for member in old | new
    }
    changes = [
        (member, a[0], b[0], a[1], b[1]) for member, (a, b) in pairs.items() if a != b
    ]
    assert_same_rows(JOBS["rescore_after_updates"](spark, data_dir), changes)


def test_monthly_history_matches_full_point_in_time_scoring(spark, data_dir, altered):
    before_cutoff_dir = altered(
        **{
            feed: run_sql(
                f"FROM {feed} WHERE received_at < '2024-05-01 00:00:00Z'", data_dir
            )
            for feed in ("repayment_updates", "credit_updates")
        },
        raw_defaulters=[],
    )

    def apply_updates(table_name, query_name, key, columns):
        latest = {
            row[key]: row
            for row in run_reference_sql(query_name, before_cutoff_dir).to_pylist()
        }
        for row in read_tables(data_dir)[table_name].to_pylist():
            update = latest.get(row[key], {})
            yield row | {
                col: update[col] for col in columns if update.get(col) is not None
            }

    as_of_dir = altered(
        raw_loans=apply_updates(
            "raw_loans", "stream_latest_loan_state", "loan_id", ["loan_status"]
        ),
        raw_defaulters=apply_updates(
            "raw_defaulters", "upsert_credit_history", "member_id", CREDIT_COLUMNS
        ),
        raw_repayments=run_reference_sql("upsert_repayments", before_cutoff_dir),
    )
    scores = sorted(
        collect_rows(run_reference_sql("loan_scores", as_of_dir).drop_null()),
        key=lambda s: -s[-2],
    )
    lowest_scores = {
        member: (member, score, grade) for member, *_, score, grade in scores
    }
    days = [date(2024, 3, 1), date(2024, 5, 1)]
    may_df = JOBS["monthly_score_history"](spark, data_dir, days=days).filter(
        "as_of = '2024-05-01'"
    )
    assert_same_rows(may_df.drop("as_of", "previous_grade"), lowest_scores.values())
