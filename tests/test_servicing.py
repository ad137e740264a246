"""Tests for out-of-order upserts, as-of joins and charge-off probabilities."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from creditloom.servicing import outlook, queries
from creditloom.servicing.credit import CreditTable, join_reports_as_of
from creditloom.servicing.repayments import RepaymentTable
from creditloom.sources.tables import read_table
from tests.building import day, inject_write_failure, report, table, update
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
)


@pytest.mark.parametrize("compact_after", [2, 16])
def test_repayment_upsert_handles_out_of_order_and_duplicate_batches(
    spark, lake, awkward_dir, compact_after
):
    updates_df = read_table(spark, awkward_dir, "repayment_updates")
    is_recent = updates_df.updated_at > day(100)
    RepaymentTable(lake).load(read_table(spark, awkward_dir, "raw_repayments"))
    for batch_df in (
        updates_df.filter(is_recent),
        updates_df.filter(is_recent),
        updates_df.filter(~is_recent),
    ):
        RepaymentTable(lake, compact_after).apply(batch_df)
    assert_matches_reference(
        RepaymentTable(lake).read(), "upsert_repayments", awkward_dir
    )


@pytest.mark.parametrize("compact_after", [1, 16])
def test_credit_upsert_handles_reload_write_failure_and_overlapping_batches(
    spark, lake, awkward_dir, compact_after
):
    reports_df = read_table(spark, awkward_dir, "credit_updates")
    credit_table = CreditTable(lake, compact_after)
    credit_table.apply(reports_df)
    credit_table.load(read_table(spark, awkward_dir, "raw_defaulters"))
    with pytest.raises(SparkRuntimeException):
        credit_table.apply(inject_write_failure(reports_df))
    credit_table.apply(reports_df.filter(reports_df.reported_at > day(60)))
    credit_table.apply(reports_df.filter(reports_df.reported_at < day(120)))
    assert_matches_reference(credit_table.read(), "upsert_credit_history", awkward_dir)


def test_batch_can_be_retried_after_interrupted_compaction(
    spark, lake, awkward_dir, monkeypatch
):
    def interrupt_compaction(*_):
        raise InterruptedError

    reports_df = read_table(spark, awkward_dir, "credit_updates")
    credit_table = CreditTable(lake, compact_after=1)
    credit_table.load(read_table(spark, awkward_dir, "raw_defaulters"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CreditTable, "compact", interrupt_compaction)
        credit_table.apply(reports_df)
    credit_table.apply(reports_df)
    assert_matches_reference(credit_table.read(), "upsert_credit_history", awkward_dir)


def test_as_of_join_matches_latest_report_available_at_update_time(spark):
    reports = [
        report(1, 5, received_at=day(10)),
        report(2, 1, received_at=day(20)),
        report(3, 31),
    ]
    updates = [
        update(update_id, day_offset)
        for update_id, day_offset in enumerate([9, 10, 30, 400])
    ]
    joined_df = join_reports_as_of(
        table(spark, "repayment_updates", *updates, update(9, 400, loan_id="unknown")),
        table(spark, "raw_loans", {}),
        table(spark, "credit_updates", *reports),
    )
    expected = [(0, None), (1, 1), (2, 1), (3, 3), (9, None)]
    assert_same_rows(joined_df.select("update_id", "report_id"), expected)


def test_charge_off_probabilities_match_manually_solved_markov_chain(spark):
    transitions = [
        *[
            ("current", to_status)
            for to_status in ("current", "current", "late", "fully paid")
        ],
        ("late", "charged off"),
        ("late", "sold"),
        ("fully paid", "charged off"),
        ("charged off", "current"),
        ("ping", "pong"),
        ("pong", "ping"),
    ]
    transitions_df = spark.createDataFrame(
        transitions, "from_status string, to_status string"
    )
    assert_same_rows(
        outlook.charge_off_probabilities(transitions_df),
        [
            ("current", 4, 0.25 * (1 - 0.5**11), 0.25),
            ("late", 2, 0.5, 0.5),
            ("charged off", 1, 1.0, 1.0),
            ("sold", 0, 0.0, 0.0),
            *[(status, 1, 0.0, 0.0) for status in ("fully paid", "ping", "pong")],
        ],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_charge_off_probabilities_match_transition_matrix_powers(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    roll_rates = collect_rows(run_reference_sql("status_roll_rates", data_dir))
    statuses = sorted({status for row in roll_rates for status in row[1:3]})
    counts = np.zeros((len(statuses), len(statuses)))
    transition_matrix = np.eye(len(statuses))
    for _, from_status, to_status, loan_count, _ in roll_rates:
        counts[statuses.index(from_status), statuses.index(to_status)] += loan_count
    for i, status in enumerate(statuses):
        if counts[i].any() and status not in ("charged off", "fully paid"):
            transition_matrix[i] = counts[i] / counts[i].sum()
    is_charged_off = np.array([status == "charged off" for status in statuses])
    probabilities = (
        np.linalg.matrix_power(transition_matrix, months) @ is_charged_off
        for months in (12, 2**16)
    )
    expected = zip(statuses, map(int, counts.sum(axis=1)), *probabilities)
    assert_same_rows(queries.lifetime_charge_off_chance(spark, data_dir), expected)


def compute_lifetime_probabilities(spark, transition_counts):
    counts_df = spark.createDataFrame(
        transition_counts, "from_status string, to_status string, loans int"
    )
    transitions_df = counts_df.selectExpr("*", "explode(sequence(1, loans))")
    return outlook.charge_off_probabilities(transitions_df).select("status", "lifetime")


def test_slowly_absorbing_markov_chain_is_solved_exactly(spark):
    cycle = [("a", "b", 999), ("b", "c", 999), ("c", "a", 1000)]
    probabilities_df = compute_lifetime_probabilities(
        spark, [*cycle, ("a", "charged off", 1), ("b", "fully paid", 1)]
    )
    prob_a = 0.001 / (1 - 0.999**2)
    absorbing_rows = [("charged off", 1.0), ("fully paid", 0.0)]
    assert_same_rows(
        probabilities_df,
        [("a", prob_a), ("b", 0.999 * prob_a), ("c", prob_a), *absorbing_rows],
    )


def test_random_walk_with_over_1000_transitions_matches_gamblers_ruin(spark):
    statuses = ["fully paid", *(f"step {i}" for i in range(1, 600)), "charged off"]
    transition_counts = [
        (statuses[i], statuses[i + step], 1) for i in range(1, 600) for step in (-1, 1)
    ]
    expected = [(status, i / 600) for i, status in enumerate(statuses)]
    assert_same_rows(compute_lifetime_probabilities(spark, transition_counts), expected)
