"""Tests for streaming queries with out-of-order data, multiple micro-batches and restarts."""

import pytest

from creditloom.jobs import get_package_jobs
from creditloom.sources.tables import BATCH_SETTING, stream_table
from creditloom.streaming import queries, spells
from tests.building import add_file, day, to_local_path, update
from tests.comparing import assert_same_rows, run_reference_sql
from tests.measuring import measure_input_rows

STREAMING_JOBS = get_package_jobs("streaming")
STREAMED_TABLES = (
    "loan_extract",
    "extract_lines",
    "repayment_updates",
    "credit_updates",
)


def delete_last_commit(lake):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    (commits_dir,) = to_local_path(lake.root).rglob("_checkpoint/commits")
    last_batch_no = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for filename in (str(last_batch_no), f".{last_batch_no}.crc"):
        (commits_dir / filename).unlink()


def test_late_update_supersedes_existing_alert(spark, lake, tmp_path):
    def ingest_and_get_alerts(*updates):
        add_file(tmp_path, "repayment_updates", updates)
        alerts_df = queries.stream_delinquency_alerts(spark, str(tmp_path), lake)
        return alerts_df.select("update_id", "from_status", "to_status")

    first_df = ingest_and_get_alerts(
        update(1, 1, loan_status="Current"), update(3, 3, loan_status="Default")
    )
    assert_same_rows(first_df, [(3, "current", "default")])
    assert_same_rows(
        ingest_and_get_alerts(update(2, 2, loan_status="Default")),
        [(2, "current", "default")],
    )


def test_running_stream_merges_spells_when_late_update_fills_gap(spark, lake, tmp_path):
    add_file(tmp_path, "repayment_updates", [update(1, 0), update(2, 90)])
    spells_stream = spells.reporting_spells(
        lake, stream_table(spark, str(tmp_path), "repayment_updates")
    )
    query = spells_stream.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert spells_stream.read().count() == 2
        add_file(tmp_path, "repayment_updates", [update(3, 45), update(1, 0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(spells_stream.read(), [("1", day(0), day(90), 3)])


def test_deduplicates_heavily_repeated_update_across_batches(
    spark, lake, tmp_path, configure
):
    configure({BATCH_SETTING: "1"})
    for update_id in (1, 3, 5):
        add_file(
            tmp_path,
            "repayment_updates",
            [update(update_id, 1), *[update(2, 1)] * 2000],
        )
    cleaned_df = queries.stream_clean_repayments(spark, str(tmp_path), lake)
    assert_same_rows(cleaned_df.select("update_id"), [(1,), (2,), (3,), (5,)])
    parquet_df = spark.read.parquet(lake.cleaned("repayment_updates"))
    assert_same_rows(parquet_df.select("batch_no"), [(0,), (0,), (1,), (2,)])


def test_deduplication_keeps_first_occurrence_regardless_of_lateness(
    spark, lake, tmp_path
):
    for batch in ([update(1, 0), update(2, 400)], [update(1, 0), update(3, 0)]):
        add_file(tmp_path, "repayment_updates", batch)
        cleaned_df = queries.stream_clean_repayments(spark, str(tmp_path), lake)
    assert_same_rows(cleaned_df.select("update_id"), [(1,), (2,), (3,)])


def test_stream_raises_when_source_is_missing_or_not_parquet(spark, lake, tmp_path):
    (tmp_path / "repayment_updates.csv").write_text("update_id\n1\n")
    for source_dir in (tmp_path, tmp_path / "nowhere"):
        with pytest.raises(FileNotFoundError, match="repayment_updates.parquet"):
            queries.stream_clean_repayments(spark, str(source_dir), lake)


@pytest.mark.parametrize(
    "name", ["stream_delinquency_alerts", "stream_reporting_spells"]
)
def test_rows_read_per_batch_stay_bounded_as_history_grows(
    spark, lake, tmp_path, configure, name
):
    configure({BATCH_SETTING: "1", "spark.sql.shuffle.partitions": "2"})

    def process_batches(*batch_numbers):
        for batch_no in batch_numbers:
            status = ("Current", "Default")[batch_no % 2]
            updates = (
                update(
                    100 * batch_no + loan_id,
                    10 * batch_no,
                    loan_id=str(loan_id),
                    loan_status=status,
                )
                for loan_id in range(100)
            )
            add_file(tmp_path, "repayment_updates", updates)
        STREAMING_JOBS[name](spark, str(tmp_path), lake)

    process_batches(0, 1)
    baseline_input_rows = measure_input_rows(spark, lambda: process_batches(2))
    process_batches(*range(3, 18))
    assert (
        0
        < measure_input_rows(spark, lambda: process_batches(18))
        <= 1.2 * baseline_input_rows
    )
    assert len(list(to_local_path(lake.root).rglob("_merged/*/_SUCCESS"))) == 2

    add_file(
        tmp_path, "repayment_updates", [update(9999, 25, loan_status="Charged Off")]
    )
    result_df = STREAMING_JOBS[name](spark, str(tmp_path), lake)
    assert_same_rows(result_df, run_reference_sql(name, str(tmp_path)))
