"""Tests for feed archive segments, compaction and streaming replay."""

import os
from datetime import date

import pytest

from creditloom import cli
from creditloom.servicing.archive import FeedArchive
from creditloom.sources import markers
from creditloom.streaming.repayments import build_clean_updates_table
from tests.building import get_file_mtimes, to_local_path, table, update
from tests.comparing import assert_same_rows

FEED_TABLE = "repayment_updates"
# Two days each of January, February and March, out of order, with a duplicate and a null key.
UPDATES = [
    update(6, 61),
    update(3, 31, loan_id=None),
    update(1, 0),
    update(5, 60, is_deleted=True),
    update(2, 30.999),
    update(4, 59),
    update(1, 0),
]


@pytest.fixture
def archive(spark, lake):
    feed_archive = FeedArchive(lake, FEED_TABLE)
    feed_archive.store(table(spark, FEED_TABLE, *UPDATES))
    return feed_archive


def replay_batches(archive):
    batches = []

    def collect_batch(batch_df, _):
        batches.append(sorted(row.update_id for row in batch_df.collect()))

    writer = archive.stream().writeStream.foreachBatch(collect_batch)
    writer.trigger(availableNow=True).start().awaitTermination()
    return batches


def test_compaction_preserves_rows_and_leaves_other_segments_unchanged(
    spark, lake, archive
):
    assert replay_batches(archive) == [[1, 1], [2], [3], [4], [5], [6]]
    archive.compact(date(2024, 2, 20))
    jan_mtimes = get_file_mtimes(lake.root)
    FeedArchive(lake, FEED_TABLE).compact(date(2024, 3, 1))
    feb_mtimes = get_file_mtimes(lake.root)
    archive.compact(date(2024, 3, 1))
    assert (
        jan_mtimes.items() < feb_mtimes.items()
        and get_file_mtimes(lake.root) == feb_mtimes
    )
    assert [segment.compacted for segment in archive.segments()] == [
        True,
        True,
        False,
        False,
    ]

    assert len(archive.superseded()) == 4
    for segment in archive.superseded():
        for file in get_file_mtimes(segment.folder):
            file.unlink()
    assert_same_rows(archive.read(), table(spark, FEED_TABLE, *UPDATES))
    assert replay_batches(archive) == [[1, 1, 2], [3, 4], [5], [6]]


def test_failed_write_leaves_archive_unchanged(spark, archive, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    segments_before = archive.segments()
    with monkeypatch.context() as patch:
        patch.setattr(markers, "touch", raise_interrupted)
        with pytest.raises(InterruptedError):
            archive.compact(date(2024, 3, 1))
    with pytest.raises(Exception, match="no received_at"):
        archive.store(table(spark, FEED_TABLE, update(7, 0, received_at=None)))
    assert archive.segments() == segments_before
    archive.compact(date(2024, 3, 1))
    assert len(archive.segments()) == 4
    assert_same_rows(archive.read(), table(spark, FEED_TABLE, *UPDATES))


def test_compact_command_prints_superseded_daily_segments(lake, archive, capsys):
    january_paths = [segment.folder for segment in archive.segments()[:2]]
    cli.main(["compact-archive", FEED_TABLE, "2024-02-01", "--root", lake.root])
    assert capsys.readouterr().out.splitlines() == january_paths


def test_streaming_job_runs_on_replayed_archive(lake, archive):
    archive.compact(date(2024, 4, 1))
    cleaned_df = build_clean_updates_table(lake, archive.stream()).run(None)
    assert {1, 2, 4, 6} <= {row.update_id for row in cleaned_df.collect()}
    assert cleaned_df.filter("update_id = 1").count() == 1


def test_replay_rejects_out_of_order_file_mtimes(archive):
    for file in to_local_path(archive.segments()[0].folder).glob("*.parquet"):
        os.utime(file)
    with pytest.raises(ValueError, match="order of arrival"):
        archive.stream()


def test_missing_archive_raises_and_empty_archive_returns_no_rows(spark, lake, archive):
    with pytest.raises(markers.IncompleteInputError):
        FeedArchive(lake, "credit_updates").compact(date(2024, 3, 1))
    archive.store(table(spark, FEED_TABLE))
    archive.compact(date(2024, 3, 1))
    assert (
        archive.read().isEmpty()
        and archive.report().isEmpty()
        and replay_batches(archive) == []
    )
