"""Raw feed archive, stored as one Parquet segment per arrival day or compacted month.

Every write goes to a new folder and is committed by an empty marker file once complete. A committed
month supersedes its daily segments, so readers see each row once even if a job fails midway.
"""

import posixpath
import uuid
from calendar import timegm
from collections.abc import Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.dates import utc_date, utc_month
from creditloom.schemas import INPUT_TABLES
from creditloom.sources import markers
from creditloom.sources.lake import Lake
from creditloom.sources.tables import stream_files

FEEDS = ("repayment_updates", "credit_updates")

_IN_SERVICE = "_IN_SERVICE"
_SEGMENT_START_COLUMN = "segment_start"
_DAYS = "days"


class Segment(NamedTuple):
    """A partition folder with the rows received on ``start``, or in that month if compacted."""

    start: date
    compacted: bool
    folder: str


class FeedArchive:
    """The raw rows of one of the ``FEEDS``, partitioned by the UTC date of ``received_at``.

    Supports concurrent readers, but only one writer at a time.
    """

    def __init__(self, lake: Lake, feed: str) -> None:
        self._spark = lake.spark
        self._schema = INPUT_TABLES[feed]
        self._folder = lake.raw(f"archive/{feed}")

    def store(self, df: DataFrame) -> None:
        """Overwrite the archive, partitioning by day. Fails if any ``received_at`` is null."""
        editions = markers.glob_paths(self._spark, f"{self._folder}/edition-*")
        next_edition = (
            max((int(path.rsplit("-", 1)[1]) for path in editions), default=0) + 1
        )
        day = F.coalesce(
            utc_date("received_at"), F.raise_error("A row has no received_at")
        )
        self._write(df, day, f"{self._folder}/edition-{next_edition:09}/{_DAYS}")

    def compact(self, daily_from: date) -> None:
        """Compact each month before the month of ``daily_from``, reading only its daily segments."""
        cutoff = daily_from.replace(day=1)
        if pending := [
            seg for seg in self.segments() if not seg.compacted and seg.start < cutoff
        ]:
            folder = f"{self._edition()}/months-{uuid.uuid4().hex}"
            self._write(self._read(pending), utc_month("received_at"), folder)

    def segments(self) -> list[Segment]:
        """Return the active segments, earliest first."""
        return self._divided()[0]

    def superseded(self) -> list[Segment]:
        """Return the daily segments replaced by compaction. They are unused and safe to delete."""
        return self._divided()[1]

    def read(self) -> DataFrame:
        """Read all rows, including duplicates."""
        return self._read(self.segments())

    def stream(self) -> DataFrame:
        """Stream the currently active segments in order, one file per micro-batch.

        Spark orders files by modification time, so this fails on storage that doesn't allow setting
        it. A query that resumes after a compaction receives the compacted months as redeliveries.
        """
        folders = [seg.folder for seg in self.segments()]
        mtimes = [
            markers.get_modification_times(self._spark, f"{folder}/*.parquet")
            for folder in folders
        ]
        if any(max(earlier) >= min(later) for earlier, later in pairwise(mtimes)):
            raise ValueError(
                f"The file times in {self._folder} don't follow the order of arrival"
            )
        pattern = (
            "{"
            + ",".join(folder.removeprefix(f"{self._folder}/") for folder in folders)
            + "}"
        )
        path = f"{self._folder}/{pattern}" if folders else f"{self._edition()}/{_DAYS}"
        return stream_files(self._spark, path, self._schema, files_per_batch=1)

    def report(self) -> DataFrame:
        """Return each segment's number, row count, and first and last arrival time."""
        path = F.col("_metadata.file_path")
        pattern = f"/([^/]+)/{_SEGMENT_START_COLUMN}=([^/]+)/[^/]+$"
        start = (
            F.regexp_extract(path, pattern, 2).cast("date").alias(_SEGMENT_START_COLUMN)
        )
        compacted = (F.regexp_extract(path, pattern, 1) != _DAYS).alias("compacted")
        segment_stats = (
            self.read()
            .groupBy(start, compacted)
            .agg(
                F.count("*").alias("row_count"),
                F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        # An unpartitioned window is safe here: there is at most one row per calendar day.
        return segment_stats.select(
            F.row_number()
            .over(Window.orderBy(_SEGMENT_START_COLUMN))
            .alias("segment_no"),
            "*",
        )

    def _edition(self) -> str:
        commit_markers = markers.glob_paths(
            self._spark, f"{self._folder}/edition-*/{_DAYS}/{_IN_SERVICE}"
        )
        if not commit_markers:
            raise markers.IncompleteInputError(f"Missing or unfinished: {self._folder}")
        return max(commit_markers).rsplit("/", 2)[0]

    def _divided(self) -> tuple[list[Segment], list[Segment]]:
        """Split the committed segments into active and superseded lists."""
        commit_markers = markers.glob_paths(
            self._spark, f"{self._edition()}/*/{_IN_SERVICE}"
        )
        segments = sorted(
            seg
            for marker in commit_markers
            for seg in self._segments_in(posixpath.dirname(marker))
        )
        compacted_months = {seg.start for seg in segments if seg.compacted}
        active, superseded = [], []
        for seg in segments:
            is_superseded = (
                not seg.compacted and seg.start.replace(day=1) in compacted_months
            )
            (superseded if is_superseded else active).append(seg)
        return active, superseded

    def _segments_in(self, folder: str) -> list[Segment]:
        compacted = posixpath.basename(folder) != _DAYS
        return [
            Segment(date.fromisoformat(path.rsplit("=", 1)[1]), compacted, path)
            for path in markers.glob_paths(
                self._spark, f"{folder}/{_SEGMENT_START_COLUMN}=*"
            )
        ]

    def _read(self, segments: Sequence[Segment]) -> DataFrame:
        folders = [seg.folder for seg in segments] or [f"{self._edition()}/{_DAYS}"]
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _write(self, df: DataFrame, start: Column, folder: str) -> None:
        # Rebalance to write one file per small segment and split large segments across tasks.
        rebalanced = df.select(
            *self._schema.names, start.alias(_SEGMENT_START_COLUMN)
        ).hint("rebalance", _SEGMENT_START_COLUMN)
        rebalanced.write.parquet(folder, partitionBy=_SEGMENT_START_COLUMN)
        for seg in self._segments_in(folder):
            mtime_ms = 1000 * max(timegm(seg.start.timetuple()), 0)
            markers.set_modification_times(
                self._spark, f"{seg.folder}/*.parquet", mtime_ms
            )
        markers.touch(self._spark, f"{folder}/{_IN_SERVICE}")
