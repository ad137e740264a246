"""Persistent journal of a lake's runs, recording each run's load time and completed stages.

State is encoded in the paths of empty marker files, so an entry can't be partially written.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from datetime import datetime

from creditloom.operators.columns import as_utc
from creditloom.sources import markers
from creditloom.sources.lake import Lake

_TIME_FORMAT = "%Y%m%dT%H%M%S.%fZ"


@dataclass(frozen=True)
class RunJournal:
    """Tracks stage completion for a single run."""

    lake: Lake
    run_no: int
    load_time: datetime

    @classmethod
    def latest(cls, lake: Lake) -> RunJournal | None:
        """Return the journal of the most recently started run, or None if there are no runs."""
        start_markers = markers.glob_paths(
            lake.spark, lake.path("runs", "*", "started")
        )
        runs = (
            posixpath.basename(posixpath.dirname(path)).split("_")
            for path in start_markers
        )
        journals = (
            cls(lake, int(run_no), as_utc(datetime.strptime(timestamp, _TIME_FORMAT)))
            for run_no, timestamp in runs
        )
        return max(journals, key=lambda journal: journal.run_no, default=None)

    @classmethod
    def begin(cls, lake: Lake, load_time: datetime | None) -> RunJournal:
        """Record the start of a new run and return its journal, with no stages completed."""
        previous = cls.latest(lake)
        journal = cls(lake, previous.run_no + 1 if previous else 1, as_utc(load_time))
        markers.touch(lake.spark, journal._entry("started"))
        return journal

    def has_finished(self, stage: str) -> bool:
        """Return whether the stage is marked as finished in this run."""
        return markers.exists(self.lake.spark, self._entry(f"{stage}.finished"))

    def record_finished(self, stage: str) -> None:
        """Mark the stage as finished, meaning all of its output has been written."""
        markers.touch(self.lake.spark, self._entry(f"{stage}.finished"))

    def _entry(self, name: str) -> str:
        return self.lake.path(
            "runs", f"{self.run_no}_{self.load_time:{_TIME_FORMAT}}", name
        )
