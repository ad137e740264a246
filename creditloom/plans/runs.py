"""Orchestration of a scoring run, from raw input to stored scores."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.intake.split import read_entity
from creditloom.operators.columns import union_datasets
from creditloom.plans.journal import RunJournal
from creditloom.plans.stages import (
    CleanEntity,
    ScoreLoans,
    QuarantineBadMembers,
    SplitExtract,
    Stage,
)
from creditloom.schemas import ENTITIES
from creditloom.scoring.scorecard import STANDARD, Scorecard
from creditloom.sources import markers
from creditloom.sources.lake import Lake
from creditloom.sources.tables import EntityLoader

_log = logging.getLogger(__name__)

GZIP_SETTING = "spark.creditloom.csv.gzipRuns"


@dataclass(frozen=True)
class ScoringRun:
    """A pipeline of sequential phases. Stages within a phase run concurrently."""

    lake: Lake
    phases: Sequence[Sequence[Stage]]

    @classmethod
    def from_entities(
        cls, lake: Lake, load_raw: EntityLoader, card: Scorecard = STANDARD
    ) -> ScoringRun:
        """Build a run to clean all entities, quarantine duplicate members, publish and score."""
        clean_stages = [CleanEntity(entity, load_raw) for entity in ENTITIES]
        return cls(lake, [clean_stages, [QuarantineBadMembers()], [ScoreLoans(card)]])

    @classmethod
    def from_extract(
        cls,
        lake: Lake,
        read_extract: Callable[[], DataFrame],
        card: Scorecard = STANDARD,
        *,
        single_file: bool = False,
    ) -> ScoringRun:
        """Build a run that first splits the wide extract, reading it only if that stage runs.

        The run writes every row as CSV twice, so those files are gzipped. Compression is skipped if
        ``GZIP_SETTING`` is false, or if ``single_file`` output is requested for other tools.
        """
        gzip = (
            not single_file
            and lake.spark.conf.get(GZIP_SETTING, "true").lower() != "false"
        )
        split_stage = SplitExtract(read_extract, single_file, gzip)
        load_raw = partial(read_entity, lake)
        clean_stages = [
            CleanEntity(entity, load_raw, from_raw_zone=True, gzip=gzip)
            for entity in ENTITIES
        ]
        return cls(
            lake,
            [[split_stage], clean_stages, [QuarantineBadMembers()], [ScoreLoans(card)]],
        )

    @property
    def stages(self) -> list[Stage]:
        """All stages, in order."""
        return [stage for phase in self.phases for stage in phase]

    def only(self, names: Collection[str]) -> ScoringRun:
        """Select only the named stages. They fail before writing if their inputs are incomplete."""
        if unknown := sorted(set(names) - {stage.name for stage in self.stages}):
            raise ValueError(f"No such stages: {', '.join(unknown)}")
        selected = [
            [stage for stage in phase if stage.name in names] for phase in self.phases
        ]
        return ScoringRun(self.lake, selected)

    def start(self, load_time: datetime | None = None) -> None:
        """Run every stage, overwriting the output of previous runs."""
        self._finish(RunJournal.begin(self.lake, load_time))

    def resume(self) -> list[str]:
        """Resume the latest run with its original load time and return the reused stage names."""
        return self._finish(
            RunJournal.latest(self.lake) or RunJournal.begin(self.lake, None)
        )

    def report(self, reused: Collection[str] = ()) -> DataFrame:
        """Return one row per stage with its number, ``reused`` flag and output row count."""

        def summarize_stage(stage_no: int, stage: Stage) -> DataFrame:
            rows = reduce(
                DataFrame.union, (df.select() for df in stage.results(self.lake))
            )
            return rows.agg(
                F.lit(stage_no).alias("stage_no"),
                F.lit(stage.name in reused).alias("reused"),
                F.count("*").alias("row_count"),
            )

        numbered = enumerate(self.stages, start=1)
        return union_datasets(
            {stage.name: summarize_stage(number, stage) for number, stage in numbered},
            "stage",
        )

    def _finish(self, journal: RunJournal) -> list[str]:
        reused, inputs_changed = [], False
        for phase in self.phases:
            pending = [
                stage
                for stage in phase
                if inputs_changed or not self._is_done(stage, journal)
            ]
            reused += [stage.name for stage in phase if stage not in pending]
            run_concurrently(
                self.lake.spark,
                *(partial(self._run, stage, journal) for stage in pending),
            )
            inputs_changed = inputs_changed or bool(pending)
        return reused

    def _is_done(self, stage: Stage, journal: RunJournal) -> bool:
        """Return whether the stage finished in this run and all of its output is still complete."""
        return journal.has_finished(stage.name) and all(
            markers.is_complete(self.lake.spark, folder)
            for folder in stage.folders(self.lake)
        )

    def _run(self, stage: Stage, journal: RunJournal) -> None:
        _log.info("Run %d: starting %s", journal.run_no, stage.name)
        start_time = time.monotonic()
        markers.require_complete(self.lake.spark, stage.inputs(self.lake))
        stage.run(self.lake, journal.load_time)
        journal.record_finished(stage.name)
        elapsed_seconds = time.monotonic() - start_time
        _log.info(
            "Run %d: finished %s in %.1f s", journal.run_no, stage.name, elapsed_seconds
        )
