"""Pipeline stages. Each reads only the run's input and the stored output of upstream stages."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from creditloom.cleaning import datasets
from creditloom.intake.split import read_entity, write_entities
from creditloom.publishing import tables
from creditloom.quality.repeated_members import (
    BAD_LIST,
    bad_members,
    read_bad_members,
    store_bad_members,
)
from creditloom.schemas import ENTITIES
from creditloom.scoring.book import SCORES_DATASET, read_scores, score_published
from creditloom.scoring.scorecard import Scorecard
from creditloom.sources.lake import Lake
from creditloom.sources.scratch import cached
from creditloom.sources.tables import EntityLoader


class Stage(ABC):
    """A pipeline step identified by ``name``. Rerunning it overwrites its output."""

    name: str

    def inputs(self, lake: Lake) -> list[str]:
        """Return the upstream directories that this stage reads."""
        return []

    @abstractmethod
    def run(self, lake: Lake, load_time: datetime) -> None:
        """Run the stage and write its output."""

    @abstractmethod
    def folders(self, lake: Lake) -> list[str]:
        """Return all directories that this stage writes."""

    @abstractmethod
    def results(self, lake: Lake) -> list[DataFrame]:
        """Read the stage's main outputs from the lake."""


@dataclass(frozen=True)
class SplitExtract(Stage):
    """Split the wide extract into four CSV directories in the raw zone."""

    extract: Callable[[], DataFrame]
    single_file: bool = False
    gzip: bool = False
    name = "split_loan_extract"

    def run(self, lake: Lake, load_time: datetime) -> None:
        write_entities(
            lake, self.extract(), single_file=self.single_file, gzip=self.gzip
        )

    def folders(self, lake: Lake) -> list[str]:
        return [lake.raw(entity) for entity in ENTITIES]

    def results(self, lake: Lake) -> list[DataFrame]:
        return [read_entity(lake, entity) for entity in ENTITIES]


@dataclass(frozen=True)
class CleanEntity(Stage):
    """Clean one entity and write it to the cleaned zone as Parquet and CSV."""

    entity: str
    raw: EntityLoader
    from_raw_zone: bool = False
    gzip: bool = False

    @property
    def name(self) -> str:
        return f"clean_{self.entity}"

    def inputs(self, lake: Lake) -> list[str]:
        return [lake.raw(self.entity)] if self.from_raw_zone else []

    def run(self, lake: Lake, load_time: datetime) -> None:
        names = datasets.get_dataset_names(self.entity)
        rows = self.raw(self.entity)
        # Cache the input when it feeds several datasets, so the CSV is parsed only once.
        with cached(rows) if self.from_raw_zone and len(names) > 1 else nullcontext():
            datasets.clean_and_write(
                lake, lambda _: rows, names, load_time, gzip=self.gzip
            )

    def folders(self, lake: Lake) -> list[str]:
        names = datasets.get_dataset_names(self.entity)
        return [
            *map(lake.cleaned, names),
            *(datasets.get_csv_path(lake, name) for name in names),
        ]

    def results(self, lake: Lake) -> list[DataFrame]:
        return [
            datasets.read_cleaned(lake, name)
            for name in datasets.get_dataset_names(self.entity)
        ]


class QuarantineBadMembers(Stage):
    """Record duplicate members and quarantine their rows to exclude them from scoring."""

    name = "bad_members"

    def inputs(self, lake: Lake) -> list[str]:
        return [lake.cleaned(name) for name in datasets.MEMBER_DATASETS]

    def run(self, lake: Lake, load_time: datetime) -> None:
        cleaned = {
            name: datasets.read_cleaned(lake, name) for name in datasets.MEMBER_DATASETS
        }
        store_bad_members(lake, bad_members(cleaned))
        tables.quarantine_members(lake, cleaned, read_bad_members(lake))

    def folders(self, lake: Lake) -> list[str]:
        folder_pairs = (
            tables.quarantine_folders(lake, name) for name in datasets.MEMBER_DATASETS
        )
        return [
            lake.bad(BAD_LIST),
            *(folder for pair in folder_pairs for folder in pair.values()),
        ]

    def results(self, lake: Lake) -> list[DataFrame]:
        return [read_bad_members(lake)]


@dataclass(frozen=True)
class ScoreLoans(Stage):
    """Publish stored datasets as catalog tables, score them and write to the processed zone."""

    card: Scorecard
    name = "loan_scores"

    def inputs(self, lake: Lake) -> list[str]:
        valid_folders = (
            tables.quarantine_folders(lake, name)["kept"]
            for name in datasets.MEMBER_DATASETS
        )
        return [
            lake.cleaned("loans"),
            lake.cleaned("repayments"),
            lake.bad(BAD_LIST),
            *valid_folders,
        ]

    def run(self, lake: Lake, load_time: datetime) -> None:
        tables.publish_stored(lake)
        score_published(lake, self.card)

    def folders(self, lake: Lake) -> list[str]:
        return [lake.processed(SCORES_DATASET)]

    def results(self, lake: Lake) -> list[DataFrame]:
        return [read_scores(lake)]
