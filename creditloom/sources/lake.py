"""Data lake layout for job output: zone directories under one root, and a catalog database."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import SparkSession

from creditloom.sources import markers
from creditloom.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Lake:
    """An output root on shared storage, and the database in which its tables are published."""

    spark: SparkSession
    root: str
    database: str = "creditloom"

    def __post_init__(self) -> None:
        # The catalog resolves relative paths against its warehouse directory, but writers do not.
        object.__setattr__(self, "root", markers.qualify_path(self.spark, self.root))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch directory, with a unique database name."""
        root = new_scratch_path(spark)
        return cls(spark, root, database=posixpath.basename(root))

    def raw(self, name: str) -> str:
        """Return the path of a raw dataset, as delivered or split, before cleaning."""
        return self.path("raw", name)

    def cleaned(self, name: str) -> str:
        """Return the path of a cleaned dataset."""
        return self.path("cleaned", name)

    def bad(self, name: str) -> str:
        """Return the path of a dataset of quarantined rows."""
        return self.path("bad", name)

    def processed(self, name: str) -> str:
        """Return the path of a processed dataset."""
        return self.path("processed", name)

    def model(self, name: str) -> str:
        """Return the path of a trained model."""
        return self.path("models", name)

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return posixpath.join(self.root, *parts)
