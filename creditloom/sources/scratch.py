"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources import markers
from creditloom.sources.files import write_parquet

Stage = Callable[[DataFrame], DataFrame]
"""A function that materializes a DataFrame in scratch storage and reads it back."""

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Where neither it nor the context names one, a local session gets a temporary folder for the
    life of the process. A cluster has no folder that is safe to guess, so there it is an error.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_SETTING} to a folder that all executors of {master} share"
        )
    temp_dir = tempfile.mkdtemp(prefix="creditloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/creditloom_{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize like ``checkpoint``, but as Parquet so reads of wide tables can be pruned."""
    return write_parquet(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``stage_as_parquet`` for large tables used only inside the block.

    The staged directories are deleted on exit. Inside the block, Spark also cleans up shuffle files
    after each action, so a multi-step job only needs the disk space of its largest step.
    """
    staged_paths = []

    def stage(rows: DataFrame) -> DataFrame:
        staged_paths.append(path := new_scratch_path(spark))
        return write_parquet(rows, path)

    was_cleanup_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield stage
    finally:
        if not was_cleanup_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
        for path in staged_paths:
            file_system, hadoop_path = markers.get_filesystem_and_path(spark, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block, preserving its lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
