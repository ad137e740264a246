"""Path and marker file utilities for any file system that Spark can write to."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class IncompleteInputError(FileNotFoundError):
    """Raised when an input directory is missing or its write was never committed."""


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories. An empty file can't be partially written."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_modification_times(spark: SparkSession, pattern: str) -> list[int]:
    """Return the modification times of files matching a glob pattern, in epoch milliseconds."""
    file_system, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [
        status.getModificationTime()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def set_modification_times(spark: SparkSession, pattern: str, millis: int) -> None:
    """Set the modification time of files matching a glob pattern. A no-op on most object stores."""
    file_system, hadoop_path = get_filesystem_and_path(spark, pattern)
    for status in file_system.globStatus(hadoop_path) or []:
        file_system.setTimes(status.getPath(), millis, -1)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the success marker of a committed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def require_complete(spark: SparkSession, folders: Iterable[str]) -> None:
    """Raise unless every directory was committed. Spark would read uncommitted ones as empty."""
    if incomplete_paths := [
        folder for folder in folders if not is_complete(spark, folder)
    ]:
        raise IncompleteInputError(
            f"Missing or unfinished: {', '.join(incomplete_paths)}"
        )
