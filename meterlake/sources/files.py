"""File utilities built on the Hadoop FileSystem API, so they work with any URI that Spark can read."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_TEMPORARY_FOLDERS: set[str] = set()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme and without a trailing slash."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the paths that match a glob."""
    return sorted(status.getPath().getName() for status in _glob_status(spark, pattern))


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob."""
    return len(_glob_status(spark, pattern))


def get_modification_times(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map the base name of each path that matches a glob to its modification time in epoch milliseconds."""
    return {
        status.getPath().getName(): status.getModificationTime()
        for status in _glob_status(spark, pattern)
    }


def get_content_size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_mtime_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the modification time and total size of a file or directory, used to detect redelivery."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime(), get_content_size(
        spark, path
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a path without overwriting. Raise ``FileExistsError`` if the destination exists."""
    fs, source_path = _resolve(spark, source)
    _, destination_path = _resolve(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(source_path, destination_path):
        raise OSError(f"could not rename {source} to {destination}")


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _TEMPORARY_FOLDERS.add(path)


def remove_temporary(spark: SparkSession, path: str) -> None:
    """Delete a path immediately. It must be a direct child of one of this application's temporary directories."""
    parent_dir, _, name = path.rpartition("/")
    if parent_dir not in _TEMPORARY_FOLDERS or not name.strip("."):
        raise ValueError(f"{path} is not in a temporary folder of this application")
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def _glob_status(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    fs, hadoop_path = _resolve(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
