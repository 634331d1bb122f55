"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wardlens.session import new_checkpoint_path, working_folder


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, excluding hidden ones that Spark ignores, or [] if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or []]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising ``FileExistsError`` if ``target`` already exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique temporary directory under the checkpoint directory and delete it on exit."""
    path = new_checkpoint_path(spark, "temporary")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not make the new folder {path}")
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this context on exit. Results must be saved elsewhere before then."""
    with temporary_folder(spark) as temp_dir:
        token = working_folder.set(temp_dir)
        try:
            yield
        finally:
            working_folder.reset(token)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
