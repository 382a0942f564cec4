"""File system utilities built on Spark's Hadoop configuration.

Output is written to a hidden staging folder and renamed on success, so readers never see partial
output, even from an interrupted job. This requires a file system with atomic folder renames and a
single writer per target at a time.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of each path that matches a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def list_partition_numbers(spark: SparkSession, folder: str, label: str) -> list[int]:
    """Return the sorted numbers ``n`` of the ``label=n`` partitions, or an empty list if ``folder`` is missing."""
    suffixes = (
        name.partition("=")[2] for name in glob_names(spark, f"{folder}/{label}=*")
    )
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def next_partition_path(spark: SparkSession, folder: str, label: str) -> str:
    """Return the path of the next ``label=n`` partition, numbered from 1."""
    return f"{folder}/{label}={max(list_partition_numbers(spark, folder, label), default=0) + 1}"


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a folder, raising ``FileExistsError`` if the destination exists."""
    file_system, destination_path = _resolve_path(spark, destination)
    if file_system.exists(destination_path):
        raise FileExistsError(destination)
    file_system.mkdirs(destination_path.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], destination_path):
        raise OSError(f"could not move {source} to {destination}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


class TemporaryFolder:
    """A new, uniquely named folder under ``parent``, deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/dealflow-{uuid.uuid4().hex}"
        self._file_system, self._located = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._located)
        self._file_system.deleteOnExit(self._located)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.delete(self._located, True)
        self._file_system.cancelDeleteOnExit(self._located)


@contextmanager
def staged(spark: SparkSession, destination: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``destination`` if the block succeeds."""
    staging_path = posixpath.join(
        posixpath.dirname(destination.rstrip("/")), f"_staging-{uuid.uuid4().hex}"
    )
    yield staging_path
    move(spark, staging_path, destination)
