"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from dealflow.session import runs_in_one_process
from dealflow.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` that is deleted on application exit.

    Falls back to the SparkContext checkpoint folder, then (for single-process sessions only) the system temp folder.
    """
    return _create_temp_folder(spark).path


def write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in scratch space to truncate lineage and give Spark accurate size statistics."""
    return write_and_reread(rows, f"{create_temp_folder(rows.sparkSession)}/rows")


class Workspace:
    """A context manager that holds intermediate tables and deletes them on exit.

    Use :func:`materialize` instead for results that are needed after the ``with`` block.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in scratch space."""
        folder = _create_temp_folder(rows.sparkSession)
        table = write_and_reread(rows, f"{folder.path}/rows")
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    scratch_root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if not runs_in_one_process(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        scratch_root = Path(tempfile.gettempdir()).as_uri()
    return TemporaryFolder(spark, scratch_root)
