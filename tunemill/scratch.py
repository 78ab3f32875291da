"""Materialize intermediate tables in the cluster's shared folder.

Materializing a table truncates lineage, survives executor loss and gives the planner accurate size statistics.
Each table is written to a new, randomly named folder, and only those folders are ever deleted.
"""

from __future__ import annotations

import gc
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tunemill.sources import folders

_SHUFFLE_CLEANUP_ENABLED = ContextVar("frees_shuffle_files", default=False)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session in a single process may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tunemill-")
    _delete_folder_on_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = folders.resolve(spark, own_folder)
    fs.delete(hadoop_path, True)


def _delete_folder_on_exit(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = folders.resolve(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return folders.join_path(
        shared_folder(spark), f"tunemill-{purpose}-{uuid.uuid4().hex}"
    )


def create_app_scoped_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the application exits."""
    path = new_scratch_path(spark, "scratch")
    folders.make_dirs(spark, path)
    _delete_folder_on_exit(spark, path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique folder path and delete the folder when the context exits."""
    path = new_scratch_path(spark, "scratch")
    try:
        yield path
    finally:
        _delete_folder(spark, path)


def write_with_metrics(
    rows: DataFrame, path: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a new Parquet table and return it with the ``aggregates``, observed without an extra pass."""
    observation = Observation()
    if aggregates:
        rows = rows.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), (
        observation.get if aggregates else {}
    )


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a table that is deleted when the context exits."""
    with temporary_folder(rows.sparkSession) as folder:
        yield write_with_metrics(rows, folder)[0]


def materialize_measured(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute ``aggregates`` in one pass. The table is deleted on application exit."""
    path = new_scratch_path(rows.sparkSession, "scratch")
    result = write_with_metrics(rows, path, **aggregates)
    _delete_folder_on_exit(rows.sparkSession, path)
    return result


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table that is deleted on application exit."""
    return materialize_measured(rows)[0]


class Workspace:
    """Context manager for intermediate tables. Each is deleted when it is released or the context exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: dict[str, DataFrame | None] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._tables.values())

    def measured(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` and compute ``aggregates`` in one pass."""
        path = new_scratch_path(self._spark, "scratch")
        # Register the path before writing so that a partial write is also cleaned up.
        self._tables[path] = None
        self._tables[path], metrics = write_with_metrics(rows, path, **aggregates)
        return self._tables[path], metrics

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``."""
        return self.measured(rows)[0]

    def counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``rows`` and return the table with its row count."""
        table, metrics = self.measured(rows, n_rows=F.count("*"))
        return table, metrics["n_rows"]

    def advance(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize the next iteration's state with :meth:`measured`, then release all previous tables."""
        previous_tables = list(self._tables.values())
        result = self.measured(rows, **aggregates)
        self.release(*previous_tables)
        return result

    def release(self, *tables: DataFrame | None) -> None:
        """Delete the given tables immediately, ignoring any that this workspace did not write."""
        for path in self._take(tables):
            _delete_folder(self._spark, path)

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a table after the context exits, deferring its deletion until application exit."""
        for path in self._take([table]):
            _delete_folder_on_exit(self._spark, path)
        return table

    def _take(self, tables: Sequence[DataFrame | None]) -> list[str]:
        paths = [
            path
            for path, tracked_table in self._tables.items()
            if any(tracked_table is table for table in tables)
        ]
        for path in paths:
            del self._tables[path]
        return paths


@contextmanager
def freeing_shuffle_files() -> Iterator[None]:
    """Enable shuffle file cleanup between steps for operators called in this context or decorated function.

    This limits disk usage to about one step's shuffle data, but forces garbage collections that pause every job on
    the driver. Use it in a dedicated Spark application, not a shared one.
    """
    token = _SHUFFLE_CLEANUP_ENABLED.set(True)
    try:
        yield
    finally:
        _SHUFFLE_CLEANUP_ENABLED.reset(token)


def free_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of completed jobs' shuffle files. This is a no-op outside :func:`freeing_shuffle_files`."""
    if not _SHUFFLE_CLEANUP_ENABLED.get():
        return
    # Run a dummy query, since Spark's listeners hold a reference to the last query until another one runs.
    spark.range(1, numPartitions=1).collect()
    gc.collect()
    spark._jvm.System.gc()
