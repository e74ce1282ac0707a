"""Materialization and caching of reused intermediate results, tolerant of executor loss."""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tagtide.session import is_local
from tagtide.storage.files import UniqueDirectory


class Workspace:
    """A context manager that stores a computation's intermediate tables and deletes them on exit.

    Tables are written to ``spark.checkpoint.dir`` as Parquet, so downstream steps benefit from
    column pruning and Spark chooses join strategies based on actual table sizes.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, UniqueDirectory] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and truncate their lineage."""
        spark = rows.sparkSession
        scratch_dir = UniqueDirectory(spark, _shared_folder(spark), "rows")
        rows.write.parquet(scratch_dir.path)
        saved_df = spark.read.schema(rows.schema).parquet(scratch_dir.path)
        self._folders[saved_df] = scratch_dir
        return saved_df

    def save_measured(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Save ``rows`` and compute the aggregate ``metric`` in the same pass."""
        observation = Observation()
        saved_df = self.save(rows.observe(observation, metric.alias("measure")))
        return saved_df, observation.get["measure"]

    def release(self, *tables: DataFrame) -> None:
        """Delete tables that are no longer needed, ignoring any not saved by this workspace."""
        for table in tables:
            if scratch_dir := self._folders.pop(table, None):
                scratch_dir.remove()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used yet."""
    return UniqueDirectory(spark, _shared_folder(spark), purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` without cleanup, for when a returned DataFrame depends on them."""
    return Workspace().save(rows)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute the aggregate ``metric`` in the same pass."""
    return Workspace().save_measured(rows, metric)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    This leaves no files behind, so it suits work that is repeated for every micro-batch.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_get_local_temp_dir().name}"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Stands in for an unset ``spark.checkpoint.dir`` on a local master, until Python exits."""
    return tempfile.TemporaryDirectory(prefix="tagtide-", ignore_cleanup_errors=True)
