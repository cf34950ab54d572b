"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from factlake.errors import ConfigurationError
from factlake.runtime.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_application_folders_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ConfigurationError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss and gives the optimizer an accurate size.
    """
    return _materialize_at(rows, new_scratch_path(rows.sparkSession, "stage"))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observed, observation = _attach_observation(rows, metrics)
    return materialize(observed), observation.get


class RollingCheckpoint:
    """A checkpoint for iterative jobs. Materializing a new result deletes the previous one."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        folder = ManagedFolder(spark, _get_application_folder(spark), "pass")
        try:
            return _materialize_at(rows, f"{folder.qualified()}/rows")
        finally:
            self.release()
            self._folder = folder

    def store_measuring(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        observed, observation = _attach_observation(rows, metrics)
        return self.store(observed), observation.get

    def release(self) -> None:
        """Delete the current checkpoint, if any."""
        if self._folder:
            self._folder.remove()
            self._folder = None


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so long-running streams do not accumulate files."""
    checkpoint = RollingCheckpoint()
    try:
        yield checkpoint.store(rows)
    finally:
        checkpoint.release()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost cache blocks are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    with _application_folders_lock:
        if shared_folder not in _application_folders:
            folder = ManagedFolder(spark, shared_folder, "factlake")
            folder.remove_at_exit()
            _application_folders[shared_folder] = folder.qualified()
        return _application_folders[shared_folder]


def _attach_observation(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation


def _materialize_at(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
