"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.files import TemporaryFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@functools.cache
def _application_folders(context: SparkContext) -> dict[str, str]:
    """Return scratch paths by shared directory, cached per context because each micro-batch has its own session."""
    return {}


def application_path(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage, which is deleted on exit."""
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir is None:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.gettempdir()
    app_dirs = _application_folders(spark.sparkContext)
    if shared_dir not in app_dirs:
        folder = TemporaryFolder(spark, shared_dir, "farehouse")
        folder.remove_at_exit()
        app_dirs.setdefault(shared_dir, folder.path)
    return app_dirs[shared_dir]


def _current_folder(spark: SparkSession) -> str:
    return _scope.get() or application_path(spark)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the innermost `scratch_scope`, or else the application, exits."""
    return f"{_current_folder(spark)}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data written in this scope on exit. Use for jobs that persist their results elsewhere."""
    folder = TemporaryFolder(spark, _current_folder(spark), "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _read_materialized(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    Unlike caching, this truncates the lineage and survives executor loss. Downstream plans also
    get accurate size statistics and column pruning.
    """
    return _read_materialized(df, scratch_path(df.sparkSession))


class IterationCheckpoint:
    """A checkpoint that retains only the latest iteration, tied to the scratch scope in which it was created."""

    def __init__(self) -> None:
        self._scope = _scope.get()
        self._latest: TemporaryFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, then delete the previous checkpoint, which `df` may depend on."""
        folder = TemporaryFolder(
            df.sparkSession, self._scope or application_path(df.sparkSession), "step"
        )
        materialized_df = _read_materialized(df, folder.path_of("rows"))
        self.close()
        self._latest = folder
        return materialized_df

    def close(self) -> None:
        """Delete the latest checkpoint, if any."""
        if self._latest:
            self._latest.remove()
            self._latest = None
