"""Working space in the cluster's shared folder, `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. That cuts their lineage, survives the loss of
any executor, and gives later steps column pruning and true sizes to plan with.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from firstdue.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _create_local_temp_folder()


@cache
def _create_local_temp_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="firstdue-")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return files.join(shared_folder(spark), f"firstdue-{purpose}-{uuid.uuid4().hex}")


class ScratchFolder:
    """A temporary directory that is deleted on release, scope exit or application exit.

    Attributes:
        before_release: Cleanup callbacks to run when the directory is released.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.before_release: list[Callable[[], object]] = []
        self.path = new_scratch_path(spark, "scratch")
        self._file_system, self._location = files.resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        if (scope := _scope.get()) is not None:
            scope.append(self)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release()

    def store(self, df: DataFrame) -> DataFrame:
        """Append `df` to the directory as Parquet and read the directory back."""
        df.write.mode("append").parquet(self.path)
        return df.sparkSession.read.schema(df.schema).parquet(self.path)

    def release(self) -> None:
        """Delete the directory, invalidating any DataFrames read from it."""
        while self.before_release:
            self.before_release.pop()()
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release every `ScratchFolder` created inside the block.

    Results that must outlive the block should be stored in a `ScratchFolder` created before it.
    """
    folders: list[ScratchFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.release()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to scratch storage so it can be reused without recomputation."""
    return ScratchFolder(df.sparkSession).store(df)
