"""Scratch storage for intermediate results that survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shortbook import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_local_scratch_lock = Lock()


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary directory, which Python deletes on exit."""
    return tempfile.TemporaryDirectory(prefix="shortbook-", ignore_cleanup_errors=True)


def _get_application_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/shortbook-{sc.applicationId}"
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    with _local_scratch_lock:
        return f"file://{_get_local_scratch_dir().name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory set by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    return f"{_scratch_scope.get() or _get_application_dir(spark)}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def _use_scratch_scope(folder: files.TemporaryFolder) -> Iterator[None]:
    token = _scratch_scope.set(folder.path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Intended for jobs that write their results elsewhere."""
    folder = files.TemporaryFolder(spark, _get_application_dir(spark))
    try:
        with _use_scratch_scope(folder):
            yield
    finally:
        folder.remove()


class IterationScratchSpace:
    """Scratch space for a loop in which each iteration reads only the previous iteration's tables."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._previous: files.TemporaryFolder | None = None

    @contextmanager
    def step(self) -> Iterator[None]:
        """Delete the previous iteration's tables once this one completes. The final iteration's tables are kept."""
        folder = files.TemporaryFolder(
            self._spark, _scratch_scope.get() or _get_application_dir(self._spark)
        )
        with _use_scratch_scope(folder):
            yield
        if self._previous:
            self._previous.remove()
        self._previous = folder


def materialize(df: DataFrame, prefix: str, **options) -> DataFrame:
    """Write `df` to a scratch table and read it back, passing `options` to the Parquet writer.

    This truncates the lineage and avoids recomputing a shared input. It also replaces Spark's size
    estimate with the actual size, so a join broadcasts the result only when it really is small.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
