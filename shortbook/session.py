"""Spark session setup and helpers for running independent jobs concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cached_property
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One holder or security can dominate a feed, so always split skewed join partitions.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Repeated names and ISINs compress well, so file size underestimates the memory a broadcast needs.
    "spark.sql.sources.fileCompressionFactor": "8",
    # One open writer per month lets a task write its partition of a daily panel without sorting it.
    MAX_FILE_WRITERS_KEY: "32",
    # Avoid one listing task per new streaming file, as each task result is far larger than the file entry.
    LISTING_PARALLELISM_KEY: "32",
    # Keep streaming state on disk instead of the heap, since no watermark evicts it.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A load compiles several hundred stages, and a stream reuses the generated code after every restart.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Rendering query plans and capturing call sites adds significant overhead to short jobs.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_override_counts: Counter[tuple[str, str]] = Counter()
_conf_override_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("shortbook").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def recommended(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily apply the `RECOMMENDED_SETTINGS` value for `setting` if the session has not set it.

    Use this for settings that have no per-read or per-write option. Overrides are reference-counted,
    so the session keeps the value until the last overlapping context exits.
    """
    override_key = spark._jsparkSession.sessionUUID(), setting
    with _conf_override_lock:
        should_override = (
            override_key in _conf_override_counts
            or spark.conf.get(setting, None) is None
        )
        if should_override:
            spark.conf.set(setting, RECOMMENDED_SETTINGS[setting])
            _conf_override_counts[override_key] += 1
    try:
        yield
    finally:
        with _conf_override_lock:
            if should_override:
                _conf_override_counts[override_key] -= 1
                if not _conf_override_counts[override_key]:
                    del _conf_override_counts[override_key]
                    spark.conf.unset(setting)


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent Spark actions concurrently so that their short stages can use idle executor slots.

    Results are returned in the order of `jobs`. Exceptions propagate only after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property for `run_concurrently` jobs. The first caller computes it while others block."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
