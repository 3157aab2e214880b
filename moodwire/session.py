"""Spark session setup and helpers for running Spark actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column takes as long as running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With the default of 100, concurrent streams recompile their generated code on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Large enough to broadcast a vocabulary of about a million terms.
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    # Running totals hold one state row per distinct word, which is too many for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_dropping = Counter()
_before_dropping = {}
_dropping_lock = Lock()


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with SQL defaults tuned for these jobs. Explicit configuration takes precedence.

    The defaults only affect performance and memory usage. The library returns the same results in any session.
    """
    builder = SparkSession.builder.appName("moodwire").config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    context_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONF.items():
        if key not in (conf or {}) and not context_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action within the context. Contexts may overlap across threads."""
    with _dropping_lock:
        _before_dropping.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        _dropping[spark] += 1
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _dropping_lock:
            _dropping[spark] -= 1
            if not _dropping[spark]:
                del _dropping[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, _before_dropping.pop(spark))
