"""Spark session setup and shared storage utilities for jobs."""

from __future__ import annotations

import gc
import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from importlib import resources

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession

from coppice.sources import files

_TUNING_CONF = {
    # Let AQE split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods, so skip whole-stage codegen for wide checks and models.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned UTC session with the web UI disabled; ``settings`` take precedence."""
    defaults = {
        "spark.app.name": "coppice",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **_TUNING_CONF,
    }
    builder = SparkSession.builder.config(map=defaults | (settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def apply_tuning_defaults(spark: SparkSession) -> None:
    """Apply the tuning defaults to an existing session without overriding explicit settings."""
    for key, value in _TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if not checkpoint_dir and not _is_single_machine(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="coppice-"))
        return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_summary(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Run :func:`checkpoint` and compute numeric ``aggregates`` over all rows in the same pass.

    The metrics are read from the executed plan. An ``Observation`` object would make the session
    unserialisable, which breaks scoring with fitted MLlib regression models that reference it.
    """
    observation_name = f"summary_{uuid.uuid4().hex}"
    observed_df = df.observe(
        observation_name, *(column.alias(key) for key, column in aggregates.items())
    )
    checkpointed_df = checkpoint(observed_df)
    metrics = (
        observed_df._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    return checkpointed_df, Row(
        **{key: metrics.get(index) for index, key in enumerate(aggregates)}
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so tasks can import it regardless of launch directory."""
    sc = spark.sparkContext
    with _lock:
        if sc in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        path = new_scratch_path(spark, "coppice") + ".zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _contexts_with_package.add(sc)


def _add_sources(archive: zipfile.ZipFile, directory, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


@cache
def settle_worker() -> None:
    """Reduce per-task GC overhead. Call this inside tasks when running many short jobs.

    A Python worker collects garbage after every task, which takes tens of milliseconds once pandas
    is imported. Freezing the live objects, mostly imported modules, excludes them from later runs.
    """
    gc.collect()
    gc.freeze()


def run_in_background(spark: SparkSession, action: Callable[[], object]) -> Future:
    """Start a Spark action on a background thread that inherits the caller's job group."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run a few independent Spark actions concurrently to make use of idle cores."""
    futures = [run_in_background(spark, action) for action in actions]
    for future in futures:
        future.exception()
    return [future.result() for future in futures]
