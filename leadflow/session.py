"""Create and configure Spark sessions with the settings the library requires."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from leadflow.storage import RunFolder

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

REQUIRED_SETTINGS = {
    # Allow duplicate keys in JSON objects; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default type, this one supports predicate pushdown on timestamp columns.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Speculative tasks would duplicate billable model calls.
    "spark.speculation": "false",
    # Agents checkpoint every micro-batch; let Spark delete the files once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Chained agents generate more classes than the default cache holds, which would force recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()
_override_lock = ContextVar("overriding", default=threading.RLock())


def build_session(
    app_name: str = "leadflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the library's defaults; ``settings`` override them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return prepare(builder.getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the required runtime settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings. The block holds a lock, so keep it short."""
    with _override_lock.get():
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        # Concurrent actions started inside the block share a new lock; waiting on the outer lock would deadlock.
        reset_token = _override_lock.set(threading.RLock())
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            _override_lock.reset(reset_token)
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    first_action, *remaining_actions = actions
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in remaining_actions
        ]
        return [first_action(), *[future.result() for future in futures]]


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    When ``spark.sql.artifact.isolation.enabled`` is true, sessions do not share added files,
    and the package must be installed on the executors instead.
    """
    package_dir = Path(__file__).parent
    with _ship_lock:
        # A package loaded from an archive was already distributed via --py-files.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_location = RunFolder(spark, "code") / f"{package_dir.name}-modules.zip"
        zip_location.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.path)
        _shipped_contexts.add(spark.sparkContext)
