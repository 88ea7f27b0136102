"""Spark session configuration and concurrent job submission."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from datetime import datetime
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from reelwright.functions.times import as_utc

# Required for correctness. JSON allows duplicate keys, which Spark rejects by default.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
# These only affect performance.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split join partitions skewed by very popular movies, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Longer jobs generate several hundred classes and reuse many of them across steps.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the required and recommended settings."""
    builder = SparkSession.builder.appName("reelwright")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {}), **REQUIRED_SETTINGS}
    ).getOrCreate()


def apply_required_settings(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session. They must remain enabled afterwards."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            elif value != settings[name]:
                spark.conf.set(name, value)


class _RefCountedContext:
    """State for a reference-counted context that stays open while any thread is using it."""

    def __init__(self) -> None:
        self.lock = threading.Lock()
        self.context = ExitStack()
        self.n_threads = 0


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in this context finishes, instead of waiting for garbage collection."""
    state = vars(spark).setdefault("_freeing_shuffles", _RefCountedContext())
    with state.lock:
        if not state.n_threads:
            state.context.enter_context(with_settings(spark, SHUFFLE_CLEANUP_SETTINGS))
        state.n_threads += 1
    try:
        yield
    finally:
        with state.lock:
            state.n_threads -= 1
            if not state.n_threads:
                state.context.close()


def get_configured_time(
    spark: SparkSession, setting: str, default: datetime
) -> datetime:
    """Return the ISO timestamp in ``spark.reelwright.<setting>``, or ``default`` if unset, as a UTC datetime."""
    return as_utc(spark.conf.get(f"spark.reelwright.{setting}", None) or default)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent steps concurrently, at most ``at_once`` at a time if set, and return their results in order."""
    with ThreadPoolExecutor(max_workers=at_once or max(1, len(steps))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
