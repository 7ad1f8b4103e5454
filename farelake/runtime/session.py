"""SparkSession setup, and helpers for running jobs in a caller-owned session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    # Capturing a call site for every column expression dominates the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load has more stages than the default codegen cache holds, and streams rerun them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A task usually writes only a few month partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot join key even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
MAX_CONCURRENT_JOBS = 8
MAX_CONTROL_ROWS = 100_000

_SHARED_LOCK = Lock()
# Maps (session, *setting keys) to a reference count and the ExitStack that restores the settings.
_shared_scopes: dict[tuple, tuple[int, ExitStack]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    ``settings`` take precedence, followed by spark-submit options and installation defaults.
    """
    # Settings from spark-submit are only visible once the JVM gateway is connected.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list((settings or {}).items()))
    )
    submitted_conf = SparkConf()
    defaults = {
        key: submitted_conf.get(key, value) for key, value in DEFAULT_SETTINGS.items()
    }
    builder = SparkSession.builder.appName("farelake").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shared_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply :func:`scoped_settings` with reference counting, for concurrent callers.

    The first caller to enter applies the settings, and the last to exit restores the old values.
    """
    scope_key = (spark, *settings)
    with _SHARED_LOCK:
        ref_count, exit_stack = _shared_scopes.get(scope_key, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(scoped_settings(spark, settings))
        _shared_scopes[scope_key] = (ref_count + 1, exit_stack)
    try:
        yield
    finally:
        with _SHARED_LOCK:
            ref_count, exit_stack = _shared_scopes.pop(scope_key)
            if ref_count > 1:
                _shared_scopes[scope_key] = (ref_count - 1, exit_stack)
            else:
                exit_stack.close()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets one job start while another's last tasks finish. Every action is awaited before the
    first failure is raised, and each inherits the caller's job group so that it can be cancelled.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def collect_bounded(
    frame: DataFrame, what: str, limit: int = MAX_CONTROL_ROWS
) -> list[Row]:
    """Collect control data, such as partition names; raise if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {what}")
    return rows
