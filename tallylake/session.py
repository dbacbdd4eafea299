"""SparkSession creation and execution helpers shared by the jobs."""

import logging
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

# Defaults for sessions that the library starts. Results do not depend on them.
DEFAULT_SETTINGS = {
    "spark.app.name": "tallylake",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a SparkSession, or return the active one."""
    return SparkSession.builder.config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    ).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any config keys that are not set on the session."""
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is preserved, so lost cache blocks are recomputed.

    The cache is materialised eagerly, so concurrent actions reuse it and are planned with accurate size statistics.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently. Wait for all of them to finish before raising any failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def run_with_retries(
    action: Callable[[], Any], on: type[Exception], attempts: int = 3
) -> Any:
    """Try an idempotent action up to ``attempts`` times, raising the last error if none succeeds."""
    for attempt in range(1, attempts):
        try:
            return action()
        except on as error:
            # Log only the exception type, because Spark error messages can contain field values.
            logger.warning(
                "attempt %d of %d failed with %s",
                attempt,
                attempts,
                type(error).__name__,
            )
    return action()
