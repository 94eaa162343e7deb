"""Helpers for creating a Spark session and sharing it between jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark reports average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A run generates more classes than the default codegen cache size of 100, and reuses many.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no classes to a session. Artifact isolation would make every executor query the
    # driver for each class that generated code references, and recompile that code per session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "firstdue", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster config."""
    conf = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so small stages don't leave the cluster idle.

    Wait for all actions to finish, then return their results or raise the first error, both in
    argument order.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
