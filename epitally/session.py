"""Helpers for creating Spark sessions and running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation costs more than query planning for a wide cohort.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 4


def start_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``cores`` is given and on the ``spark-submit`` master otherwise.

    The library works with any session; this one only adds convenient defaults.
    """
    builder = SparkSession.builder.appName("epitally")
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, defaults: Mapping[str, object]) -> SparkSession:
    """Return a new session with the config of ``spark``, plus ``defaults`` for unset keys. ``spark`` is unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            # Configs that cannot be set per session are application-wide, so both sessions already share them.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions in a bounded thread pool and return their results in order.

    This lets small side outputs use idle cores instead of queuing. A failure is raised only after every action has
    completed or failed.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
