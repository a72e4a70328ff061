"""SparkSession setup for the CLI, and helpers for running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results, so jobs can also run in an externally created session.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Id columns compress so well that the 1 MB default would leave most cores idle on a small load.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A refresh or a stream repeats a few hundred small plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # By default, partition discovery launches one task per daily partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("silverpay").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides that are isolated from concurrent jobs."""
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in {**inherited_conf, **overrides}.items():
        session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so small jobs can use the cores a large one leaves idle.

    Every job runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
