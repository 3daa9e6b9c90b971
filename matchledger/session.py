"""Create a Spark session and run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only: every job produces the same rows with Spark's default configuration.
SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints so they don't accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One build compiles several hundred stages, exceeding the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("matchledger").config(map=SPARK_CONFIG)
    builder = builder.config(map=dict(config_overrides or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
