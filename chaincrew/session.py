"""Spark session setup tuned for these jobs. Results are the same with any other session."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One school can be a third of a feed, so splitting skewed join partitions is worth a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries accept arbitrarily late data, so their state must not be limited by heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The tables are wide, so planning is slow if every column records its Python call site, every
    # stage renders a full plan, and generated code is evicted before the next product reuses it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds session-scoped artifacts. With isolation, every stream and cloned session would
    # still get new Python workers and a class loader that recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("chaincrew").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session on the same executors, with config overrides isolated from other jobs."""
    cloned = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - cloned.conf.getAll.items():
        cloned.conf.set(key, value)
    return cloned


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently to improve executor utilization.

    Waits for all steps to finish, then raises the first failure in step order, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
