"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Condensed rows are few but expensive to process, so even small shuffles should be spread across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Reuse generated classes across batches. An index load generates more classes than the default codegen cache
    # holds, and AQE assigns them different IDs on each run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Streaming queries keep state for every file in the fleet, which the default provider would hold on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # AQE regenerates the full plan description after every stage, even with the Spark UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The default settings do not affect results, so any other session also works."""
    builder = SparkSession.builder.appName("fleetgauge").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
