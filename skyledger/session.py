"""SparkSession factory with defaults tuned for these jobs. The jobs also run with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if this adds a shuffle before the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the shuffle partitions of small cached batches.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streaming state is retained for readings that arrive months late, so it may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A file stream would otherwise start one task per new file just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Micro-batches run the same plans, so reuse generated code and Python workers across them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Full explain output for every plan update and call-site capture for every Column slow down small jobs.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. Leave ``master`` unset under ``spark-submit``; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
