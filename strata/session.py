"""Spark session settings the warehouse jobs are designed around.

The jobs never change session settings themselves. These are the settings to
run them with on a cluster; `build_session` applies them for local use.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions (one reseller holds a large share of all order lines),
    # and turn sort-merge joins into broadcast joins when a side is measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Static broadcast only for sides whose estimated size is under 32 MB.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Streams keep their state on local disk and in the checkpoint folder, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
    # Batch jobs need no web UI; event logs give stage and task times instead.
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "strata", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sizing_conf(input_bytes: int, partition_bytes: int = 256 * 1024**2, max_partitions: int = 200_000) -> dict[str, str]:
    """Shuffle and scan sizing for jobs over `input_bytes` of raw Parquet.

    Each shuffle starts with enough partitions for about `partition_bytes`
    of input each, so no partition outgrows executor memory on the largest
    shuffle (the order-line join and aggregate); adaptive execution then
    merges the small ones. At 100 TB this gives the capped 200,000 partitions
    (about 0.5 GB each before column pruning and partial aggregation).
    """
    n = max(8, min(max_partitions, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }
