"""Recommended Spark settings for running these jobs on a large cluster. The jobs also run without them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide skew from adaptive query execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch or monthly close overflows the default 100-entry codegen cache, evicting classes before reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state holds one row per subscription indefinitely, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings and any overrides."""
    conf = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("tallylake").config(map=conf).getOrCreate()
