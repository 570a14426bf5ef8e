"""SparkSession configuration for these jobs. The library also works with any existing session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their generated code. These two settings let Spark compile it once and reuse it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

SQL_DEFAULTS = {
    # Let AQE use a shuffled hash join instead of a sort-merge join when the build side's partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming deduplication keeps every id in state, which is too much for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    app_name: str = "orderloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration override ``SQL_DEFAULTS``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
