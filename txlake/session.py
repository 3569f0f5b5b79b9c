"""Spark session setup for the CLI and tests. Jobs can run on any session passed to them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing a Python call site for every column expression dominates planning time in short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads reuse the same plans across runs, and need more than the default 100 codegen cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master set by spark-submit, or in local mode with ``local_cores`` threads."""
    builder = SparkSession.builder.appName("txlake").config(map=_SETTINGS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]").config(
                "spark.sql.shuffle.partitions", str(local_cores)
            )
            # Listing a local folder is faster than scheduling a task to do it.
            .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "4096")
            # With artifact isolation, every class lookup in generated code goes to the driver first.
            .config("spark.sql.artifact.isolation.enabled", "false")
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
