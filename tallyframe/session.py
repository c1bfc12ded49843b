"""SparkSession builder with the recommended configuration for this library."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Narrow rows compress so well that the default of 1 MB would leave most cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value set by the launcher."""
    conf = {**SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("tallyframe").config(map=conf)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
