"""Build a SparkSession with the recommended configuration for these jobs.

Results do not depend on this configuration: the jobs run on any session, in any time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows are narrow in the last shuffle and get wide after it, so even small partitions are worth a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Spark regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Wide plans generate more classes than the default codegen cache holds, and streams reuse them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("cartwheel")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()
