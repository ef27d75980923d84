"""SparkSession builder and default configuration for mirrorline jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Speculative tasks would send duplicate requests and exceed the concurrency limit.
    "spark.speculation": "false",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A full listing page is about 200 KB, too large for the default batch size of 4,096 rows.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Streaming jobs checkpoint intermediate results in every micro-batch; clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries, so reduce the per-query overhead of plan construction and code generation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session, or return the running one. The master and ``spark.checkpoint.dir`` are the cluster's."""
    return (
        SparkSession.builder.appName("mirrorline")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
