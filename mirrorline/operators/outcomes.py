"""Aggregations over sync outcomes.

The outcome schema is ``url, status, attempts, size, digest, error``. Already mirrored URLs have no outcome row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

SKIPPED = "skipped"
DOWNLOADED = "downloaded"
FAILED = "failed"
UNSAFE_PATH_ERROR = "unsafe path"

# Pipeline stages that can record a failure.
LISTING, DOWNLOAD = "listing", "download"

SYNC_TOTAL_COLUMNS = [
    "n_urls",
    "n_skipped",
    "n_downloaded",
    "n_failed",
    "bytes_downloaded",
]


def with_outcomes(urls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left join outcomes on ``url``. Unmatched URLs default to skipped with zero attempts."""
    return urls.join(outcomes, "url", "left").fillna({"status": SKIPPED, "attempts": 0})


def get_failed_urls(outcomes: DataFrame) -> DataFrame:
    """Return ``url, attempts, error`` for failed outcomes."""
    return outcomes.filter(col("status") == FAILED).select("url", "attempts", "error")


def failed_lines(urls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return ``url, manifest, attempts, error`` for each failed URL, once per manifest that lists it."""
    lines = urls.select("manifest", "url").join(get_failed_urls(outcomes), "url")
    # A plain distinct would reuse the join's partitioning, preventing Spark from splitting a skewed URL partition.
    return lines.selectExpr("struct(*) AS line").distinct().select("line.*")


def count_lines_by_outcome(urls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count ``n_lines`` per manifest and outcome. A manifest's skipped lines share one row with a null ``url``."""
    lines = with_outcomes(urls.select("manifest", "url"), outcomes)
    url = when(col("status") != SKIPPED, col("url")).alias("url")
    return lines.groupBy("manifest", url, "status", "attempts", "size", "error").agg(
        count("*").alias("n_lines")
    )


def compute_manifest_status(manifests: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Add line counts by status, ``bytes_downloaded`` and ``complete`` to each manifest.

    Duplicate lines are included in the counts but not in the bytes. A manifest with no URLs is complete.
    """
    totals = line_counts.groupBy("manifest").agg(
        F.sum("n_lines").alias("n_urls"),
        *(
            expr(f"sum(if(status = '{name}', n_lines, 0)) AS n_{name}")
            for name in (SKIPPED, DOWNLOADED, FAILED)
        ),
        F.sum("size").alias("bytes_downloaded"),
    )
    return (
        manifests.join(totals, "manifest", "left")
        .fillna(0, SYNC_TOTAL_COLUMNS)
        .selectExpr("*", "n_failed = 0 AS complete")
    )


def filter_download_failures(failures: DataFrame) -> DataFrame:
    """Return the failures recorded in the download stage."""
    return failures.filter(col("stage") == DOWNLOAD)


def with_retired_flag(status: DataFrame, failures: DataFrame) -> DataFrame:
    """Add ``retired``, true if the manifest is complete and has never had a recorded download failure."""
    blocked = (
        filter_download_failures(failures)
        .selectExpr("manifest", "true AS blocked")
        .distinct()
    )
    retired_expr = "complete AND blocked IS NULL AS retired"
    return status.join(blocked, "manifest", "left").selectExpr(
        *status.columns, retired_expr
    )
