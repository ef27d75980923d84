"""Queries that run each streaming job until all files of its source table are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirrorline.queries.recording import ARCHIVE_URL, Recording
from mirrorline.sources.tables import stream_table
from mirrorline.streaming.bundles import ManifestStore
from mirrorline.streaming.listings import ArchiveQueue, ListingProgress
from mirrorline.streaming.request_log import ErrorRateMonitor, ExhaustedFetches


def stream_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream bundles and store the latest version of each manifest."""
    recording = Recording(spark, tables_dir)
    job = ManifestStore(
        spark, recording.new_folder("stream"), recording.new_folder("manifests")
    )
    return job.drain(stream_table(spark, tables_dir, "bundles"))


def stream_new_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream listing pages and queue new archives for download."""
    recording = Recording(spark, tables_dir)
    job = ArchiveQueue(
        spark, recording.new_folder("stream"), ARCHIVE_URL, recording["mirror_files"]
    )
    return job.drain(stream_table(spark, tables_dir, "listing_pages"))


def stream_listing_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream listing pages and track the pagination state of each directory."""
    job = ListingProgress(spark, Recording(spark, tables_dir).new_folder("stream"))
    return job.drain(stream_table(spark, tables_dir, "listing_pages"))


def stream_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the request log and aggregate hourly request and error counts per host."""
    job = ErrorRateMonitor(spark, Recording(spark, tables_dir).new_folder("stream"))
    return job.drain(stream_table(spark, tables_dir, "fetch_log"))


def stream_exhausted_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the request log and track the URLs that exhausted their retries in each run."""
    job = ExhaustedFetches(spark, Recording(spark, tables_dir).new_folder("stream"))
    return job.drain(stream_table(spark, tables_dir, "fetch_log"))
