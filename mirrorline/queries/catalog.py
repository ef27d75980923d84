"""Queries over the catalog of published archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirrorline.operators import catalog, checksums, coverage, models
from mirrorline.plans.records import write_catalog
from mirrorline.queries.recording import ARCHIVE_URL, Recording


def archive_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalog of all listed archives, with their size, modification time, symbol and period."""
    recording = Recording(spark, tables_dir)
    return write_catalog(
        recording.listing_pages(), ARCHIVE_URL, recording.new_folder("catalog")
    )


def calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find missing days and months within the date range of each directory's archives."""
    return catalog.find_calendar_gaps(Recording(spark, tables_dir).catalog())


def symbol_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the date range of each symbol's daily archives, to identify new, delisted and stalled symbols."""
    return catalog.compute_symbol_lifetimes(Recording(spark, tables_dir).catalog())


def unusual_archive_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find archives whose size is far from their directory's median. These outliers are likely bad uploads."""
    return catalog.find_size_outliers(Recording(spark, tables_dir).catalog())


def publication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the lag between the end of a period and its archive's publication, to help schedule crawls."""
    return catalog.compute_publication_lag(Recording(spark, tables_dir).catalog())


def unselected_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find listed symbols that no spec selects, with the archive count and bytes needed to mirror them."""
    recording = Recording(spark, tables_dir)
    return coverage.find_unselected_symbols(recording.catalog(), recording["specs"])


def verify_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verify each remote archive against its checksum sidecar file."""
    return checksums.verify_checksums(Recording(spark, tables_dir)["remote_objects"])


def forecast_archive_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the size of each directory's latest archive from its earlier archives."""
    return models.backtest_size_forecast(Recording(spark, tables_dir).catalog())
