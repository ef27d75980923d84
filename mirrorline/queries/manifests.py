"""Queries for manifest deliveries and bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour

from mirrorline.operators import bundles, deliveries, sketches
from mirrorline.plans import manifests as jobs
from mirrorline.plans.records import UrlRegistry
from mirrorline.queries.recording import ARCHIVE_URL, Recording
from mirrorline.sources import manifests as manifest_files
from mirrorline.sources.bundles import Bundles
from mirrorline.sources.lines import count_urls


def _split_into_half_day_loads(manifest_lines: DataFrame) -> list[DataFrame]:
    """Split deliveries into AM and PM batches to simulate a job that runs at noon and at midnight."""
    is_morning = hour("delivered_at") < 12
    return [manifest_lines.filter(is_morning), manifest_lines.filter(~is_morning)]


def write_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest deliveries as normalized text files, then read back each file's URL count and digest."""
    recording = Recording(spark, tables_dir)
    output_dir = recording.new_folder("manifests")
    lines = recording["manifest_lines"]
    latest = deliveries.get_latest_deliveries(lines)
    manifest_files.write_manifests(
        deliveries.get_delivered_urls(lines, latest), output_dir, latest
    )
    return manifest_files.ManifestFolder(spark, output_dir, suffix="").describe()


def bundle_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write deliveries to daily bundles, AM batch first, then read them back and summarize their members."""
    recording = Recording(spark, tables_dir)
    output_dir = recording.new_folder("bundles")
    for batch in _split_into_half_day_loads(recording["manifest_lines"]):
        jobs.bundle_deliveries(batch, output_dir)
    return Bundles.from_files(spark, output_dir).describe()


def audit_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each bundle's integrity and whether it still contains a current manifest."""
    return bundles.audit_bundles(
        Bundles.from_table(Recording(spark, tables_dir)["bundles"]).members(count_urls)
    )


def validate_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mirror path and validation result for each delivered URL. Unsafe lines are quarantined."""
    recording = Recording(spark, tables_dir)
    urls = deliveries.parse_url_lines(recording["manifest_lines"])
    recording.new_log("validate").quarantine(
        "unsafe_lines", deliveries.unsafe_lines(urls)
    )
    return deliveries.validate_urls(urls, ARCHIVE_URL)


def dedupe_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the latest deliveries with URLs deduplicated within and across manifests."""
    recording = Recording(spark, tables_dir)
    lines = recording["manifest_lines"]
    latest = deliveries.get_latest_deliveries(lines)
    urls = deliveries.get_delivered_urls(lines, latest)
    return jobs.write_without_repeats(urls, latest, recording.new_folder("manifests"))


def manifest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the URLs that each delivery added to or removed from its manifest."""
    return deliveries.compute_manifest_changes(
        Recording(spark, tables_dir)["manifest_lines"]
    )


def manifest_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of manifests whose latest deliveries share URLs."""
    return deliveries.compute_manifest_overlap(
        deliveries.get_current_urls(Recording(spark, tables_dir)["manifest_lines"])
    )


def upsert_url_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all deliveries, batch by batch, into a persistent registry of every URL ever listed in a manifest."""
    recording = Recording(spark, tables_dir)
    registry = UrlRegistry(spark, recording.new_folder("registry"))
    for batch in _split_into_half_day_loads(recording["manifest_lines"]):
        registry.merge(batch)
    return registry.read()


def approx_distinct_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate distinct URL counts per manifest, per day and overall."""
    return sketches.approx_distinct_urls(
        deliveries.parse_url_lines(Recording(spark, tables_dir)["manifest_lines"])
    )
