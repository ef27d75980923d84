"""Replay a site, download host and mirror from a directory of recorded tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mirrorline.execution import new_storage_path, get_min_partitions
from mirrorline.operators.catalog import build_archive_catalog
from mirrorline.operators.request_log import deduplicate_requests
from mirrorline.sources.hosts import FetchPolicy, RecordedHost
from mirrorline.sources.mirror import Mirror
from mirrorline.sources.run_log import RunLog
from mirrorline.sources.sites import RecordedSite
from mirrorline.sources.tables import read_listing_pages, read_table

# Base URL and crawl date of the recorded archive.
ARCHIVE_URL = "https://archive.example"
CRAWL_DATE = date(2024, 7, 10)


@dataclass(frozen=True)
class Recording:
    """Accessor for a directory of recorded tables. Read a table by name with ``recording["specs"]``."""

    spark: SparkSession
    tables_dir: str

    def __getitem__(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, table_name)

    def listing_pages(self) -> DataFrame:
        """Read the crawled listing pages, partitioned for parsing."""
        return read_listing_pages(self.spark, self.tables_dir)

    def site(self) -> RecordedSite:
        """Return a site that replays the crawled directory listings."""
        return RecordedSite(ARCHIVE_URL, self["landing_pages"], self.listing_pages())

    def catalog(self) -> DataFrame:
        """Build the catalog of all listed archives."""
        return build_archive_catalog(self.listing_pages(), ARCHIVE_URL)

    def requests(self) -> DataFrame:
        """Return the deduplicated request log."""
        return deduplicate_requests(self["fetch_log"])

    def host(self) -> RecordedHost:
        """Return a download host that replays the recorded objects and faults."""
        return RecordedHost(self["remote_objects"], self["remote_faults"])

    def policy(self) -> FetchPolicy:
        """Return a fetch policy with the default attempt limit and no backoff.

        A replay puts no load on a server, so the concurrency limit scales with the cluster.
        """
        return FetchPolicy(
            max_concurrency=get_min_partitions(self.spark),
            backoff_seconds=0,
            wave_length=None,
        )

    def new_folder(self, purpose: str) -> str:
        """Return an unused output directory path."""
        return new_storage_path(self.spark, purpose)

    def new_mirror(self) -> Mirror:
        """Create a mirror seeded with the recorded file inventory that writes downloads to a new directory."""
        return Mirror(self.new_folder("mirror"), inventory=self["mirror_files"])

    def new_log(self, job_name: str) -> RunLog:
        """Create an empty run log whose run ID combines ``job_name`` and the crawl date."""
        return RunLog(self.new_folder("log"), f"{job_name}-{CRAWL_DATE:%Y%m%d}")
