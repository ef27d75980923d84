"""Persistent tables maintained by incremental merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mirrorline.operators.catalog import build_archive_catalog
from mirrorline.operators.deliveries import (
    DELIVERY_KEY,
    get_latest_deliveries,
    number_deliveries,
    build_url_history,
)
from mirrorline.operators.inventory import upsert_downloads
from mirrorline.operators.request_log import get_latest_downloads
from mirrorline.sources.batch_table import BatchTable
from mirrorline.sources.folders import Folder
from mirrorline.sources.tables import SCHEMAS


def write_catalog(listing_pages: DataFrame, base_url: str, location: str) -> DataFrame:
    """Write a crawl's catalog to a new Parquet table and read it back, so that reports can skip XML parsing."""
    catalog = build_archive_catalog(listing_pages, base_url)
    uri = Folder.at(location).uri
    catalog.write.parquet(uri)
    return listing_pages.sparkSession.read.schema(catalog.schema).parquet(uri)


class UrlRegistry:
    """History of every URL listed by each manifest.

    A load writes its URLs first and is committed only when its list of merged deliveries is written. Loads
    can therefore arrive out of order, overlap, or be rerun after an interruption.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._deliveries = BatchTable(
            spark,
            f"{location}/deliveries",
            "manifest string, delivered_at timestamp_ntz",
        )
        self._urls = BatchTable(
            spark,
            f"{location}/urls",
            "manifest string, url string, first_seen timestamp_ntz, last_seen timestamp_ntz, n_deliveries bigint",
        )

    def _next_load(self) -> int:
        return self._deliveries.last_batch() + 1

    def merge(self, manifest_lines: DataFrame) -> None:
        """Merge a batch of complete deliveries. They repeat most known URLs, so the table is fully rewritten."""
        load_no = self._next_load()
        incoming = manifest_lines.select(*DELIVERY_KEY).distinct()
        # Unlike an anti join, exceptAll is not pushed below the distinct, where it would shuffle every line.
        new_deliveries = number_deliveries(incoming.exceptAll(self._deliveries.read()))
        if new_deliveries.isEmpty():
            return
        merged = (
            build_url_history(manifest_lines, new_deliveries)
            .unionByName(self._urls.read(before=load_no))
            .groupBy("manifest", "url")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("n_deliveries").alias("n_deliveries"),
            )
        )
        self._urls.replace(merged, load_no)
        self._deliveries.add(new_deliveries, load_no)

    def read(self) -> DataFrame:
        """Return the registry, with ``is_current`` set if the URL is in the manifest's latest delivery."""
        urls = self._urls.read(before=self._next_load())
        latest = get_latest_deliveries(self._deliveries.read())
        return urls.join(latest, "manifest").selectExpr(
            *urls.columns, "last_seen = delivered_at AS is_current"
        )


class StoredInventory:
    """Table of the mirror's files, updated incrementally from the request log so the folder is scanned only once."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._files = BatchTable(
            spark, location, f"{SCHEMAS['mirror_files']}, action string"
        )

    def _replace(self, df: DataFrame) -> None:
        self._files.replace(df, self._files.last_batch() + 1)

    def load(self, mirror_files: DataFrame) -> None:
        """Overwrite the inventory with the result of a scan."""
        self._replace(mirror_files.withColumn("action", lit("inserted")))

    def merge(self, fetch_log: DataFrame) -> DataFrame:
        """Upsert new downloads from the fetch log and return every row with the ``action`` applied to it."""
        self._replace(upsert_downloads(self.read(), get_latest_downloads(fetch_log)))
        return self._files.read()

    def read(self) -> DataFrame:
        """Return ``path, size, modified_at`` for every file."""
        return self._files.read().drop("action")
