"""Streaming jobs that process ``listing_pages`` rows while a crawl is still running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirrorline.execution import materialize, materialize_table
from mirrorline.functions.urls import mirror_path, object_url, parent_directory
from mirrorline.operators.cursors import follow_cursors, summarize_listings
from mirrorline.operators.inventory import get_mirrored_paths
from mirrorline.operators.listings import PAGE_KEY, parse_listings
from mirrorline.streaming.job import StreamJob


class ArchiveQueue(StreamJob):
    """Enqueues each listed archive once, unless it is already mirrored.

    Keys are deduplicated in streaming state, so batches never scan the queue for duplicates. Mirrored
    paths are snapshotted once, on the first batch, and bucketed by directory. Each batch reads only
    the buckets for its own directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        base_url: str,
        mirror_files: DataFrame,
    ) -> None:
        super().__init__(spark, checkpoint)
        self._base_url = base_url
        self._mirror_files = mirror_files
        self._held = self.table(
            "held", "path string, directory string", bucket_by="directory"
        )
        self._queue = self.table("queue", "url string, path string")
        self._unreadable = self.table(
            "unreadable_pages", "prefix string, marker string, xml string, error string"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Emit unreadable pages as rows with a null key, so a single parse feeds both tables.
        page_columns = [*PAGE_KEY, "xml", "error"]
        return (
            parse_listings(stream_df)
            .selectExpr(
                "objects.Key AS keys",
                *(f"if(readable, NULL, {name}) AS {name}" for name in page_columns),
            )
            .selectExpr("explode_outer(keys) AS key", *page_columns)
            .dropDuplicates(["key", *PAGE_KEY])
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        url = object_url(self._base_url, "key")
        archives_df = batch_df.filter("key IS NOT NULL").select(
            url.alias("url"), mirror_path(url).alias("path")
        )
        archives_df = materialize_table(
            archives_df.withColumn("directory", parent_directory("path"))
        )
        if self._held.last_batch() < 0:
            self._held.replace(
                get_mirrored_paths(self._mirror_files).withColumn(
                    "directory", parent_directory("path")
                ),
                0,
            )
        mirrored_df = self._held.read_near(archives_df).join(
            archives_df, "path", "left_semi"
        )
        self._queue.add(
            archives_df.join(mirrored_df.hint("merge"), "path", "left_anti"), batch_id
        )
        self._unreadable.add(batch_df.filter("prefix IS NOT NULL"), batch_id)

    def result(self) -> DataFrame:
        """Return the queued archives as ``url, path``."""
        return self._queue.read()

    def quarantined(self) -> DataFrame:
        """Return the unreadable pages with their raw text."""
        return self._unreadable.read()


class ListingProgress(StreamJob):
    """Tracks pagination progress for each directory listing. Pages may arrive out of order.

    Page links are stored as rows rather than one state value per directory, so a listing can be
    arbitrarily long. Each batch rereads and traverses only the directories it has pages for.
    """

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        super().__init__(spark, checkpoint)
        self._links = self.table(
            "links",
            "prefix string, marker string, readable boolean, is_truncated boolean, next_cursor string, n_entries int",
            bucket_by="prefix",
        )
        self._progress = self.table(
            "progress",
            "prefix string, state string, pages_read int, pages_unreached int, n_keys bigint",
            ["prefix"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        link_columns = [*PAGE_KEY, "readable", "is_truncated", "next_cursor"]
        return parse_listings(stream_df).selectExpr(
            *link_columns, "coalesce(n_keys, 0) AS n_entries"
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._links.add(batch_df, batch_id)
        incoming_df = self._links.read_batch(batch_id)
        prefixes_df = incoming_df.select("prefix").distinct()
        existing_df = self._links.read_near(prefixes_df, before=batch_id).join(
            prefixes_df, "prefix", "left_semi"
        )
        listings_df = summarize_listings(
            follow_cursors(materialize(incoming_df.unionByName(existing_df)))
        )
        progress_df = listings_df.replace(
            "missing", "waiting", "state"
        ).withColumnRenamed("n_entries", "n_keys")
        self._progress.add(progress_df, batch_id)

    def result(self) -> DataFrame:
        """Return ``prefix, state, pages_read, pages_unreached, n_keys``; state is ``waiting`` if a page is missing."""
        return self._progress.read()
