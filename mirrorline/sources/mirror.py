"""Mirror storage: a shared folder that stores each archive under its URL path."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from mirrorline.execution import get_file_stats, map_partitions, repartition_by_workload
from mirrorline.functions.urls import (
    is_normalized_path,
    is_safe_path,
    mirror_path,
    object_path,
    parent_directory,
)
from mirrorline.operators.inventory import not_held
from mirrorline.operators.outcomes import DOWNLOADED, FAILED, UNSAFE_PATH_ERROR
from mirrorline.sources.fetching import fetch_with_retries, measure, run_requests
from mirrorline.sources.folders import Folder, Staging, list_files, describe_path_error
from mirrorline.sources.hosts import DOWNLOAD_POLICY, HTTP, FetchPolicy, Get, Host

OUTCOME_SCHEMA = (
    "url string, status string, attempts int, size bigint, digest string, error string"
)


def _with_safe_path(urls: DataFrame) -> DataFrame:
    """Select ``url`` and its mirror ``path``, which is null if it would escape the mirror root."""
    path = mirror_path("url")
    return urls.select("url", when(is_safe_path(path), path).alias("path"))


@dataclass(frozen=True)
class Mirror:
    """A mirror folder.

    An object is considered present if its file or ``.done`` marker exists, regardless of size.
    ``inventory`` is an optional table of paths known to exist. These are treated as present without
    checking the folder, which avoids lookups and also covers files moved to other storage.
    """

    location: str
    inventory: DataFrame | None = None

    def scan(self, spark: SparkSession) -> DataFrame:
        """Scan the folder and return a fresh inventory of ``path, size, modified_at``."""
        return list_files(spark, self.location)

    def missing(self, urls: DataFrame) -> DataFrame:
        """Return each distinct ``url`` not in the mirror. Paths must match exactly; unsafe paths are always missing.

        Executors list only the directories of paths not found in the inventory, once each, so file system
        calls do not scale with the URL count or the size of the mirror. Materialize the result before
        downloading, which would otherwise change it.
        """
        folder = Folder.at(self.location)
        path = col("path")

        def list_directories(rows: Iterator[dict]) -> Iterator[dict]:
            for row in rows:
                yield from (
                    {"path": row["parent"] + name}
                    for name in folder.file_names(row["parent"].rstrip("/"))
                )

        missing_df = (
            urls.select("url").distinct().withColumn("path", mirror_path("url"))
        )
        if self.inventory is not None:
            missing_df = not_held(
                missing_df, self.inventory.filter(is_safe_path(object_path(path)))
            )
        if folder.exists():
            parent = (
                when(is_normalized_path(path), parent_directory(path))
                .otherwise("")
                .alias("parent")
            )
            files = map_partitions(
                repartition_by_workload(missing_df.select(parent).distinct(), "parent"),
                list_directories,
                "path string",
            )
            missing_df = not_held(
                missing_df, files.filter(is_safe_path(object_path(path)))
            )
        return missing_df.select("url")

    def download(
        self, urls: DataFrame, host: Host = HTTP, policy: FetchPolicy = DOWNLOAD_POLICY
    ) -> DataFrame:
        """Download materialized, distinct ``url`` rows, even if already present, and return their outcomes.

        Each response is streamed to a staging file and renamed on completion, so a failed or interrupted
        download leaves the target path unchanged. An unsafe path fails without sending a request.
        """
        with Staging(Folder.at(self.location)) as staging:

            def write_file(path: str, chunks: Iterator[bytes]) -> dict:
                try:
                    with staging.write_whole(path) as stream:
                        return measure(chunks, stream.write)
                except OSError as exc:
                    return {"error": describe_path_error(exc)}

            def handle_request(get: Get, request: dict) -> Iterator[dict]:
                if request["path"] is None:
                    result = {"attempts": 0, "error": UNSAFE_PATH_ERROR}
                else:
                    result = fetch_with_retries(
                        get,
                        request,
                        policy,
                        lambda chunks: write_file(request["path"], chunks),
                    )
                yield {
                    "url": request["url"],
                    "status": FAILED if "error" in result else DOWNLOADED,
                    **result,
                }

            return run_requests(
                _with_safe_path(urls), host, policy, handle_request, OUTCOME_SCHEMA
            )

    def file_sizes(self, urls: DataFrame) -> DataFrame:
        """Return ``url, size`` for each URL's mirrored file, with a null size if the file does not exist."""
        folder = Folder.at(self.location)

        def get_sizes(rows: Iterator[dict]) -> Iterator[dict]:
            for row in rows:
                yield {
                    **row,
                    "size": (
                        None if row["path"] is None else folder.info(row["path"]).size
                    ),
                }

        path = mirror_path("url")
        files = repartition_by_workload(urls, "url").select(
            "url", when(is_normalized_path(path), path).alias("path")
        )
        return map_partitions(files, get_sizes, "url string, size bigint")

    def digests(self, files: DataFrame, algorithm: str = "md5") -> DataFrame:
        """Compute ``path, size, digest`` for files from :meth:`scan`, scaling the task count to their sizes."""
        folder = Folder.at(self.location)

        def compute_digests(rows: Iterator[dict]) -> Iterator[dict]:
            for row in rows:
                yield {
                    **row,
                    **measure(folder.read_chunks(row["path"]), algorithm=algorithm),
                }

        paths = repartition_by_workload(
            files.select("path"), "path", **get_file_stats(files)
        )
        return map_partitions(
            paths, compute_digests, "path string, size bigint, digest string"
        )
