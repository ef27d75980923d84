"""Exactly-once ingestion of the mirror's archives into a table."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftright

from mirrorline.execution import (
    get_file_stats,
    map_partitions,
    materialize,
    materialize_table,
    repartition_by_workload,
)
from mirrorline.functions.urls import ARCHIVE_SUFFIX, MARKER_SUFFIX
from mirrorline.operators.inventory import get_mirror_objects
from mirrorline.sources.batch_table import BatchTable
from mirrorline.sources.fetching import measure
from mirrorline.sources.folders import Folder, describe_path_error
from mirrorline.sources.mirror import Mirror

# Spark reads tables in batches of a few thousand rows, so large archives must be split across rows.
PART_BYTES = 256 << 10

_PARTS_SCHEMA = "path string, part_no int, n_parts int, content binary"


class ArchiveTable:
    """Raw archive bytes, stored as ``path, part_no, n_parts, content, load_no`` rows."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._parts = BatchTable(
            spark, location, f"{_PARTS_SCHEMA}, load_no int", max_changes=math.inf
        )

    def load(self, mirror: Mirror, part_bytes: int = PART_BYTES) -> DataFrame:
        """Ingest every archive in the mirror's folder that has no marker file, then write its marker.

        Loads are atomic and skip paths already in the table, so an interrupted load is safe to rerun. Returns
        each archive's ``path``, with an ``error`` if its marker could not be written. The other archives can
        then be deleted, since their markers stop syncs from downloading them again. Deletion is left to the caller.
        """
        folder = Folder.at(mirror.location)
        load_no = max(self._parts.last_batch(), 0) + 1

        def read_parts(parts: Iterator[dict]) -> Iterator[dict]:
            for path, archive_parts in groupby(parts, itemgetter("path")):
                with folder.open(path) as stream:
                    for part in archive_parts:
                        offset = part["part_no"] * part_bytes
                        yield {
                            **part,
                            "content": stream.read_at(
                                min(part_bytes, stream.size() - offset), offset
                            ),
                        }

        def write_markers(archives: Iterator[dict]) -> Iterator[dict]:
            for archive in archives:
                try:
                    folder.create(archive["path"] + MARKER_SUFFIX).close()
                    yield archive
                except OSError as error:
                    yield {**archive, "error": describe_path_error(error)}

        is_pending = (
            col("path").endswith(ARCHIVE_SUFFIX) & col("has_file") & ~col("has_marker")
        )
        pending = materialize_table(
            get_mirror_objects(mirror.scan(self._spark))
            .filter(is_pending)
            .select("path", "size")
        )
        stats = get_file_stats(pending)
        parts = (
            pending.join(self.read().filter("part_no = 0"), "path", "left_anti")
            .selectExpr(
                "path", f"int(greatest(size - 1, 0) DIV {part_bytes}) + 1 AS n_parts"
            )
            .selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part_no")
            .withColumn("stretch", shiftright("part_no", 7))
        )
        contents = map_partitions(
            repartition_by_workload(
                parts, "path", "stretch", **stats
            ).sortWithinPartitions("path"),
            read_parts,
            _PARTS_SCHEMA,
        )
        self._parts.add(contents.withColumn("load_no", lit(load_no)), load_no)
        return materialize(
            map_partitions(
                repartition_by_workload(pending, "path", n_files=stats["n_files"]),
                write_markers,
                "path string, error string",
            )
        )

    def read(self) -> DataFrame:
        """Return all parts of all archives."""
        return self._parts.read()

    def describe(self) -> DataFrame:
        """Return ``path, load_no, size`` and the MD5 ``digest`` of each archive, computed from the stored bytes."""

        def hash_archives(parts: Iterator[dict]) -> Iterator[dict]:
            for (path, load_no), archive_parts in groupby(
                parts, itemgetter("path", "load_no")
            ):
                yield {
                    "path": path,
                    "load_no": load_no,
                    **measure(part["content"] for part in archive_parts),
                }

        single_part = self.read().filter("n_parts = 1")
        multipart = self.read().filter("n_parts > 1")
        single_part = single_part.selectExpr(
            "path",
            "load_no",
            "bigint(length(content)) AS size",
            "md5(content) AS digest",
        )
        sorted_parts = repartition_by_workload(multipart, "path").sortWithinPartitions(
            "path", "part_no"
        )
        return single_part.union(
            map_partitions(sorted_parts, hash_archives, single_part.schema.toDDL())
        )
