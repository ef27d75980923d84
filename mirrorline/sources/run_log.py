"""Per-run failure logs, stored separately so they are never mistaken for manifests or bundles."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract
from pyspark.sql.types import StructType

from mirrorline.operators.outcomes import DOWNLOAD, LISTING
from mirrorline.sources.folders import Folder, list_files
from mirrorline.sources.tables import SCHEMAS

_RUN_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")
_PARTITION_COLUMNS = ["run_id", "stage"]
_RETIRED_SCHEMA = (
    "inbox string, mirror string, path string, size bigint, modified_at timestamp_ntz"
)


def new_run_id() -> str:
    """Generate a run ID that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"


@dataclass(frozen=True)
class RunLog:
    """Reads and writes a log folder on behalf of a single run.

    ``failures/`` is a Parquet table partitioned by run and stage. ``quarantine/<kind>/`` stores invalid
    input, partitioned by run. A run overwrites only its own partitions, so recording it is idempotent.
    ``retired/`` lists the manifest files that no longer need syncing.
    """

    location: str
    run_id: str = field(default_factory=new_run_id)

    def __post_init__(self) -> None:
        if not _RUN_ID.fullmatch(self.run_id):
            raise ValueError(
                f"A run id consists of letters, digits, '.', '_' and '-': {self.run_id!r}"
            )

    @property
    def _folder(self) -> Folder:
        return Folder.at(self.location)

    def _write_own(self, df: DataFrame, table: str, subpartition: str = "") -> None:
        partition_path = (
            f"{self._folder.uri}/{table}/run_id={self.run_id}/{subpartition}"
        )
        df.hint("rebalance").write.parquet(partition_path, mode="overwrite")

    def _read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        self._folder.make_directory(table)
        return spark.read.schema(schema).parquet(f"{self._folder.uri}/{table}")

    def record_failures(self, stage: str, failed_df: DataFrame) -> None:
        """Write this run's failed ``url`` rows, including ``manifest``, ``attempts`` and ``error`` if present."""
        if stage not in (LISTING, DOWNLOAD):
            raise ValueError(f"Unknown stage: {stage!r}")
        now = expr(f"TIMESTAMP_NTZ '{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S.%f}'")
        output_df = failed_df.withColumn("failed_at", now).to(
            StructType.fromDDL(SCHEMAS["failures"])
        )
        self._write_own(
            output_df.drop(*_PARTITION_COLUMNS), "failures", f"stage={stage}"
        )

    def import_failures(self, history_df: DataFrame) -> None:
        """Import failure rows from earlier runs unchanged. Each run and stage pair is imported only once.

        Rows are appended to ``imported/`` in files sorted by run and stage. Data skipping then works as well as
        partition pruning for reading one run, and a long history of small runs does not create millions of small files.
        """
        if self._folder.exists("imported"):
            existing_keys = (
                self._read(history_df.sparkSession, "imported", SCHEMAS["failures"])
                .select(*_PARTITION_COLUMNS)
                .distinct()
            )
            history_df = history_df.join(existing_keys, _PARTITION_COLUMNS, "left_anti")
        sorted_df = history_df.repartitionByRange(
            *_PARTITION_COLUMNS, "url", "failed_at"
        ).sortWithinPartitions(*_PARTITION_COLUMNS)
        sorted_df.write.parquet(f"{self._folder.uri}/imported", mode="append")

    def failures(self, spark: SparkSession) -> DataFrame:
        """Return failures from all runs. Recorded partitions override imported rows for the same run and stage."""
        schema = SCHEMAS["failures"]
        failures_df = self._read(spark, "failures", schema)
        if self._folder.exists("imported"):
            # Derive partitions from file paths, since a run without failures has a partition but no rows.
            partitions = list_files(spark, self.location, below="failures").select(
                *(
                    regexp_extract("path", f"/{name}=([^/]*)", 1).alias(name)
                    for name in _PARTITION_COLUMNS
                )
            )
            imported_df = self._read(spark, "imported", schema)
            failures_df = failures_df.unionByName(
                imported_df.join(partitions, _PARTITION_COLUMNS, "left_anti")
            )
        return failures_df.select(*StructType.fromDDL(schema).names)

    def retire(self, files: DataFrame) -> None:
        """Mark manifest files as complete for a ``mirror``, recording their ``inbox, path, size, modified_at``."""
        output_df = files.to(StructType.fromDDL(_RETIRED_SCHEMA))
        output_df.hint("rebalance").write.parquet(
            f"{self._folder.uri}/retired", mode="append"
        )

    def retired(self, spark: SparkSession) -> DataFrame:
        """Return the manifest files marked as complete by any run."""
        return self._read(spark, "retired", _RETIRED_SCHEMA)

    def quarantine(self, kind: str, rejected_df: DataFrame) -> None:
        """Write this run's rejected rows to quarantine."""
        self._write_own(rejected_df, f"quarantine/{kind}")

    def quarantined(self, spark: SparkSession, kind: str) -> DataFrame:
        """Return quarantined rows of the given kind from all runs."""
        return spark.read.parquet(f"{self._folder.uri}/quarantine/{kind}")
