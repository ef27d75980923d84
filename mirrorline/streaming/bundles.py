"""Maintain a directory of the latest manifests from a stream of bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from mirrorline.execution import materialize, materialize_table
from mirrorline.operators.bundles import (
    bundle_order,
    bundled_manifests,
    unreadable_bundles,
)
from mirrorline.sources.bundles import BUNDLE_SUFFIX, Bundles
from mirrorline.sources.folders import Folder
from mirrorline.sources.manifests import ManifestFolder, publish_manifests
from mirrorline.streaming.job import InboxJob


class ManifestStore(InboxJob):
    """Stores each manifest from the latest bundle that contains it. Accepts ZIP files or ``path, content`` rows.

    Bundles are ordered by their dated names, not by arrival, so a late bundle never overwrites a newer one.
    Only the latest bundle per manifest is tracked, and each batch looks up only the manifests it contains.
    """

    suffix = BUNDLE_SUFFIX

    def __init__(
        self, spark: SparkSession, checkpoint: str, manifests_location: str
    ) -> None:
        super().__init__(spark, checkpoint)
        Folder.at(manifests_location).make_directory()
        self._manifests_location = manifests_location
        self._leaders = self.table(
            "leaders",
            "manifest string, bundle string, n_bundles bigint",
            ["manifest"],
            bucket_by="manifest",
        )
        self._unusable = self.table("unusable_bundles", "bundle string, error string")

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store(Bundles.from_table(batch_df), batch_id)

    def store_files(self, files_df: DataFrame, inbox: str, batch_id: int) -> None:
        self._store(Bundles.from_listing(files_df, inbox), batch_id)

    def _store(self, bundles: Bundles, batch_id: int) -> None:
        members_df = bundles.members()
        incoming_df = materialize_table(bundled_manifests(members_df))
        existing_df = self._leaders.read_near(incoming_df, before=batch_id).join(
            incoming_df, "manifest", "left_semi"
        )
        latest_bundles_df = (
            existing_df.union(incoming_df.selectExpr("manifest", "bundle", "1L"))
            .groupBy("manifest")
            .agg(
                max_by("bundle", bundle_order("bundle")).alias("bundle"),
                F.sum("n_bundles").alias("n_bundles"),
            )
        )
        self._leaders.add(latest_bundles_df, batch_id)
        updates_df = materialize(
            incoming_df.join(
                self._leaders.read_batch(batch_id), ["manifest", "bundle"], "left_semi"
            )
        )
        urls_df = bundles.urls(updates_df).withColumnRenamed("url_no", "line_no")
        rejected_df = publish_manifests(
            urls_df, self._manifests_location, updates_df
        ).toDF("manifest", "error")
        rejected_df = rejected_df.join(updates_df, "manifest").selectExpr(
            "bundle", "manifest || ': ' || error"
        )
        self._unusable.add(unreadable_bundles(members_df).union(rejected_df), batch_id)

    def result(self) -> DataFrame:
        """Return each ``manifest`` with its latest ``bundle``, ``n_bundles`` seen, stored ``n_urls`` and ``digest``."""
        return self._leaders.read().join(
            ManifestFolder(self.spark, self._manifests_location).describe(), "manifest"
        )

    def quarantined(self) -> DataFrame:
        """Return ``bundle, error`` for unreadable bundles and for members with invalid file names."""
        return self._unusable.read()
