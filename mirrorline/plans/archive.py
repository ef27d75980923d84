"""Mirror an archive from end to end."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from mirrorline.execution import materialize_table
from mirrorline.functions.patterns import manifest_file_name
from mirrorline.operators.discovery import Site
from mirrorline.operators.outcomes import SYNC_TOTAL_COLUMNS
from mirrorline.plans.discover import discover_to_bundle, with_own_name
from mirrorline.plans.sync import sync_manifests
from mirrorline.sources.bundles import Bundles, bundle_location
from mirrorline.sources.hosts import DOWNLOAD_POLICY, HTTP, FetchPolicy, Host
from mirrorline.sources.mirror import Mirror
from mirrorline.sources.run_log import RunLog


def mirror_archive(
    specs: DataFrame,
    site: Site,
    run_date: date,
    bundles_location: str,
    mirror: Mirror,
    log: RunLog,
    host: Host = HTTP,
    policy: FetchPolicy = DOWNLOAD_POLICY,
) -> DataFrame:
    """Run discovery for the specs, write the daily bundle, and sync the mirror from that bundle.

    Returns one row per active spec with its line counts, bytes downloaded and ``state``: ``aborted`` if a
    listing failed, ``incomplete`` if a download failed, otherwise ``complete``. Both failure types are
    logged under the same run. Bundle members written by this run are synced regardless of their names. A
    manifest left out of the bundle by a file name collision is synced directly from the discovery results.
    """
    discovery = discover_to_bundle(specs, site, run_date, bundles_location, log)
    bundle = Bundles.from_files(
        specs.sparkSession, bundle_location(bundles_location, run_date)
    )
    summary = materialize_table(discovery.summary())
    members = with_own_name(summary.filter("NOT aborted"), discovery).withColumn(
        "member", manifest_file_name("manifest")
    )
    urls = (
        bundle.urls()
        .selectExpr("manifest AS member", "url")
        .join(members, "member")
        .select("manifest", "url")
    )
    if discovery.displaced is not None:
        urls = urls.union(
            discovery.urls()
            .join(discovery.displaced, "manifest")
            .select("manifest", "url")
        )
    status = sync_manifests(urls, mirror, log, host, policy).status(
        summary.select("spec_id", "manifest", "aborted")
    )
    state_expr = "CASE WHEN aborted THEN 'aborted' WHEN complete THEN 'complete' ELSE 'incomplete' END AS state"
    return status.selectExpr("spec_id", "manifest", state_expr, *SYNC_TOTAL_COLUMNS)
