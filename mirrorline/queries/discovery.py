"""Queries for spec validation, listing parsing and URL discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mirrorline.execution import materialize
from mirrorline.operators import discovery, listings, specs
from mirrorline.operators.outcomes import LISTING
from mirrorline.plans import discover
from mirrorline.queries.recording import CRAWL_DATE, Recording
from mirrorline.sources.bundles import Bundles


def validate_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the validation status, manifest name and root prefix of each spec."""
    return specs.validate_specs(Recording(spark, tables_dir)["specs"])


def resolve_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the bucket endpoint of each landing page, logging pages without one as listing failures."""
    recording = Recording(spark, tables_dir)
    endpoints = materialize(listings.resolve_endpoints(recording["landing_pages"]))
    recording.new_log("endpoints").record_failures(
        LISTING, listings.get_endpoint_failures(endpoints)
    )
    return endpoints


def parse_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return entry counts and pagination state per listing page. Unreadable pages are quarantined with their XML."""
    recording = Recording(spark, tables_dir)
    pages = materialize(
        listings.summarize_pages(
            recording.listing_pages().select("prefix", "marker", "xml", "error")
        )
    )
    unreadable_pages = pages.filter(~col("readable")).select(
        "prefix", "marker", "xml", "error"
    )
    recording.new_log("parse").quarantine("pages", unreadable_pages)
    return pages.drop("xml", "error")


def listing_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the subdirectories and archives from each listing page, in order."""
    return listings.extract_listing_entries(
        Recording(spark, tables_dir).listing_pages()
    )


def list_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine each directory's pages into a full listing, logging incomplete listings as failures."""
    recording = Recording(spark, tables_dir)
    site_listings = recording.site().listings
    recording.new_log("list").record_failures(LISTING, site_listings.failures())
    return site_listings.entries()


def resume_listing_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the request needed to resume each listing that stopped at a missing or unreadable page."""
    return Recording(spark, tables_dir).site().listings.resume_requests()


def select_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the symbols matching each spec's glob, with their directory prefixes."""
    recording = Recording(spark, tables_dir)
    active_specs = specs.get_active_specs(recording["specs"])
    return discovery.select_symbols(active_specs, recording.site().listings).drop(
        "manifest"
    )


def symbol_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the entries under each selected symbol. Aborted specs are included to show what the abort excludes."""
    recording = Recording(spark, tables_dir)
    site_listings = recording.site().listings
    symbols = discovery.select_symbols(
        specs.get_active_specs(recording["specs"]), site_listings
    )
    objects = discovery.symbol_objects(
        symbols.withColumnRenamed("entry_no", "symbol_no"), site_listings
    )
    return objects.select("spec_id", "symbol_no", "entry_no", "symbol", "kind", "url")


def discovery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count listed and matched symbols, failed listings and discovered URLs per spec, and flag aborted specs."""
    recording = Recording(spark, tables_dir)
    return discovery.discover(recording["specs"], recording.site()).summary()


def crawl_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recursively list the directories under the specs' root prefixes to find subtrees that the patterns miss."""
    recording = Recording(spark, tables_dir)
    return discovery.crawl_tree(
        specs.get_active_specs(recording["specs"]), recording.site()
    )


def discover_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a manifest for each spec and return the manifest lines."""
    recording = Recording(spark, tables_dir)
    output_dir = recording.new_folder("manifests")
    log = recording.new_log("discover")
    return discover.discover_to_folder(
        recording["specs"], recording.site(), output_dir, log, keep_urls=True
    ).urls()


def discover_and_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each spec's manifest to the daily bundle, then read it back and summarize its members."""
    recording = Recording(spark, tables_dir)
    output_dir = recording.new_folder("bundles")
    log = recording.new_log("discover")
    discover.discover_to_bundle(
        recording["specs"], recording.site(), CRAWL_DATE, output_dir, log
    )
    return Bundles.from_files(spark, output_dir).describe()


def incremental_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write manifests of the URLs added since the latest bundles and return the manifest lines."""
    recording = Recording(spark, tables_dir)
    output_dir = recording.new_folder("manifests")
    log = recording.new_log("discover")
    bundles = Bundles.from_table(recording["bundles"])
    return discover.discover_new_urls(
        recording["specs"], recording.site(), bundles, output_dir, log
    )
