"""List archive directories, either live over HTTP or from a recorded crawl."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import cached_property, partial
from urllib.parse import quote
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from mirrorline.execution import materialize_table
from mirrorline.functions.pages import ENDPOINT_PATTERN, LISTING_ROOT
from mirrorline.functions.urls import (
    ARCHIVE_SUFFIX,
    PAGE_SIZE,
    landing_url,
    listing_url,
)
from mirrorline.operators.listings import PAGE_KEY, Listings, build_listings
from mirrorline.sources.fetching import fetch_with_retries, run_requests
from mirrorline.sources.hosts import HTTP, LISTING_POLICY, FetchPolicy, Get, HttpHost
from mirrorline.sources.tables import SCHEMAS


@dataclass(frozen=True)
class RecordedSite:
    """A snapshot of an archive from an earlier crawl, stored in ``landing_pages`` and ``listing_pages`` tables."""

    base_url: str
    landing_pages: DataFrame
    listing_pages: DataFrame
    suffix: str = ARCHIVE_SUFFIX
    page_size: int = PAGE_SIZE

    @cached_property
    def listings(self) -> Listings:
        """Listings for all recorded directories, built on first access."""
        return build_listings(
            self.listing_pages,
            self.landing_pages,
            self.base_url,
            self.suffix,
            self.page_size,
        )

    def list(self, prefixes: DataFrame) -> Listings:
        """Return all recorded listings. A prefix that was not recorded is treated as broken."""
        return self.listings


def parse_next_marker(xml: str) -> str | None:
    """Return the pagination marker for the next page, or ``None`` if there is none."""
    try:
        page = ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        return None
    if (
        page.tag.rpartition("}")[2] != LISTING_ROOT
        or page.findtext("{*}IsTruncated", "").strip().lower() != "true"
    ):
        return None
    markers = [
        page.findtext("{*}NextMarker"),
        *(entry.findtext("{*}Key") for entry in page.findall("{*}Contents")[-1:]),
    ]
    return next(filter(None, markers), None)


def _crawl_directory(policy: FetchPolicy, get: Get, directory: dict) -> Iterator[dict]:
    """Yield a directory's landing page (with a null marker), then its listing pages starting at ``marker``."""

    def decode_body(chunks: Iterator[bytes]) -> dict:
        return {"xml": b"".join(chunks).decode(errors="replace")}

    def fetch_page(url: str, marker: str | None) -> dict:
        response = fetch_with_retries(get, {"url": url}, policy, decode_body)
        return {
            **directory,
            **response,
            "marker": marker,
            "fetched_at": datetime.now(timezone.utc),
        }

    landing_page = fetch_page(directory["url"], None)
    yield landing_page
    endpoint_match = re.search(ENDPOINT_PATTERN, landing_page.get("xml", ""))
    if not (endpoint_match and endpoint_match[1]):
        # Without an endpoint the first page cannot be requested, so it inherits the landing page's attempts and error.
        yield {**landing_page, "marker": directory["marker"], "xml": None}
        return
    marker, seen_markers = directory["marker"], set()
    while marker is not None and marker not in seen_markers:
        seen_markers.add(marker)
        page = fetch_page(
            endpoint_match[1]
            + directory["query"]
            + (f"&marker={quote(marker)}" if marker else ""),
            marker,
        )
        yield page
        marker = parse_next_marker(page.get("xml", ""))


@dataclass(frozen=True)
class LiveSite:
    """An archive served over HTTP, whose landing pages specify the bucket endpoint for listing requests."""

    base_url: str
    host: HttpHost = HTTP
    policy: FetchPolicy = LISTING_POLICY
    suffix: str = ARCHIVE_SUFFIX
    page_size: int = PAGE_SIZE

    def crawl(self, prefixes: DataFrame) -> RecordedSite:
        """Fetch the landing page and all listing pages of each distinct ``prefix``.

        Directories are crawled in parallel. Within a directory, each request depends on the previous
        response, so a task extracts only the pagination marker and yields each page as it arrives.
        """
        return self._crawl_from(
            prefixes.selectExpr("prefix", "'' AS marker").distinct()
        )

    def resume(self, previous_crawl: RecordedSite) -> RecordedSite:
        """Resume an earlier crawl, continuing each incomplete listing from its missing page."""
        new_crawl = self._crawl_from(
            previous_crawl.listings.resume_requests().select("prefix", "marker")
        )
        landing_pages = previous_crawl.landing_pages.join(
            new_crawl.landing_pages, "url", "left_anti"
        )
        listing_pages = previous_crawl.listing_pages.join(
            new_crawl.listing_pages, PAGE_KEY, "left_anti"
        )
        return replace(
            previous_crawl,
            landing_pages=landing_pages.unionByName(new_crawl.landing_pages),
            listing_pages=listing_pages.unionByName(new_crawl.listing_pages),
        )

    def _crawl_from(self, directories: DataFrame) -> RecordedSite:
        first_page_query = listing_url(lit(""), "prefix", lit(""), self.page_size)
        requests = directories.withColumns(
            {"url": landing_url(self.base_url, "prefix"), "query": first_page_query}
        )
        handler = partial(_crawl_directory, self.policy)
        schema = f"{SCHEMAS['listing_pages']}, url string"
        responses = run_requests(
            materialize_table(requests), self.host, self.policy, handler, schema
        )
        landing_pages = responses.filter("marker IS NULL").selectExpr(
            "url", "xml AS html"
        )
        listing_pages = responses.filter("marker IS NOT NULL").drop("url")
        return RecordedSite(
            self.base_url, landing_pages, listing_pages, self.suffix, self.page_size
        )

    def list(self, prefixes: DataFrame) -> Listings:
        """Crawl the prefixes and build their listings."""
        return self.crawl(prefixes).listings
