"""Parse the raw pages of a crawl into complete, ordered directory listings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit

from mirrorline.execution import materialize_table, prevent_auto_broadcast
from mirrorline.functions.pages import bucket_endpoint, parse_listing_xml
from mirrorline.functions.text import strip_whitespace
from mirrorline.functions.urls import (
    ARCHIVE_SUFFIX,
    PAGE_SIZE,
    landing_url,
    listing_url,
)
from mirrorline.operators.cursors import follow_cursors, summarize_listings

PAGE_KEY = ["prefix", "marker"]
NO_ENDPOINT_ERROR = "no bucket endpoint"

# Fields derived from a parsed ``page``, its ``prefix``, its stripped truncation ``flag`` and the archive ``suffix``.
_PAGE_FIELD_EXPRS = {
    "n_prefixes": "coalesce(array_size(page.CommonPrefixes), 0)",
    "n_keys": "coalesce(array_size(page.Contents), 0)",
    "is_truncated": "lower(flag) <=> 'true'",
    "next_cursor": """
        coalesce(nullif(get(page.NextMarker, 0), ''), nullif(get(try_element_at(page.Contents, -1).Key, 0), ''))
    """,
    "objects": """
        flatten(transform(coalesce(page.Contents, array()), listed -> transform(
            filter(coalesce(listed.Key, array()), key -> endswith(key, suffix)),
            key -> named_struct('Key', key, 'LastModified', listed.LastModified, 'Size', listed.Size)
        )))
    """,
    "subdirectories": """
        array_remove(transform(
            array_compact(flatten(array_compact(coalesce(page.CommonPrefixes.Prefix, array())))),
            value -> btrim(substr(value, length(prefix) + 1), '/')
        ), '')
    """,
    "archives": """
        array_remove(transform(
            filter(flatten(array_compact(coalesce(page.Contents.Key, array()))), key -> endswith(key, suffix)),
            key -> substr(key, length(prefix) + 1)
        ), '')
    """,
}

_IS_COMPLETE_EXPR = "state IN ('complete', 'no_cursor') AND endpoint IS NOT NULL"
_LISTING_ERROR_EXPR = f"""
    CASE WHEN state IS NULL THEN 'directory not listed'
         WHEN endpoint IS NULL THEN concat_ws(': ', '{NO_ENDPOINT_ERROR}', error)
         WHEN state = 'missing' THEN 'listing page missing'
         WHEN state = 'unreadable' THEN coalesce(error, 'listing page unreadable')
         WHEN state = 'loop' THEN 'cursor loop' END
"""


def resolve_endpoints(landing_pages: DataFrame) -> DataFrame:
    """Replace each landing page's ``html`` with the bucket ``endpoint`` extracted from it, or null."""
    return landing_pages.withColumn("endpoint", bucket_endpoint("html")).drop("html")


def get_endpoint_failures(endpoints: DataFrame) -> DataFrame:
    """Return failure rows for the landing pages without an endpoint."""
    return endpoints.filter("endpoint IS NULL").select(
        "url", lit(NO_ENDPOINT_ERROR).alias("error")
    )


def parse_listings(listing_pages: DataFrame, suffix: str = ARCHIVE_SUFFIX) -> DataFrame:
    """Parse each ``prefix, marker, xml`` row and add the following columns.

    * ``readable``: whether the page is a well-formed listing. If not, the columns below are null.
    * ``n_prefixes``, ``n_keys``: the number of directory and object elements.
    * ``is_truncated``, ``next_cursor``: whether more pages follow, and the marker to continue from.
    * ``objects``: ``Key``, ``LastModified`` and ``Size``, as text, of the keys that end in ``suffix``.
    * ``subdirectories``, ``archives``: names relative to the prefix, in document order.
    """
    field_exprs = [
        f"if(readable, {expr}, NULL) AS {name}"
        for name, expr in _PAGE_FIELD_EXPRS.items()
    ]
    return (
        listing_pages.withColumns(
            {"page": parse_listing_xml(col("xml")), "suffix": lit(suffix)}
        )
        .withColumn("flag", strip_whitespace(get("page.IsTruncated", 0)))
        .selectExpr("*", "page IS NOT NULL AND page.malformed IS NULL AS readable")
        .selectExpr(*listing_pages.columns, "readable", *field_exprs)
    )


def summarize_pages(listing_pages: DataFrame) -> DataFrame:
    """Return the counts and pagination state of each distinct page, keeping ``xml`` only if it is unreadable."""
    return (
        parse_listings(listing_pages)
        .withColumn("xml", F.expr("if(readable, NULL, xml)"))
        .drop("objects", "subdirectories", "archives")
        .distinct()
    )


def _explode_entries(pages: DataFrame) -> DataFrame:
    """Explode parsed pages to one row per entry, directories first, with a 1-based ``pos``, ``kind`` and ``name``."""
    passthrough_cols = pages.drop("subdirectories", "archives").columns
    return (
        pages.selectExpr("*", "size(subdirectories) AS n_subdirectories")
        .selectExpr(
            *passthrough_cols,
            "n_subdirectories",
            "posexplode(concat(subdirectories, archives)) AS (index, name)",
        )
        .selectExpr(
            *passthrough_cols,
            "index + 1 AS pos",
            "if(index < n_subdirectories, 'dir', 'file') AS kind",
            "name",
        )
    )


def extract_listing_entries(
    listing_pages: DataFrame, suffix: str = ARCHIVE_SUFFIX
) -> DataFrame:
    """Return the subdirectories and archives of each distinct readable page as ``prefix, marker, pos, kind, name``."""
    pages = parse_listings(listing_pages, suffix).select(
        *PAGE_KEY, "subdirectories", "archives"
    )
    return _explode_entries(pages.dropDuplicates(PAGE_KEY))


@dataclass(frozen=True)
class Listings:
    """The listings of a set of directories.

    A listing is *incomplete* if its traversal hits a missing or unreadable page or a cycle, if its landing
    page has no endpoint, or if it has no pages. It then yields no entries, since partial results could be
    mistaken for a complete listing.

    ``walk`` is a :func:`follow_cursors` result with each directory's ``endpoint``. ``names`` holds the
    entries of each ``page_id``. Only the requested pages are joined, and joining on ``page_id`` distributes
    a large listing across partitions.
    """

    base_url: str
    page_size: int
    walk: DataFrame
    names: DataFrame

    def _pages(self, prefixes: DataFrame | None = None) -> DataFrame:
        # Names compress so well that Spark would underestimate their size and broadcast them.
        names = (
            prevent_auto_broadcast(self.names)
            if prefixes is None
            else prevent_auto_broadcast(self.names).join(prefixes, "prefix")
        )
        page_positions = self.walk.filter(_IS_COMPLETE_EXPR).select(
            "page_id", "page_no", "entries_before"
        )
        return names.join(page_positions, "page_id").drop("page_id")

    def entries(self, prefixes: DataFrame | None = None) -> DataFrame:
        """Return ``prefix, entry_no, page_no, kind, name`` for all listings, inner-joined to ``prefixes`` if given."""
        passthrough_cols = ["prefix"] if prefixes is None else prefixes.columns
        return _explode_entries(self._pages(prefixes)).selectExpr(
            *passthrough_cols,
            "entries_before + pos AS entry_no",
            "page_no",
            "kind",
            "name",
        )

    def with_sizes(self, prefixes: DataFrame) -> DataFrame:
        """Add ``n_entries`` to rows with a ``prefix``; it is null where the listing is incomplete."""
        return prefixes.join(
            summarize_listings(self.walk.filter(_IS_COMPLETE_EXPR)).select(
                "prefix", "n_entries"
            ),
            "prefix",
            "left",
        )

    @cached_property
    def children(self) -> DataFrame:
        """A materialized table with the full ``child`` prefix of each ``prefix``'s subdirectories."""
        names = self._pages().selectExpr("prefix", "explode(subdirectories) AS name")
        return materialize_table(
            names.selectExpr("prefix", "prefix || name || '/' AS child")
        )

    @cached_property
    def distinct_counts(self) -> DataFrame:
        """A materialized table of ``prefix, n_dirs, n_archives``: distinct name counts for each complete listing."""
        names = self.entries().select("prefix", "kind", "name").distinct()
        counts = names.groupBy("prefix").agg(
            F.expr("count_if(kind = 'dir') AS n_dirs"),
            F.expr("count_if(kind = 'file') AS n_archives"),
        )
        complete_prefixes = summarize_listings(
            self.walk.filter(_IS_COMPLETE_EXPR)
        ).select("prefix")
        return materialize_table(
            complete_prefixes.join(counts, "prefix", "left").fillna(0)
        )

    def _stops(self) -> DataFrame:
        request_url = listing_url(
            "endpoint", "prefix", col("needed_marker"), self.page_size
        )
        return summarize_listings(self.walk).withColumn("url", request_url)

    def failures(self, prefixes: DataFrame | None = None) -> DataFrame:
        """Return ``url, attempts, error`` for the request at which each incomplete listing stopped.

        If ``prefixes`` is given, exactly those are checked, including any that were never listed.
        """
        summaries = self._stops()
        if prefixes is not None:
            summaries = (
                prefixes.select("prefix").distinct().join(summaries, "prefix", "left")
            )
        return summaries.select(
            coalesce("url", landing_url(self.base_url, "prefix")).alias("url"),
            F.expr("if(state = 'unreadable', attempts, NULL) AS attempts"),
            F.expr(f"{_LISTING_ERROR_EXPR} AS error"),
        ).filter("error IS NOT NULL")

    def resume_requests(self) -> DataFrame:
        """Return the request needed to resume each listing that stopped at a missing or unreadable page."""
        resumable = self._stops().filter("state IN ('missing', 'unreadable')")
        return resumable.selectExpr(
            "prefix", "state AS reason", "pages_read", "needed_marker AS marker", "url"
        )


def build_listings(
    listing_pages: DataFrame,
    landing_pages: DataFrame,
    base_url: str,
    suffix: str = ARCHIVE_SUFFIX,
    page_size: int = PAGE_SIZE,
) -> Listings:
    """Assemble the listing of every prefix in a crawl, parsing each page once."""
    link_cols = [
        *PAGE_KEY,
        "readable",
        "is_truncated",
        "next_cursor",
        "attempts",
        "error",
    ]
    parsed_pages = materialize_table(
        parse_listings(listing_pages, suffix).selectExpr(
            *link_cols,
            "monotonically_increasing_id() AS page_id",
            "subdirectories",
            "archives",
            "if(readable, size(subdirectories) + size(archives), 0) AS n_entries",
        )
    )
    traversal = (
        follow_cursors(parsed_pages.drop("subdirectories", "archives"))
        .withColumn("url", landing_url(base_url, "prefix"))
        .join(resolve_endpoints(landing_pages).select("url", "endpoint"), "url", "left")
        .drop("url")
    )
    names = parsed_pages.select("prefix", "page_id", "subdirectories", "archives")
    return Listings(base_url, page_size, materialize_table(traversal), names)
