"""Order listing pages by following their pagination cursors.

Pages are not numbered: a listing starts at the page with the empty marker, and each truncated page
points to the marker of the next. Only these links are shuffled, never the entries of a page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    struct,
)

from mirrorline.execution import materialize, materialize_table, union_all

# A prefix with more pages than this is traversed with joins instead of being collected into one row.
MAX_SHORT_LISTING_PAGES = 2048

# The reason pagination stops at a page; null if it points to a next page.
_END_STATE_EXPR = """
    CASE WHEN NOT readable THEN 'unreadable'
         WHEN NOT is_truncated THEN 'complete'
         WHEN next_cursor IS NULL THEN 'no_cursor' END
"""


def follow_cursors(
    links: DataFrame, short_listing_pages: int = MAX_SHORT_LISTING_PAGES
) -> DataFrame:
    """Traverse the listing of every prefix and return the reachable pages.

    ``links`` must be materialized, with a row per page (duplicates allowed): ``prefix, marker, readable,
    is_truncated, next_cursor, n_entries`` and any other narrow columns. Each reachable page gets its
    ``page_no`` and ``entries_before``, and its listing's ``n_pages``, ``n_reached`` and ``state``:
    ``complete``, ``no_cursor`` (truncated without a next cursor), ``missing`` (a required page is
    absent), ``unreadable`` or ``loop``. A prefix missing its first page yields one row with null page columns.
    """
    links = links.selectExpr(
        "*",
        f"{_END_STATE_EXPR} AS ending",
        "if(is_truncated, next_cursor, NULL) AS next_marker",
    )
    long_listings = (
        links.groupBy("prefix").count().filter(f"count > {short_listing_pages}")
    )
    if long_listings.isEmpty():
        return _traverse_in_array(links).drop("ending")
    links = materialize(links.join(materialize_table(long_listings), "prefix", "left"))
    short_traversal = _traverse_in_array(links.filter("count IS NULL").drop("count"))
    long_traversal = _traverse_by_pointer_jumping(
        links.filter("count IS NOT NULL").drop("count")
    )
    return short_traversal.unionByName(long_traversal).drop("ending")


def _traverse_in_array(links: DataFrame) -> DataFrame:
    """Traverse each listing within a single array. The caller must ensure that page counts are small.

    ``trail`` holds the visited positions in ``pages``. Taking one step per page either reaches the end
    or enters a cycle, in which case only the first visit to each page is kept.
    """
    traversal_expr = """
        aggregate(
            pages,
            array(int(array_position(markers, ''))),
            (trail, _) -> array_append(trail, get(successors, element_at(trail, -1) - 1))
        )
    """
    return (
        links.groupBy("prefix")
        .agg(collect_list(struct(*links.drop("prefix").columns)).alias("pages"))
        .selectExpr("*", "transform(pages, page -> page.marker) AS markers")
        .selectExpr(
            "*",
            "transform(pages, page -> int(array_position(markers, page.next_marker))) AS successors",
        )
        .selectExpr(
            "*",
            f"array_distinct(filter({traversal_expr}, position -> position > 0)) AS trail",
        )
        .selectExpr("*", "try_element_at(trail, -1) - 1 AS last")
        .selectExpr(
            "prefix",
            "size(array_distinct(markers)) AS n_pages",
            "size(trail) AS n_reached",
            "coalesce(get(pages, last).ending, if(get(successors, last) > 0, 'loop', 'missing')) AS state",
            "transform(trail, position -> pages[position - 1]) AS reached",
        )
        .selectExpr(
            "prefix",
            "n_pages",
            "n_reached",
            "state",
            "posexplode_outer(reached) AS (index, page)",
        )
        .selectExpr(
            "prefix", "page.*", "n_pages", "n_reached", "state", "index + 1 AS page_no"
        )
        .selectExpr(
            "*",
            "sum(n_entries) OVER (PARTITION BY prefix ORDER BY page_no) - n_entries AS entries_before",
        )
    )


def _traverse_by_pointer_jumping(links: DataFrame) -> DataFrame:
    """Traverse listings of any length using distributed pointer jumping."""
    pages = materialize(
        links.dropDuplicates(["prefix", "marker"]).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    page_counts = materialize_table(
        pages.groupBy("prefix").agg(count("*").cast("int").alias("n_pages"))
    )
    targets = pages.selectExpr("prefix", "marker AS next_marker", "id AS target")
    edges = materialize(
        pages.join(targets, ["prefix", "next_marker"]).select(
            "id", "target", "n_entries"
        )
    )

    start_pages = (
        pages.filter("marker = ''").join(page_counts, "prefix").select("id", "n_pages")
    )
    visits = _find_first_visits(start_pages, edges)
    reached = materialize(
        pages.join(visits, "id").join(edges.select("id", "target"), "id", "left")
    )
    end_states = reached.groupBy("prefix").agg(
        F.max("page_no").alias("n_reached"),
        expr(
            "max_by(coalesce(ending, if(target IS NULL, 'missing', 'loop')), page_no) AS state"
        ),
    )
    listings = materialize_table(
        page_counts.join(end_states, "prefix", "left").fillna(
            {"n_reached": 0, "state": "missing"}
        )
    )
    return union_all(
        [
            reached.drop("id", "target").join(listings, "prefix"),
            listings.filter("n_reached = 0"),
        ]
    )


def _find_first_visits(start_pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``id, page_no, entries_before`` for the pages reachable from ``start_pages`` via ``edges``.

    A route leads from the page ``origin`` to a ``target``; a null origin means the start of the listing,
    before its first page. Routes are extended until the jump ``distance`` exceeds every route from a start.
    """
    routes = union_all(
        [
            edges.selectExpr(
                "id AS origin", "target", "1L AS length", "bigint(n_entries) AS passed"
            ),
            start_pages.selectExpr(
                "id AS target", "1L AS length", "0L AS passed", "n_pages"
            ),
        ]
    )
    distance = 1
    while not routes.filter(f"origin IS NULL AND length = {distance}").isEmpty():
        # A checkpoint would preserve the size estimate, which each self-join squares until planning takes minutes.
        routes = materialize_table(_double_routes(_double_routes(routes)))
        distance = 4 * distance
    return (
        routes.filter("origin IS NULL")
        .groupBy(col("target").alias("id"))
        .agg(
            F.min("length").cast("int").alias("page_no"),
            F.min("passed").alias("entries_before"),
        )
    )


def _double_routes(routes: DataFrame) -> DataFrame:
    """Extend each route with the route from its target, also keeping the existing routes from the start.

    Routes from the start are capped at the listing's page count so that traversal terminates on cycles.
    """
    next_routes = routes.selectExpr(
        "origin AS target", "struct(target, length, passed) AS onward"
    )
    extended_routes = routes.join(next_routes.hint("merge"), "target").selectExpr(
        "origin",
        "onward.target",
        "length + onward.length AS length",
        "passed + onward.passed AS passed",
        "n_pages",
    )
    return extended_routes.filter("origin IS NOT NULL OR length <= n_pages").union(
        routes.filter("origin IS NULL")
    )


def summarize_listings(traversal: DataFrame) -> DataFrame:
    """Return one summary row per listing, based on its last row in a :func:`follow_cursors` result.

    ``n_entries`` becomes the total across the ``pages_read``. ``pages_unreached`` counts the pages never
    visited. ``needed_marker`` identifies the page at which an incomplete listing would resume.
    """
    return traversal.filter("page_no IS NULL OR page_no = n_reached").withColumns(
        {
            "n_entries": expr("coalesce(entries_before + n_entries, 0)"),
            "pages_read": expr("n_reached - int(state = 'unreadable')"),
            "pages_unreached": expr("n_pages - n_reached"),
            "needed_marker": expr(
                "CASE WHEN page_no IS NULL THEN '' WHEN readable THEN next_marker ELSE marker END"
            ),
        }
    )
