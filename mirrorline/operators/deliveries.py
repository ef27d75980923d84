"""Parse, validate and compare manifest deliveries: rows of ``manifest, delivered_at, line_no, line``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    sort_array,
    struct,
    when,
)

from mirrorline.execution import materialize, materialize_table, repartition_by_workload
from mirrorline.functions.urls import (
    ARCHIVE_SUFFIX,
    SCHEME,
    is_safe_path,
    line_url,
    mirror_path,
    object_url,
)
from mirrorline.operators.running import with_row_number

DELIVERY_KEY = ["manifest", "delivered_at"]


def parse_url_lines(lines: DataFrame) -> DataFrame:
    """Replace each ``line`` with its stripped ``url`` and drop blank lines. Duplicates are kept."""
    return (
        lines.withColumn("url", line_url(col("line"))).filter("url != ''").drop("line")
    )


def get_latest_deliveries(manifest_lines: DataFrame) -> DataFrame:
    """Materialize ``manifest, delivered_at`` for each manifest's latest delivery, even if all its lines are blank."""
    return materialize_table(
        manifest_lines.groupBy("manifest").agg(
            F.max("delivered_at").alias("delivered_at")
        )
    )


def get_delivered_urls(manifest_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the URL lines of the given deliveries, including any extra columns in ``deliveries``."""
    return parse_url_lines(manifest_lines).join(deliveries, DELIVERY_KEY)


def get_current_urls(manifest_lines: DataFrame) -> DataFrame:
    """Return ``manifest, line_no, url`` for the URL lines of the latest deliveries."""
    return get_delivered_urls(
        manifest_lines, get_latest_deliveries(manifest_lines)
    ).drop("delivered_at")


def number_deliveries(deliveries: DataFrame) -> DataFrame:
    """Materialize the distinct deliveries with a zero-based ``delivery_no`` per manifest."""
    delivery_no = "row_number() OVER (PARTITION BY manifest ORDER BY delivered_at) - 1 AS delivery_no"
    return materialize_table(
        deliveries.select(*DELIVERY_KEY).distinct().selectExpr("*", delivery_no)
    )


def validate_urls(urls: DataFrame, base_url: str) -> DataFrame:
    """Classify each distinct URL as ``unsafe``, ``not_https``, ``other_host``, ``not_zip`` or ``ok``."""
    url, path = col("url"), mirror_path("url")
    verdict = (
        when(~is_safe_path(path), "unsafe")
        .when(~url.startswith(SCHEME), "not_https")
        .when(~url.startswith(object_url(base_url)), "other_host")
        .when(~url.endswith(ARCHIVE_SUFFIX), "not_zip")
        .otherwise("ok")
    )
    line_counts = urls.groupBy("url").agg(count("*").alias("n_lines"))
    return line_counts.select(
        "url", path.alias("path"), verdict.alias("verdict"), "n_lines"
    )


def unsafe_lines(urls: DataFrame) -> DataFrame:
    """Return the rows whose URL maps to a path outside the mirror directory."""
    return urls.filter(~is_safe_path(mirror_path("url")))


def deduplicate_urls(urls: DataFrame) -> DataFrame:
    """Keep the first occurrence of each URL, ordered by manifest name and line number.

    Returns ``url, manifest, url_no, n_dropped``, where ``url_no`` numbers the remaining lines per manifest.
    """
    deduplicated = (
        urls.groupBy("url")
        .agg(
            F.min(struct("manifest", "line_no")).alias("first"),
            (count("*") - 1).alias("n_dropped"),
        )
        .select("url", "first.*", "n_dropped")
    )
    numbered = with_row_number(
        materialize(deduplicated), ["manifest"], "line_no", "url_no"
    )
    return numbered.select("url", "manifest", "url_no", "n_dropped")


def find_new_urls(urls: DataFrame, known_urls: DataFrame) -> DataFrame:
    """Return the first line of each ``manifest, url`` not in ``known_urls``, renumbered as ``url_no``."""
    key_cols = ["manifest", "url"]
    extra_cols = urls.drop(*key_cols, "line_no").columns
    first_lines = (
        urls.groupBy(*key_cols)
        .agg(F.min(struct("line_no", *extra_cols)).alias("first"))
        .join(known_urls.select(*key_cols).distinct(), key_cols, "left_anti")
        .select(*key_cols, "first.*")
    )
    return with_row_number(
        materialize(first_lines), ["manifest"], "line_no", "url_no"
    ).select(*key_cols, "url_no", *extra_cols)


def build_url_history(manifest_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Summarize when, and in how many deliveries (from :func:`number_deliveries`), each manifest listed each URL.

    Returns ``manifest, url, first_seen, last_seen, n_deliveries`` per block of 64 deliveries. A bitmask with
    one bit per delivery allows partial aggregation before the shuffle without double-counting duplicates.
    """
    return (
        get_delivered_urls(manifest_lines, deliveries)
        .groupBy("manifest", "url", expr("delivery_no DIV 64 AS stretch"))
        .agg(
            F.min("delivered_at").alias("first_seen"),
            F.max("delivered_at").alias("last_seen"),
            expr(
                "bigint(bit_count(bit_or(shiftleft(1L, delivery_no % 64)))) AS n_deliveries"
            ),
        )
        .drop("stretch")
    )


def compute_manifest_changes(manifest_lines: DataFrame) -> DataFrame:
    """Return the URLs ``added`` and ``removed`` by each delivery, relative to the manifest's previous one.

    For each block of 64 deliveries, a URL's lines are aggregated into two bitmasks: the deliveries that
    list it, and those whose predecessor lists it. Differing bits indicate changes, which avoids a
    self-join between deliveries.
    """
    deliveries = number_deliveries(manifest_lines)

    def build_bitmask_expr(col_name: str) -> str:
        return f"bit_or(if({col_name} DIV 64 = stretch, shiftleft(1L, {col_name} % 64), 0))"

    return (
        get_delivered_urls(manifest_lines, deliveries)
        .selectExpr("manifest", "url", "delivery_no", "delivery_no + 1 AS next_no")
        .selectExpr(
            "*", "explode(sequence(delivery_no DIV 64, next_no DIV 64)) AS stretch"
        )
        .groupBy("manifest", "url", "stretch")
        .agg(
            expr(f"{build_bitmask_expr('delivery_no')} AS listed"),
            expr(f"{build_bitmask_expr('next_no')} AS listed_before"),
        )
        .selectExpr(
            "*", "explode(sequence(0, length(bin(listed | listed_before)) - 1)) AS bit"
        )
        .filter("getbit(listed, bit) != getbit(listed_before, bit)")
        .selectExpr("*", "int(stretch * 64 + bit) AS delivery_no")
        .join(deliveries, ["manifest", "delivery_no"])
        .selectExpr(
            *DELIVERY_KEY,
            "url",
            "if(getbit(listed, bit) = 1, 'added', 'removed') AS change",
        )
    )


def compute_manifest_overlap(urls: DataFrame, bucket_size: int = 256) -> DataFrame:
    """Compute the sizes, overlap and Jaccard similarity of each pair of manifests that share HTTPS URLs.

    A URL's manifests are split into hash buckets of about ``bucket_size``, which are combined pairwise,
    so row size stays bounded for hot URLs. Identical bucket pairs are aggregated first, so manifest pairs
    are generated once per distinct bucket pair rather than once per URL.
    """
    manifest_urls = materialize(
        urls.filter(col("url").startswith(SCHEME)).select("url", "manifest").distinct()
    )
    url_counts = materialize_table(
        manifest_urls.groupBy(col("manifest").alias("manifest_a")).agg(
            count("*").alias("n_a")
        )
    )
    shared_urls = materialize_table(
        manifest_urls.groupBy("url").count().filter("count > 1")
    )
    buckets = materialize(
        manifest_urls.join(shared_urls, "url")
        .selectExpr("url", "manifest", f"ceil(count / {bucket_size}) AS n_buckets")
        .groupBy("url", expr("pmod(xxhash64(manifest), n_buckets) AS bucket"))
        .agg(sort_array(collect_list("manifest")).alias("ours"))
    )
    cross_bucket_pairs = (
        buckets.filter("bucket > 0")
        .selectExpr(
            "url", "ours AS theirs", "explode(sequence(0, bucket - 1)) AS bucket"
        )
        .join(buckets.hint("merge"), ["url", "bucket"])
    )
    bucket_pairs = buckets.selectExpr("ours", "ours AS theirs").union(
        cross_bucket_pairs.select("ours", "theirs")
    )
    overlap_counts = (
        repartition_by_workload(
            bucket_pairs.groupBy("ours", "theirs").count(), "ours", "theirs"
        )
        .selectExpr(
            "count", "theirs", "ours = theirs AS within", "explode(ours) AS one"
        )
        .selectExpr("count", "within", "one", "explode(theirs) AS other")
        .filter("NOT within OR one < other")
        .groupBy(
            least("one", "other").alias("manifest_a"),
            greatest("one", "other").alias("manifest_b"),
        )
        .agg(F.sum("count").alias("n_shared"))
    )
    return (
        overlap_counts.join(url_counts, "manifest_a")
        .join(url_counts.toDF("manifest_b", "n_b"), "manifest_b")
        .select("manifest_a", "manifest_b", "n_a", "n_b", "n_shared")
        .selectExpr(
            "*",
            "n_shared / (n_a + n_b - n_shared) AS jaccard",
            "n_shared = least(n_a, n_b) AS nested",
        )
    )
