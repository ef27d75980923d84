"""Query and update a mirror's inventory: rows of ``path, size, modified_at``, one per file.

Inventories and catalogs compress so well that Spark would underestimate their size and broadcast far more
than its threshold, so joins with them use a sort-merge join hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    explode,
    expr,
    last_day,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
)

from mirrorline.functions.archive_keys import extract_date, to_monthly_path
from mirrorline.functions.urls import (
    is_marker,
    is_safe_path,
    mirror_path,
    object_path,
    parent_directory,
    paths_covered_by,
)
from mirrorline.operators.deliveries import get_latest_deliveries, parse_url_lines
from mirrorline.operators.outcomes import filter_download_failures


def get_mirrored_paths(mirror_files: DataFrame) -> DataFrame:
    """Return each distinct ``path`` that exists as a file or has a marker, so lookups need only one join key."""
    return mirror_files.select(
        explode(paths_covered_by(col("path"))).alias("path")
    ).distinct()


def with_mirrored_flag(rows: DataFrame, mirror_files: DataFrame) -> DataFrame:
    """Add ``held`` to rows of distinct URLs: whether the mirror has the ``path`` or its marker, regardless of size."""
    mirrored = (
        get_mirrored_paths(mirror_files)
        .selectExpr("path", "true AS held")
        .hint("merge")
    )
    return rows.join(mirrored, "path", "left").fillna({"held": False})


def not_held(rows: DataFrame, mirror_files: DataFrame) -> DataFrame:
    """Return the rows whose ``path`` has neither a file nor a marker in the mirror."""
    # Avoid an anti join: Spark would push it below a preceding distinct, where duplicates of a hot URL cause skew.
    mirrored = mirror_files.select(
        explode(paths_covered_by(col("path"))).alias("path"), lit(True).alias("held")
    )
    return (
        rows.join(mirrored.hint("merge"), "path", "left")
        .filter("held IS NULL")
        .drop("held")
    )


def get_mirror_objects(mirror_files: DataFrame) -> DataFrame:
    """Return one row per object: ``path, has_file, has_marker`` and the file's ``size``."""
    is_marker_file = is_marker(col("path"))
    return mirror_files.groupBy(object_path(col("path")).alias("path")).agg(
        bool_or(~is_marker_file).alias("has_file"),
        bool_or(is_marker_file).alias("has_marker"),
        F.max(when(~is_marker_file, col("size"))).alias("size"),
    )


def find_pending_objects(urls: DataFrame, mirror_files: DataFrame) -> DataFrame:
    """Return the distinct manifest URLs missing from the mirror, with their line and manifest counts."""
    return (
        urls.groupBy("url")
        .agg(
            count("*").alias("n_lines"), count_distinct("manifest").alias("n_manifests")
        )
        .withColumn("path", mirror_path("url"))
        .transform(not_held, mirror_files)
        .select(
            "url",
            "path",
            is_safe_path(col("path")).alias("is_safe"),
            "n_lines",
            "n_manifests",
        )
    )


def find_damaged_files(mirror_files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the files that a sync skips even though they are ``outdated``, ``empty``, ``short`` or ``long``."""
    catalog_files = catalog.select(
        mirror_path("url").alias("path"),
        col("size").alias("listed_size"),
        col("modified_at").alias("listed_at"),
    )
    size = col("size")
    listed_size = col("listed_size")
    problem = (
        when(col("listed_at") > col("modified_at"), "outdated")
        .when((size == 0) & (listed_size > 0), "empty")
        .when(size < listed_size, "short")
        .when(size > listed_size, "long")
    )
    return (
        mirror_files.join(catalog_files.hint("merge"), "path")
        .select("path", problem.alias("problem"), size, listed_size)
        .filter(col("problem").isNotNull())
    )


def find_orphan_files(
    mirror_files: DataFrame, catalog: DataFrame, manifest_lines: DataFrame
) -> DataFrame:
    """Return files and markers in neither the catalog nor a latest delivery, and when a manifest last listed each."""
    latest_deliveries = get_latest_deliveries(manifest_lines).withColumnRenamed(
        "delivered_at", "latest_at"
    )
    delivered_urls = (
        parse_url_lines(manifest_lines)
        .join(latest_deliveries, "manifest")
        .select(
            "url",
            "delivered_at",
            (col("delivered_at") == col("latest_at")).alias("known"),
        )
    )
    references = (
        delivered_urls.unionByName(
            catalog.select("url", lit(True).alias("known")), allowMissingColumns=True
        )
        .groupBy(mirror_path("url").alias("stands_for"))
        .agg(
            bool_or("known").alias("known"), F.max("delivered_at").alias("delivered_at")
        )
    )
    return (
        mirror_files.select(
            "path", "size", explode(paths_covered_by(col("path"))).alias("stands_for")
        )
        .join(references.hint("merge"), "stands_for", "left")
        .groupBy("path", "size")
        .agg(
            count_if("known").alias("n_known"),
            F.max("delivered_at").alias("last_listed_at"),
        )
        .filter(col("n_known") == 0)
        .select(
            "path", is_marker(col("path")).alias("is_marker"), "size", "last_listed_at"
        )
    )


def find_superseded_daily_files(mirror_files: DataFrame) -> DataFrame:
    """Return the count and total size of the daily files superseded by each mirrored monthly archive."""
    path = col("path")
    daily_stats_by_month = (
        mirror_files.filter(path.contains("/daily/"))
        .select(
            to_monthly_path(path).alias("monthly_path"),
            extract_date(path).alias("day"),
            "size",
        )
        .filter(col("day").isNotNull())
        .groupBy("monthly_path")
        .agg(
            count("*").alias("n_daily"),
            F.sum("size").alias("daily_bytes"),
            F.max("day").alias("day"),
        )
    )
    monthly_archives = get_mirror_objects(
        mirror_files.filter(path.contains("/monthly/"))
    ).select(path.alias("monthly_path"), col("size").alias("monthly_size"))
    is_full_month = col("n_daily") == dayofmonth(last_day("day"))
    return daily_stats_by_month.join(monthly_archives, "monthly_path").select(
        "monthly_path",
        "n_daily",
        "daily_bytes",
        "monthly_size",
        is_full_month.alias("whole_month"),
    )


def compute_directory_usage(mirror_files: DataFrame) -> DataFrame:
    """Compute recursive file and marker counts, total bytes and latest modification time for every directory.

    Files are pre-aggregated by parent directory, so only those aggregates are exploded to each ancestor.
    """
    is_marker_file = is_marker(col("path"))
    parent_stats = (
        mirror_files.filter(col("path").contains("/"))
        .groupBy(parent_directory(col("path")).alias("parent"))
        .agg(
            count_if(~is_marker_file).alias("n_files"),
            count_if(is_marker_file).alias("n_markers"),
            F.sum("size").alias("n_bytes"),
            F.max("modified_at").alias("newest"),
        )
    )
    ancestor = concat(
        call_function("substring_index", col("parent"), lit("/"), col("depth")),
        lit("/"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_files", "n_markers", "n_bytes")
    ]
    return (
        parent_stats.withColumn(
            "depth", explode(sequence(lit(1), regexp_count("parent", lit("/"))))
        )
        .groupBy(ancestor.alias("directory"), "depth")
        .agg(*sum_exprs, F.max("newest").alias("newest"))
    )


def upsert_downloads(mirror_files: DataFrame, downloads: DataFrame) -> DataFrame:
    """Upsert downloads (unique by path) into the inventory. ``action`` is ``inserted``, ``updated`` or ``kept``."""
    existing, incoming = (
        df.selectExpr("path", f"struct(size, modified_at) AS {name}")
        for df, name in ((mirror_files, "old"), (downloads, "new"))
    )
    action_expr = "if(old IS NULL, 'inserted', if(new.modified_at > old.modified_at, 'updated', 'kept'))"
    return (
        existing.join(incoming, "path", "full")
        .selectExpr(
            "path", f"{action_expr} AS action", "if(action = 'kept', old, new) AS file"
        )
        .select("path", "file.*", "action")
    )


def find_unresolved_failures(
    failures: DataFrame, mirror_files: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Summarize the failure history of each URL that failed to download and is still not mirrored."""
    # The minimum of this struct is the latest row with an error; ties are broken by the smallest error.
    sort_key = struct(
        (expr("TIMESTAMP_NTZ '1970-01-01'") - col("failed_at")).alias("age"), "error"
    )
    return (
        filter_download_failures(failures)
        .groupBy("url")
        .agg(
            count_distinct("run_id").alias("n_runs"),
            count_distinct("manifest").alias("n_manifests"),
            F.min("failed_at").alias("first_failed_at"),
            F.max("failed_at").alias("last_failed_at"),
            F.min(when(col("error").isNotNull(), sort_key))["error"].alias(
                "last_error"
            ),
        )
        .withColumn("path", mirror_path("url"))
        .transform(not_held, mirror_files)
        .drop("path")
        .join(
            catalog.selectExpr("url", "true AS still_listed").hint("merge"),
            "url",
            "left",
        )
        .fillna({"still_listed": False})
    )
