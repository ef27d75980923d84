"""Measure how well the specs and the mirror cover the catalog, and plan downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    explode_outer,
    expr,
    get,
    greatest,
    grouping_id,
    inline,
    left,
    length,
    lit,
    row_number,
    sequence,
    struct,
    substr,
    unix_date,
    when,
)

from mirrorline.execution import materialize, materialize_table
from mirrorline.functions.archive_keys import to_monthly_path
from mirrorline.functions.globs import glob_to_regex, matches_regex
from mirrorline.functions.patterns import expand_prefix, pattern_suffix
from mirrorline.functions.text import drop_last_chars
from mirrorline.functions.urls import mirror_path
from mirrorline.operators.catalog import filter_dated_archives
from mirrorline.operators.inventory import (
    get_mirrored_paths,
    not_held,
    with_mirrored_flag,
)
from mirrorline.operators.running import number_rows_by_hash
from mirrorline.operators.specs import get_active_specs

_SERIES_KEY = ["directory", "symbol"]


def _with_mirror_path(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("path", mirror_path("url"))


def _count_matching_specs(series: DataFrame, specs: DataFrame) -> DataFrame:
    """Count the specs that select each distinct ``directory, symbol`` matched by a pattern.

    A pattern can only match a directory if its prefix (before the first placeholder) and suffix (after the
    last) surround occurrences of the symbol. Enumerating those few candidate splits allows an equi-join.
    """
    directory = col("directory")
    symbol = col("symbol")
    symbol_positions = F.filter(
        sequence(lit(1), length(directory)),
        lambda start: substr(directory, start, length(symbol)) == symbol,
    )
    candidate_splits = (
        series.select(*_SERIES_KEY, symbol_positions.alias("starts"))
        .withColumn("first", explode_outer("starts"))
        .withColumn("last", explode_outer("starts"))
        .filter(col("first") <= col("last"))
        .select(
            *_SERIES_KEY,
            left(directory, col("first") - 1).alias("root"),
            substr(directory, col("last") + length(symbol)).alias("tail"),
        )
    )
    patterns = get_active_specs(specs).withColumns(
        {
            "tail": pattern_suffix("pattern"),
            "symbol_regex": glob_to_regex("symbol_glob"),
        }
    )
    return (
        candidate_splits.join(patterns, ["root", "tail"])
        .filter(expand_prefix("pattern", symbol) == directory)
        .groupBy(*_SERIES_KEY)
        .agg(count_if(matches_regex(symbol, "symbol_regex")).alias("n_specs"))
    )


def find_missing_archives(
    catalog: DataFrame, specs: DataFrame, mirror_files: DataFrame
) -> DataFrame:
    """Return the dated archives that are selected by a spec but missing from the mirror."""
    detail_cols = ["grain", "period_start", "size"]
    missing = not_held(_with_mirror_path(filter_dated_archives(catalog)), mirror_files)
    missing = materialize(missing.select("url", *_SERIES_KEY, *detail_cols))
    selected = materialize_table(
        _count_matching_specs(missing.select(*_SERIES_KEY).distinct(), specs).filter(
            "n_specs > 0"
        )
    )
    return missing.join(selected, _SERIES_KEY).select(
        "url", "symbol", *detail_cols, "n_specs"
    )


def find_unselected_symbols(catalog: DataFrame, specs: DataFrame) -> DataFrame:
    """Return archive statistics for each ``directory, symbol`` that no spec selects.

    The ``reason`` is ``no_glob`` if a pattern matches the directory, otherwise ``no_pattern``.
    """
    series_stats = materialize(
        filter_dated_archives(catalog)
        .groupBy(*_SERIES_KEY)
        .agg(
            count("*").alias("n_archives"),
            F.sum(coalesce("size", lit(0))).alias("n_bytes"),
            F.max("period_start").alias("newest"),
        )
    )
    reason = when(col("n_specs").isNull(), "no_pattern").when(
        col("n_specs") == 0, "no_glob"
    )
    return (
        series_stats.join(
            _count_matching_specs(series_stats, specs), _SERIES_KEY, "left"
        )
        .select(*_SERIES_KEY, reason.alias("reason"), "n_archives", "n_bytes", "newest")
        .filter(col("reason").isNotNull())
    )


def compute_mirror_coverage(catalog: DataFrame, mirror_files: DataFrame) -> DataFrame:
    """Compute the fraction of dated archives mirrored by market and symbol, by market, by symbol, and overall."""
    is_missing = ~col("held")
    market_symbol_stats = (
        with_mirrored_flag(
            _with_mirror_path(filter_dated_archives(catalog)), mirror_files
        )
        .groupBy("market", "symbol")
        .agg(
            count("*").alias("n_listed"),
            count_if("held").alias("n_held"),
            F.sum(when(is_missing, col("size"))).alias("bytes_missing"),
            F.min(when(is_missing, col("period_start"))).alias("oldest_missing"),
        )
    )
    grouping_levels = array(*map(lit, ("market_symbol", "market", "symbol", "all")))
    return (
        market_symbol_stats.cube("market", "symbol")
        .agg(
            get(grouping_levels, grouping_id().cast("int")).alias("level"),
            *(
                F.sum(name).alias(name)
                for name in ("n_listed", "n_held", "bytes_missing")
            ),
            F.min("oldest_missing").alias("oldest_missing"),
        )
        .fillna({"market": "", "symbol": "", "bytes_missing": 0})
        .withColumn("held_share", col("n_held") / col("n_listed"))
        .select(
            "level",
            "market",
            "symbol",
            "n_listed",
            "n_held",
            "held_share",
            "bytes_missing",
            "oldest_missing",
        )
    )


def find_complete_date_ranges(catalog: DataFrame, mirror_files: DataFrame) -> DataFrame:
    """Return the contiguous date ranges in which every daily dataset of a symbol is mirrored.

    A directory is expected to have data from its first to its last listed day. The window input has one
    row per symbol and day, so partition size is bounded by the number of days.
    """
    symbol_key = ["market", "symbol"]
    daily_status = materialize(
        with_mirrored_flag(
            _with_mirror_path(catalog.filter(col("grain") == "daily")), mirror_files
        )
        .groupBy(*symbol_key, "directory", col("period_start").alias("day"))
        .agg(bool_or("held").alias("held"))
    )

    def make_event(day: Column, expected_delta: int, n_mirrored: int) -> Column:
        return struct(
            day.alias("day"),
            lit(expected_delta).alias("opened"),
            lit(n_mirrored).alias("n_held"),
        )

    boundary_events = (
        daily_status.groupBy(*symbol_key, "directory")
        .agg(F.min("day").alias("first"), date_add(F.max("day"), 1).alias("end"))
        .select(
            *symbol_key,
            inline(
                array(make_event(col("first"), 1, 0), make_event(col("end"), -1, 0))
            ),
        )
    )
    mirrored_events = daily_status.filter("held").select(
        *symbol_key, inline(array(make_event(col("day"), 0, 1)))
    )
    symbol_window = Window.partitionBy(*symbol_key).orderBy("day")
    return (
        boundary_events.unionByName(mirrored_events)
        .groupBy(*symbol_key, "day")
        .agg(F.sum("opened").alias("opened"), F.sum("n_held").alias("n_held"))
        .withColumn("n_expected", F.sum("opened").over(symbol_window))
        .filter((col("n_held") > 0) & (col("n_held") == col("n_expected")))
        .withColumn("run", unix_date("day") - row_number().over(symbol_window))
        .groupBy(*symbol_key, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("n_days"),
        )
        .drop("run")
    )


def plan_monthly_first_downloads(
    catalog: DataFrame, mirror_files: DataFrame
) -> DataFrame:
    """Return the smallest set of archives that completes the mirror, preferring monthly over daily ones.

    A daily archive is skipped if its monthly archive is listed or mirrored. ``n_replaced`` counts the
    missing daily archives that a monthly one replaces.
    """
    detail_cols = ["url", "grain", "period_start", "size"]
    host = drop_last_chars(col("path"), length("object_key"))
    monthly_path = when(
        col("grain") == "daily", concat(host, to_monthly_path(col("object_key")))
    )
    listed = materialize(
        with_mirrored_flag(_with_mirror_path(catalog), mirror_files).select(
            *detail_cols, "path", "held", monthly_path.alias("month")
        )
    )
    missing = filter_dated_archives(listed).filter(~col("held"))
    covered_months = (
        listed.select("path")
        .union(get_mirrored_paths(mirror_files))
        .filter("contains(path, '/monthly/')")
        .toDF("month")
    )
    # A daily archive without a monthly path joins on its own path, to avoid skew from null join keys.
    missing_daily = missing.filter("grain = 'daily'").withColumn(
        "month", expr("coalesce(month, path || '/')")
    )
    replaced_counts = missing_daily.groupBy(col("month").alias("path")).agg(
        count("*").alias("n_replaced")
    )
    missing_monthly = missing.filter(col("grain") == "monthly").join(
        replaced_counts, "path", "left"
    )
    return (
        missing_monthly.unionByName(
            missing_daily.join(covered_months, "month", "left_anti"),
            allowMissingColumns=True,
        )
        .fillna({"n_replaced": 0})
        .select(*detail_cols, "n_replaced")
    )


def assign_shards(archives: DataFrame, n_shards: int = 10) -> DataFrame:
    """Split ``url, size`` rows into shards of roughly equal byte size. Returns ``url, weight, shard, line_no``.

    Archives are ordered by hash and split into equal ranges of cumulative size, so no shard exceeds its
    target size by more than one archive. An archive without a size counts as one byte.
    """
    weighted = materialize(
        archives.select("url", greatest("size", lit(1)).alias("weight"))
    )
    numbered = number_rows_by_hash(
        weighted, [], "url", bytes=col("weight").cast("decimal(20, 0)")
    )
    return numbered.selectExpr(
        "url",
        "weight",
        f"int(bytes_before * {n_shards} DIV bytes_total) AS shard",
        "line_no",
    )
