"""Build the archive catalog from listing pages, and the reports that depend only on the catalog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    datediff,
    inline_outer,
    length,
    max_by,
    months_between,
    struct,
    substring_index,
    unix_date,
    when,
)

from mirrorline.execution import materialize, materialize_table
from mirrorline.functions.archive_keys import extract_market, extract_period
from mirrorline.functions.pages import listed_size, listed_time
from mirrorline.functions.times import DAY, SECOND, floor_div, to_micros
from mirrorline.functions.urls import base_name, object_url, parent_directory
from mirrorline.operators.listings import parse_listings
from mirrorline.operators.running import compute_order_statistics


def build_archive_catalog(listing_pages: DataFrame, base_url: str) -> DataFrame:
    """Return one row per archive on any parseable page, with its latest listed size and modification time.

    Columns: ``object_key, url, directory, market, symbol, grain, period_start, size, modified_at``.
    An archive named ``SYMBOL-TAG-<day or month>.zip`` is *dated*; for all others, ``symbol``,
    ``grain`` and ``period_start`` are null.
    """
    version = struct(
        listed_time("LastModified").alias("modified_at"),
        listed_size(col("Size")).alias("size"),
    )
    key, period = col("object_key"), col("period")
    is_dated = period.try_cast("date").isNotNull()
    return (
        parse_listings(listing_pages)
        # With a plain inline, Spark would infer a non-empty filter and parse each page again to evaluate it.
        .select(inline_outer("objects"))
        .filter("Key IS NOT NULL")
        .select(col("Key").alias("object_key"), version.alias("version"))
        .groupBy(key)
        .agg(F.max("version").alias("version"))
        .withColumn("period", extract_period(base_name(key)))
        .select(
            key,
            object_url(base_url, key).alias("url"),
            parent_directory(key).alias("directory"),
            extract_market(key).alias("market"),
            when(is_dated, substring_index(base_name(key), "-", 1)).alias("symbol"),
            when(
                is_dated,
                when(length(period) == len("YYYY-MM"), "monthly").otherwise("daily"),
            ).alias("grain"),
            period.try_cast("date").alias("period_start"),
            "version.size",
            "version.modified_at",
        )
    )


def filter_dated_archives(catalog: DataFrame) -> DataFrame:
    """Return the archives whose file name contains a symbol and a period."""
    return catalog.filter(col("period_start").isNotNull())


def _shift_period(period: Column | str, n_periods: int) -> Column:
    return when(col("grain") == "daily", date_add(period, n_periods)).otherwise(
        add_months(period, n_periods)
    )


def find_calendar_gaps(catalog: DataFrame) -> DataFrame:
    """Find ranges of missing days or months between each directory's first and last archive.

    Each window partition has one row per distinct period, so its size is bounded by the date range.
    """
    series_keys = ["directory", "grain"]
    previous = F.lag("period_start").over(
        Window.partitionBy(*series_keys).orderBy("period_start")
    )
    periods_elapsed = when(
        col("grain") == "daily", datediff("period_start", "previous")
    ).otherwise(months_between("period_start", "previous").cast("int"))
    return (
        filter_dated_archives(catalog)
        .select(*series_keys, "period_start")
        .distinct()
        .withColumn("previous", previous)
        .select(
            *series_keys,
            _shift_period("previous", 1).alias("gap_start"),
            _shift_period("period_start", -1).alias("gap_end"),
            (periods_elapsed - 1).alias("n_missing"),
        )
        .filter(col("n_missing") > 0)
    )


def compute_symbol_lifetimes(catalog: DataFrame) -> DataFrame:
    """Compute the first and last day of each symbol's daily archives, and how many days it lags its market."""
    symbol_keys = ["market", "symbol"]
    is_directory_row = col("directory").isNotNull()
    # Grouping sets produce per-directory and per-day rows for each symbol in a single catalog scan.
    date_ranges = (
        catalog.filter(col("grain") == "daily")
        .withColumn("day", col("period_start"))
        .groupingSets(
            [[*symbol_keys, "directory"], [*symbol_keys, "day"]],
            *symbol_keys,
            "directory",
            "day",
        )
        .agg(
            F.min("period_start").alias("first_day"),
            F.max("period_start").alias("last_day"),
        )
    )
    lifetimes = materialize(
        date_ranges.groupBy(*symbol_keys, "last_day")
        .agg(
            F.min("first_day").alias("first_day"),
            count_if(is_directory_row).alias("n_ending"),
        )
        .groupBy(*symbol_keys)
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            count("*").alias("n_days"),
            F.sum("n_ending").alias("n_directories"),
            (F.sum("n_ending") - max_by("n_ending", "last_day")).alias("n_lagging"),
        )
    )
    markets = lifetimes.groupBy("market").agg(
        F.max("last_day").alias("market_last_day")
    )
    return (
        lifetimes.join(markets, "market")
        .withColumn("days_behind", datediff("market_last_day", "last_day"))
        .drop("market_last_day")
    )


def _quantile_rank(numerator: int, denominator: int) -> Callable[[Column], Column]:
    """Return a function mapping group size to quantile rank: ``ceil(size * numerator / denominator)``."""
    return lambda size: floor_div(size * numerator + denominator - 1, denominator)


def find_size_outliers(
    catalog: DataFrame, factor: float = 4.0, min_archives: int = 5
) -> DataFrame:
    """Find dated archives over ``factor`` times smaller (``small``) or larger (``large``) than the directory median."""
    size, median = col("size"), col("median_size")
    sizes = materialize(
        filter_dated_archives(catalog)
        .filter(size.isNotNull())
        .select("object_key", "directory", size)
    )
    median_ranks = {
        "lower": _quantile_rank(1, 2),
        "upper": lambda n: floor_div(n, 2) + 1,
    }
    medians = materialize_table(
        compute_order_statistics(sizes, ["directory"], "size", median_ranks)
        .filter(col("n_values") >= min_archives)
        .select("directory", (col("lower") / 2 + col("upper") / 2).alias("median_size"))
    )
    outlier_type = when(size < median / factor, "small").when(
        size > median * factor, "large"
    )
    return (
        sizes.join(medians, "directory")
        .select("object_key", size, median, outlier_type.alias("verdict"))
        .filter(col("verdict").isNotNull())
    )


def compute_publication_lag(catalog: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum publication lag per market and grain.

    The lag is the number of seconds from the end of an archive's period to its last modification.
    """
    group_keys = ["market", "grain"]
    period_end = unix_date(_shift_period("period_start", 1)).cast("bigint") * DAY
    lag = floor_div(to_micros(col("modified_at")) - period_end, SECOND)
    lags = materialize(
        filter_dated_archives(catalog)
        .filter("modified_at IS NOT NULL")
        .select(*group_keys, lag.alias("lag"))
    )
    ranks = {
        "median_s": _quantile_rank(1, 2),
        "p95_s": _quantile_rank(19, 20),
        "max_s": _quantile_rank(1, 1),
    }
    return compute_order_statistics(lags, group_keys, "lag", ranks).withColumnRenamed(
        "n_values", "n_archives"
    )
