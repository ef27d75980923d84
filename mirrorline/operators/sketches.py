"""Approximate distinct counts, quantiles and membership tests using sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from mirrorline.functions.urls import MARKER_SUFFIX, url_host

# Each Bloom filter block has four 64-bit words, and a path sets two bits in each. At 16 files per
# block, the false positive rate is about 0.3%.
_WORD_COLUMNS = ["word_0", "word_1", "word_2", "word_3"]
_FILES_PER_BLOCK = 16


def approx_distinct_urls(urls: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Count lines and approximate distinct URLs per ``manifest``, per delivery ``day``, and overall (``all``).

    A single pass builds one theta sketch per manifest and day, and these are unioned for each of the three
    levels. A sketch is exact up to ``2 ** sketch_bits`` URLs; above that, the default has a standard
    error of 1.1%. Estimates are unaffected by duplicates and row order.
    """
    sketches = urls.groupBy(
        "manifest", col("delivered_at").cast("date").cast("string").alias("day")
    ).agg(
        count("*").alias("n_lines"),
        theta_sketch_agg("url", sketch_bits).alias("sketch"),
    )
    level = (
        when(col("manifest").isNotNull(), "manifest")
        .when(col("day").isNotNull(), "day")
        .otherwise("all")
    )
    return (
        sketches.groupingSets([["manifest"], ["day"], []], "manifest", "day")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            theta_sketch_estimate(theta_union_agg("sketch", sketch_bits)).alias(
                "n_distinct"
            ),
        )
        .select(
            level.alias("level"),
            coalesce("manifest", "day", lit("")).alias("name"),
            "n_lines",
            "n_distinct",
        )
    )


def approx_latency_quantiles(requests: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the p50, p95 and p99 latency of successful downloads per host and day.

    Each estimate is an observed latency with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx("elapsed_ms", list(quantiles.values()), accuracy)
    return (
        requests.filter(col("error").isNull() & col("elapsed_ms").isNotNull())
        .groupBy(
            url_host("url").alias("host"),
            col("started_at").cast("date").alias("request_date"),
        )
        .agg(
            count("*").alias("n_requests"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _bloom_block_expr(n_blocks: int) -> str:
    # Hash a file and its markers to the same block so that a lookup needs only one join.
    base_path = f"regexp_replace(path, r'(?:\\Q{MARKER_SUFFIX}\\E)+\\z', '')"
    return f"pmod(xxhash64(if(endswith(path, '{MARKER_SUFFIX}'), {base_path}, path), 'block'), {n_blocks}L) AS block"


def _bloom_mask_exprs(path: str) -> list[str]:
    """Return one SQL bitmask expression per word for a path. Each bit position comes from six bits of its hash."""
    bits = [
        f"shiftleft(1L, int(shiftright(xxhash64({path}), {6 * index}) & 63))"
        for index in range(2 * len(_WORD_COLUMNS))
    ]
    return [f"({first} | {second})" for first, second in zip(bits[::2], bits[1::2])]


def build_mirror_bloom_filter(mirror_files: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the mirror's paths, using about 2.5 bytes per file.

    The filter is a table with one row per block, built and probed with shuffles, so it scales to any size.
    """
    n_blocks = max(1, math.ceil(mirror_files.count() / _FILES_PER_BLOCK))
    return (
        mirror_files.selectExpr("path", _bloom_block_expr(n_blocks))
        .groupBy("block")
        .agg(
            *(
                expr(f"bit_or({mask}) AS {word}")
                for word, mask in zip(_WORD_COLUMNS, _bloom_mask_exprs("path"))
            )
        )
        .selectExpr(f"{n_blocks}L AS n_blocks", "*")
    )


def probe_mirror_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_held`` for each ``path``. False guarantees that neither the file nor its marker is in the mirror."""
    first_block = bloom_filter.select("n_blocks").first()

    def might_contain(path: str) -> str:
        return " AND ".join(
            f"(~{word} & {mask}) = 0"
            for word, mask in zip(_WORD_COLUMNS, _bloom_mask_exprs(path))
        )

    marker_path = f"path || '{MARKER_SUFFIX}'"
    return (
        df.selectExpr(
            "*", _bloom_block_expr(first_block.n_blocks if first_block else 1)
        )
        .join(bloom_filter, "block", "left")
        .selectExpr(
            *df.columns,
            f"coalesce({might_contain('path')} OR {might_contain(marker_path)}, false) AS maybe_held",
        )
    )
