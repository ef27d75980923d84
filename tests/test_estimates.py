"""Tests for approximate queries: compare sketches with exact values and evaluate models on held-out rows."""

import math
import statistics
from collections import defaultdict
from datetime import datetime

from pyspark.sql.functions import col, when

from mirrorline.operators import sketches
from mirrorline.operators.models import (
    RetryModel,
    backtest_size_forecast,
    forecast_sizes,
)
from mirrorline.queries import catalog, manifests, request_log
from mirrorline.queries.catalog_sql import DATED_ARCHIVES
from mirrorline.queries.recording import Recording
from mirrorline.queries.recording_sql import REQUESTS, URL_LINES
from tests.support import to_multiset, read_files, create_df, run_sql

SPLIT_TIME = datetime(2024, 7, 1)
RETRIES = f"""
    SELECT failed.request_id, failed.started_at, bool_or(retry.error IS NULL)
    FROM ({REQUESTS}) failed JOIN fetch_log retry USING (run_id, url)
    WHERE failed.error IS NOT NULL AND retry.attempt = failed.attempt + 1
    GROUP BY 1, 2
"""
DURATIONS = f"""
    SELECT request_id, started_at, elapsed_ms FROM ({REQUESTS}) WHERE error IS NULL AND elapsed_ms > 0 AND size >= 0
"""


def split_by_time(examples):
    """Split examples at ``SPLIT_TIME`` into training values and held-out values keyed by request ID."""
    training = [value for _, started_at, value in examples if started_at < SPLIT_TIME]
    return training, {
        request_id: value
        for request_id, started_at, value in examples
        if started_at >= SPLIT_TIME
    }


def mean_absolute_log_error(pairs):
    return statistics.mean(
        abs(math.log(predicted / actual)) for predicted, actual in pairs
    )


def test_distinct_url_estimates_are_close_and_line_counts_exact(spark, tables_dir):
    groups = defaultdict(list)
    for manifest, delivered_at, _, url, _ in run_sql(tables_dir, URL_LINES):
        for group in (
            ("manifest", manifest),
            ("day", str(delivered_at.date())),
            ("all", ""),
        ):
            groups[group].append(url)
    result = manifests.approx_distinct_urls(spark, tables_dir).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(
        (*group, len(urls)) for group, urls in groups.items()
    )
    assert all(
        math.isclose(row.n_distinct, len(set(groups[row[:2]])), rel_tol=0.05)
        for row in result
    )


def test_distinct_url_estimate_ignores_duplicates_at_high_cardinality(spark):
    urls_df = spark.range(200_000).selectExpr(
        "string(id % 3) AS manifest",
        "TIMESTAMP_NTZ '2024-07-01' AS delivered_at",
        "string(id) AS url",
    )
    estimate, estimate_with_duplicates = (
        sketches.approx_distinct_urls(lines_df)
        .filter("level = 'all'")
        .first()
        .n_distinct
        for lines_df in (urls_df, urls_df.union(urls_df).repartition(5))
    )
    assert estimate == estimate_with_duplicates
    assert math.isclose(estimate, 200_000, rel_tol=0.05)


def test_latency_quantiles_are_within_rank_error_tolerance(spark, tables_dir):
    query = f"""
        SELECT host, started_at::DATE, list(elapsed_ms ORDER BY elapsed_ms)
        FROM ({REQUESTS}) WHERE error IS NULL AND elapsed_ms IS NOT NULL GROUP BY 1, 2
    """
    groups = {(host, day): values for host, day, values in run_sql(tables_dir, query)}
    result = request_log.approx_latency_quantiles(spark, tables_dir).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(
        (*group, len(values)) for group, values in groups.items()
    )
    for host, day, n, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = [
                rank
                for rank, value in enumerate(groups[host, day], start=1)
                if value == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


def test_bloom_filter_is_compact_and_accurate_on_large_mirror(spark, tmp_path):
    n_files = 100_000
    paths_df = spark.range(2 * n_files).selectExpr(
        "id", "'host/all.done/' || id || '.zip' AS path"
    )
    files_df = paths_df.filter(f"id < {n_files}").selectExpr(
        "path || if(id % 2 = 0, '.done', '') AS path"
    )
    sketches.build_mirror_bloom_filter(files_df).write.parquet(f"{tmp_path}/filter")
    probed_df = sketches.probe_mirror_bloom_filter(
        paths_df, spark.read.parquet(f"{tmp_path}/filter")
    )
    positive_counts = dict(
        probed_df.filter("maybe_held").groupBy(col("id") < n_files).count().collect()
    )
    assert sum(map(len, read_files(tmp_path).values())) <= 3 * n_files
    assert positive_counts[True] == n_files
    assert positive_counts[False] <= 0.01 * n_files


def test_retry_model_outperforms_base_rate(spark, recorded_dir):
    training, held_out = split_by_time(run_sql(recorded_dir, RETRIES))
    result = request_log.predict_retry_success(spark, recorded_dir).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(held_out.items())
    base_rate = sum(training) / len(training)
    baseline_error = sum((base_rate - row.recovered) ** 2 for row in result)
    assert (
        sum((row.probability - row.recovered) ** 2 for row in result)
        <= 0.9 * baseline_error
    )


def test_retry_model_falls_back_to_overall_rate_for_unseen_error(spark):
    training_df = create_df(
        spark,
        [("timeout", True), ("HTTP 404", False)] * 95,
        "error string, recovered boolean",
    )
    failed_df = create_df(
        spark, [("timeout",), ("HTTP 404",), ("no route",)], "error string"
    )
    expected = [("timeout", 0.975), ("HTTP 404", 0.025), ("no route", 0.5)]
    assert to_multiset(RetryModel.fit(training_df).predict(failed_df)) == to_multiset(
        expected
    )


def test_download_time_model_outperforms_median_baseline(spark, recorded_dir):
    training, held_out = split_by_time(run_sql(recorded_dir, DURATIONS))
    result = request_log.predict_download_time(spark, recorded_dir).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(held_out.items())
    median = statistics.median(training)
    baseline_error = mean_absolute_log_error((median, row.elapsed_ms) for row in result)
    assert (
        mean_absolute_log_error((row.predicted_ms, row.elapsed_ms) for row in result)
        <= 0.7 * baseline_error
    )


def test_request_models_handle_edge_case_rows(spark, odd_dir):
    retries = request_log.predict_retry_success(spark, odd_dir).collect()
    assert to_multiset(row[:2] for row in retries) == to_multiset(
        split_by_time(run_sql(odd_dir, RETRIES))[1].items()
    )
    assert retries and all(0 <= row.probability <= 1 for row in retries)
    downloads = request_log.predict_download_time(spark, odd_dir).collect()
    assert to_multiset(row[:2] for row in downloads) == to_multiset(
        split_by_time(run_sql(odd_dir, DURATIONS))[1].items()
    )
    assert downloads and all(0 < row.predicted_ms < math.inf for row in downloads)


def test_size_forecast_outperforms_median_baseline(spark, recorded_dir):
    query = f"SELECT directory, period_start, object_key, size FROM ({DATED_ARCHIVES}) WHERE size IS NOT NULL"
    archives_by_dir = defaultdict(list)
    for directory, _, key, size in sorted(run_sql(recorded_dir, query)):
        archives_by_dir[directory].append((key, size))
    held_out = [
        (directory, *archives.pop())
        for directory, archives in archives_by_dir.items()
        if len(archives) >= 4
    ]
    median = statistics.median(
        size for archives in archives_by_dir.values() for _, size in archives
    )

    result = catalog.forecast_archive_size(spark, recorded_dir).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(held_out)
    baseline_error = mean_absolute_log_error(
        (1 + median, 1 + row.size) for row in result
    )
    assert (
        mean_absolute_log_error(
            (1 + row.predicted_size, 1 + row.size) for row in result
        )
        <= 0.7 * baseline_error
    )


def test_held_out_sizes_do_not_leak_into_size_forecast(spark, odd_dir):
    archives_df = Recording(spark, odd_dir).catalog()
    original_rows = backtest_size_forecast(archives_df).collect()
    is_held_out = col("object_key").isin([row.object_key for row in original_rows])
    perturbed_df = backtest_size_forecast(
        archives_df.withColumn("size", when(is_held_out, 10**9).otherwise(col("size")))
    )
    assert original_rows and all(
        0 <= row.predicted_size < math.inf for row in original_rows
    )
    assert to_multiset(
        perturbed_df.select("directory", "predicted_size")
    ) == to_multiset((row[0], row.predicted_size) for row in original_rows)


def test_size_forecast_uses_full_history_weighted_by_recency(spark):
    recent_sizes = [10, 500] * 7 + [10]
    histories = {
        "short": recent_sizes,
        "long": recent_sizes + [500] * 40,
        "shifted": [10] * 15 + [500] * 400,
    }
    records = [
        (name, -age, size)
        for name, sizes in histories.items()
        for age, size in enumerate(sizes)
    ]
    forecasts_df = forecast_sizes(
        create_df(spark, records, "directory string, period_start int, size bigint")
    )
    assert dict(forecasts_df.collect()) == {"short": 10, "long": 500, "shifted": 10}
