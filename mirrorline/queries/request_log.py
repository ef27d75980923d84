"""Queries that analyze the request log of past download runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mirrorline.execution import materialize
from mirrorline.operators import models, request_log, sketches
from mirrorline.queries.recording import CRAWL_DATE, Recording


def _split_by_time(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set (before the crawl month) and a test set (from that month onward)."""
    examples = materialize(examples)
    is_train = col("started_at").cast("date") < lit(CRAWL_DATE.replace(day=1))
    return examples.filter(is_train), examples.filter(~is_train)


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the time range, outcome counts and throughput of each download run."""
    return request_log.build_run_report(Recording(spark, tables_dir).requests())


def retry_policy_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find requests that violate the retry policy: up to three attempts, with backoffs of one and two seconds."""
    return request_log.find_retry_policy_violations(
        Recording(spark, tables_dir).requests()
    )


def peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute peak concurrent requests per host and hour, flagging peaks above the limit of ten."""
    return request_log.compute_peak_concurrency(Recording(spark, tables_dir).requests())


def outage_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find periods in which most requests to a host failed."""
    return request_log.find_outage_periods(Recording(spark, tables_dir).requests())


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate download latency quantiles per host and day, for tuning timeouts."""
    return sketches.approx_latency_quantiles(Recording(spark, tables_dir).requests())


def predict_retry_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the predicted success probability and actual outcome of each retry in the test set."""
    train_df, test_df = _split_by_time(
        models.build_retry_examples(Recording(spark, tables_dir).requests())
    )
    return (
        models.RetryModel.fit(train_df)
        .predict(test_df)
        .select("request_id", "recovered", "probability")
    )


def predict_download_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the predicted and actual duration of each download in the test set."""
    train_df, test_df = _split_by_time(
        models.filter_timed_downloads(Recording(spark, tables_dir).requests())
    )
    return (
        models.DownloadTimeModel.fit(train_df)
        .predict(test_df)
        .select("request_id", "elapsed_ms", "predicted_ms")
    )
