"""Streaming aggregations over the request log. Both jobs consume ``fetch_log`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirrorline.operators.request_log import (
    deduplicate_requests,
    compute_hourly_error_rates,
    find_exhausted_retries,
)
from mirrorline.streaming.job import StreamJob


class ErrorRateMonitor(StreamJob):
    """Aggregates requests, failures, throttled requests, retries and bytes per host and hour.

    Late rows always update their hourly window, and duplicate rows are counted only once.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        super().__init__(spark, checkpoint)
        self._hours = self.table(
            "hours",
            "host string, hour_start timestamp_ntz, n_requests bigint, n_failed bigint, n_throttled bigint, "
            "n_retries bigint, n_bytes bigint, error_rate double",
            keys=["host", "hour_start"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return compute_hourly_error_rates(
            deduplicate_requests(stream_df.drop("run_id", "manifest"))
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per host and hour, with its counts and ``error_rate``."""
        return self._hours.read()


class ExhaustedFetches(StreamJob):
    """Tracks URLs that failed all three attempts and never succeeded within a run.

    In-progress fetches are held in streaming state. A late-arriving success removes its
    URL from the result.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        super().__init__(spark, checkpoint)
        self._fetches = self.table(
            "fetches",
            "run_id string, url string, n_requests bigint, last_started_at timestamp_ntz, last_error string, "
            "recovered boolean",
            keys=["run_id", "url"],
            removed="recovered",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return find_exhausted_retries(
            deduplicate_requests(
                stream_df.drop("manifest", "elapsed_ms", "status", "size")
            )
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._fetches.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return ``run_id, url, n_requests`` with the start time and error of the last request."""
        return self._fetches.read().drop("recovered")
