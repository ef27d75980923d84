"""Reports over the download request log.

The schema is ``request_id, run_id, manifest, url, attempt, started_at, elapsed_ms, status, size, error``.
A request succeeded if and only if ``error`` is null. All reports expect the output of :func:`deduplicate_requests`.
Requests can be heavily skewed toward one host, so no report sorts a host's requests in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    posexplode,
    row_number,
    struct,
    when,
)

from mirrorline.execution import materialize
from mirrorline.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    add_micros,
    floor_div,
    floor_time,
    from_micros,
    to_micros,
)
from mirrorline.functions.urls import mirror_path, url_host
from mirrorline.operators.running import with_running_max, with_running_totals

TOO_MANY_REQUESTS = 429


def deduplicate_requests(fetch_log: DataFrame) -> DataFrame:
    """Deduplicate the fetch log on ``request_id``."""
    return fetch_log.dropDuplicates(["request_id"])


def _is_failed() -> Column:
    return col("error").isNotNull()


def _ended_at() -> Column:
    return add_micros(col("started_at"), coalesce("elapsed_ms", lit(0)) * MILLISECOND)


def _bytes_stored() -> Column:
    return coalesce(when(~_is_failed(), col("size")), lit(0))


def get_latest_downloads(requests: DataFrame) -> DataFrame:
    """Return ``path, size, modified_at`` for the latest successful download of each mirror path."""
    download = struct(_ended_at().alias("modified_at"), "request_id", "size")
    return (
        requests.filter(~_is_failed())
        .groupBy(mirror_path("url").alias("path"))
        .agg(F.max(download).alias("last"))
        .select("path", "last.size", "last.modified_at")
    )


def build_run_report(requests: DataFrame) -> DataFrame:
    """Return one row per run with its time range, request count, URL counts by result, bytes and throughput."""
    per_url = requests.groupBy("run_id", "url").agg(
        F.min("started_at").alias("started_at"),
        F.max(_ended_at()).alias("ended_at"),
        count("*").alias("n_requests"),
        bool_or(~_is_failed()).alias("succeeded"),
        bool_or(_is_failed()).alias("failed"),
        F.sum(_bytes_stored()).alias("n_bytes"),
    )
    duration_s = (to_micros(col("ended_at")) - to_micros(col("started_at"))) / SECOND
    return (
        per_url.groupBy("run_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_requests").alias("n_requests"),
            count("*").alias("n_urls"),
            count_if("succeeded").alias("n_downloaded"),
            count_if(~col("succeeded")).alias("n_failed"),
            count_if(col("succeeded") & col("failed")).alias("n_recovered"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .withColumn(
            "bytes_per_second", when(duration_s > 0, col("n_bytes") / duration_s)
        )
    )


def find_retry_policy_violations(
    requests: DataFrame, max_attempts: int = 3, backoff_ms: int = 1000
) -> DataFrame:
    """Return retries that violate the policy: ``too_many``, ``no_predecessor``, ``after_success`` or ``too_soon``.

    A retry's predecessor is the latest request with the same run and URL and the previous attempt number
    that started no later than the retry. This as-of join is implemented as a running maximum, with each request
    exploded into two rows: a retry at its own attempt number and a candidate predecessor at the next.
    """
    group_keys = ["run_id", "url", "step"]
    attempt = col("attempt")
    exploded = materialize(
        requests.select(
            "request_id",
            "run_id",
            "url",
            attempt,
            "elapsed_ms",
            _is_failed().alias("failed"),
            to_micros(col("started_at")).alias("start"),
        )
    ).withColumn("is_retry", explode(array(lit(False), lit(True))))
    exploded = exploded.withColumn(
        "step", attempt + (~col("is_retry")).cast("bigint")
    ).filter(col("step") >= 2)
    candidate = when(
        ~col("is_retry"), struct("start", "request_id", "elapsed_ms", "failed")
    )
    paired = with_running_max(
        exploded,
        group_keys,
        ["start", "is_retry"],
        floor_div(col("start"), MINUTE),
        candidate,
    )

    predecessor = col("max_before")
    wait_ms = (
        floor_div(col("start") - predecessor["start"], MILLISECOND)
        - predecessor["elapsed_ms"]
    )
    violation = (
        when(attempt > max_attempts, "too_many")
        .when(predecessor.isNull(), "no_predecessor")
        .when(~predecessor["failed"], "after_success")
        .when(wait_ms < backoff_ms * F.pow(lit(2), attempt - 2), "too_soon")
    )
    return (
        paired.filter("is_retry")
        .select(
            "request_id",
            "run_id",
            "url",
            attempt,
            violation.alias("violation"),
            wait_ms.alias("wait_ms"),
        )
        .filter(col("violation").isNotNull())
    )


def compute_peak_concurrency(requests: DataFrame, limit: int = 10) -> DataFrame:
    """Return the peak number of concurrent requests per host and hour, and whether it exceeds ``limit``.

    Concurrency is the running total of start events minus end events, computed in one-minute blocks.
    """
    start = to_micros(col("started_at"))
    events = posexplode(array(start, start + col("elapsed_ms") * MILLISECOND)).alias(
        "is_end", "instant"
    )
    deltas = materialize(
        requests.filter(col("elapsed_ms") > 0)
        .withColumn("host", url_host("url"))
        .select("host", events)
        .groupBy("host", "instant")
        .agg(
            F.sum(1 - col("is_end")).alias("n_started"),
            F.sum(1 - 2 * col("is_end")).alias("change"),
        )
    )
    instant = col("instant")
    concurrency = col("load_before") + col("change")
    return (
        with_running_totals(
            deltas, ["host"], ["instant"], floor_div(instant, MINUTE), load="change"
        )
        .filter(col("n_started") > 0)
        .groupBy(
            "host", from_micros(floor_div(instant, HOUR) * HOUR).alias("hour_start")
        )
        .agg(
            F.sum("n_started").alias("n_requests"),
            F.max(concurrency).alias("peak"),
            from_micros(max_by(instant, struct(concurrency, -instant))).alias(
                "peak_at"
            ),
        )
        .withColumn("over_limit", col("peak") > limit)
    )


def find_outage_periods(requests: DataFrame, min_requests: int = 10) -> DataFrame:
    """Return periods of consecutive minutes in each of which a host had at least ``min_requests`` requests and most failed.

    The window runs over one row per outage minute, so partition size is bounded by the time range.
    """
    minute_keys = ["host", "minute"]
    sum_exprs = [
        F.sum("n_requests").alias("n_requests"),
        F.sum("n_failed").alias("n_failed"),
    ]
    per_run = materialize(
        requests.groupBy(
            url_host("url").alias("host"),
            floor_div(to_micros(col("started_at")), MINUTE).alias("minute"),
            "run_id",
        ).agg(count("*").alias("n_requests"), count_if(_is_failed()).alias("n_failed"))
    )
    period_id = col("minute") - row_number().over(
        Window.partitionBy("host").orderBy("minute")
    )
    outage_minutes = (
        per_run.groupBy(*minute_keys)
        .agg(*sum_exprs)
        .filter(
            (col("n_requests") >= min_requests)
            & (col("n_failed") * 2 > col("n_requests"))
        )
        .select(*minute_keys, period_id.alias("period"))
    )
    return (
        per_run.join(outage_minutes, minute_keys)
        .groupBy("host", "period")
        .agg(
            from_micros(F.min("minute") * MINUTE).alias("outage_start"),
            from_micros((F.max("minute") + 1) * MINUTE).alias("outage_end"),
            *sum_exprs,
            count_distinct(when(col("n_failed") > 0, col("run_id"))).alias("n_runs"),
        )
        .drop("period")
    )


def compute_hourly_error_rates(requests: DataFrame) -> DataFrame:
    """Aggregate requests, failures, throttling, retries and bytes per host and hour. Supports streaming input."""
    return (
        requests.groupBy(
            url_host("url").alias("host"),
            floor_time(col("started_at"), HOUR).alias("hour_start"),
        )
        .agg(
            count("*").alias("n_requests"),
            count_if(_is_failed()).alias("n_failed"),
            count_if(col("status") == TOO_MANY_REQUESTS).alias("n_throttled"),
            count_if(col("attempt") > 1).alias("n_retries"),
            F.sum(_bytes_stored()).alias("n_bytes"),
        )
        .withColumn("error_rate", col("n_failed") / col("n_requests"))
    )


def find_exhausted_retries(requests: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Return the ``run_id, url`` pairs that failed every allowed attempt. Supports streaming input.

    ``recovered`` flags pairs that still succeeded, in an extra attempt or a separate fetch.
    """
    failure_flags = {
        f"failed_{attempt}": bool_or(_is_failed() & (col("attempt") == attempt))
        for attempt in range(1, max_attempts + 1)
    }
    return (
        requests.groupBy("run_id", "url")
        .agg(
            count("*").alias("n_requests"),
            F.max(struct("started_at", "request_id", "error")).alias("last"),
            bool_or(~_is_failed()).alias("recovered"),
            *(flag.alias(name) for name, flag in failure_flags.items()),
        )
        .filter(~array_contains(array(*failure_flags), False))
        .select(
            "run_id",
            "url",
            "n_requests",
            col("last.started_at").alias("last_started_at"),
            col("last.error").alias("last_error"),
            "recovered",
        )
    )
