"""DuckDB reference SQL for :mod:`mirrorline.queries.request_log`."""

from mirrorline.queries.recording_sql import REQUESTS

RUN_REPORT = f"""
WITH runs AS (
    SELECT run_id, min(started_at) AS started_at, max(ended_at) AS ended_at, count(*) AS n_requests,
           count(DISTINCT url) AS n_urls, count(DISTINCT url) FILTER (error IS NULL) AS n_downloaded,
           n_urls - n_downloaded AS n_failed, count(DISTINCT url) FILTER (error IS NOT NULL) - n_failed AS n_recovered,
           coalesce(sum(size) FILTER (error IS NULL), 0)::BIGINT AS n_bytes
    FROM ({REQUESTS})
    GROUP BY run_id
)
SELECT *, if(ended_at > started_at, n_bytes / epoch(ended_at - started_at), NULL) AS bytes_per_second FROM runs
"""

RETRY_VIOLATIONS = f"""
WITH requests AS ({REQUESTS}),
judged AS (
    SELECT retry.request_id, retry.run_id, retry.url, retry.attempt,
           (epoch_us(retry.started_at) - epoch_us(earlier.started_at)) // 1000 - earlier.elapsed_ms AS wait_ms,
           CASE WHEN retry.attempt > 3 THEN 'too_many'
                WHEN earlier.request_id IS NULL THEN 'no_predecessor'
                WHEN earlier.error IS NULL THEN 'after_success'
                WHEN wait_ms < if(retry.attempt = 2, 1000, 2000) THEN 'too_soon' END AS violation
    FROM requests retry
    LEFT JOIN requests earlier
        ON earlier.run_id = retry.run_id AND earlier.url = retry.url AND earlier.attempt = retry.attempt - 1
        AND earlier.started_at <= retry.started_at
    WHERE retry.attempt >= 2
    QUALIFY row_number() OVER (
        PARTITION BY retry.request_id ORDER BY earlier.started_at DESC, earlier.request_id DESC
    ) = 1
)
SELECT request_id, run_id, url, attempt, violation, wait_ms FROM judged WHERE violation IS NOT NULL
"""

PEAK_CONCURRENCY = f"""
WITH requests AS (FROM ({REQUESTS}) WHERE elapsed_ms > 0),
loads AS (
    SELECT this.request_id, this.host, this.started_at, count(*) AS in_flight
    FROM requests this
    JOIN requests other
        ON other.host = this.host AND other.started_at <= this.started_at AND this.started_at < other.ended_at
    GROUP BY ALL
)
SELECT host, date_trunc('hour', started_at) AS hour_start, count(*) AS n_requests, max(in_flight) AS peak,
       first(started_at ORDER BY in_flight DESC, started_at) AS peak_at, peak > 10 AS over_limit
FROM loads
GROUP BY 1, 2
"""

OUTAGE_PERIODS = f"""
WITH requests AS (SELECT *, date_trunc('minute', started_at) AS minute FROM ({REQUESTS})),
bad_minutes AS (
    SELECT host, minute, minute - to_minutes(row_number() OVER (PARTITION BY host ORDER BY minute)) AS period
    FROM requests
    GROUP BY host, minute
    HAVING count(*) >= 10 AND count(error) > count(*) / 2
)
SELECT host, min(minute) AS outage_start, max(minute) + INTERVAL 1 MINUTE AS outage_end, count(*) AS n_requests,
       count(error) AS n_failed, count(DISTINCT run_id) FILTER (error IS NOT NULL) AS n_runs
FROM requests JOIN bad_minutes USING (host, minute)
GROUP BY host, period
"""
