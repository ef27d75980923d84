"""DuckDB reference SQL for the final results of :mod:`mirrorline.queries.streams`."""

from mirrorline.queries.catalog_sql import ARCHIVE_CATALOG
from mirrorline.queries.discovery_sql import LISTING_STEPS
from mirrorline.queries.recording_sql import IS_MIRRORED, REQUESTS

ARCHIVE_QUEUE = f"""
SELECT url, path
FROM (SELECT url, 'archive.example/' || object_key AS path FROM ({ARCHIVE_CATALOG}))
WHERE NOT {IS_MIRRORED}
"""

LISTING_PROGRESS = f"""
WITH steps AS (SELECT *, coalesce(stop, '') NOT IN ('loop', 'missing', 'unreadable') AS was_read FROM ({LISTING_STEPS}))
SELECT prefix, replace(max(stop), 'missing', 'waiting') AS state, count(*) FILTER (was_read)::INT AS pages_read,
       (n_pages - count(*) FILTER (was_read OR stop = 'unreadable'))::INT AS pages_unreached,
       coalesce(sum(n_keys) FILTER (was_read), 0)::BIGINT AS n_keys
FROM steps JOIN (SELECT prefix, count(DISTINCT marker) AS n_pages FROM listing_pages GROUP BY prefix) USING (prefix)
GROUP BY prefix, n_pages
"""

HOURLY_ERROR_RATES = f"""
SELECT host, date_trunc('hour', started_at) AS hour_start, count(*) AS n_requests, count(error) AS n_failed,
       count(*) FILTER (status = 429) AS n_throttled, count(*) FILTER (attempt > 1) AS n_retries,
       coalesce(sum(size) FILTER (error IS NULL), 0)::BIGINT AS n_bytes, n_failed / n_requests AS error_rate
FROM ({REQUESTS})
GROUP BY 1, 2
"""

EXHAUSTED_FETCHES = f"""
SELECT run_id, url, count(*) AS n_requests, max(started_at) AS last_started_at,
       last(error ORDER BY started_at, request_id) AS last_error
FROM ({REQUESTS})
GROUP BY run_id, url
HAVING count(error) = count(*) AND list_has_all(list(attempt), [1, 2, 3])
"""
