"""DuckDB reference SQL for :mod:`mirrorline.queries.sync`."""

from mirrorline.queries.catalog_sql import CHECKSUM_RESULTS
from mirrorline.queries.discovery_sql import DISCOVERED_URLS, DISCOVERY_SUMMARY
from mirrorline.queries.mirror_sql import DAMAGED_FILES, MISSING_ARCHIVES
from mirrorline.queries.recording_sql import (
    CURRENT_URLS,
    FETCHABLE_OBJECTS,
    IS_MIRRORED,
    IS_UNSAFE,
    LATEST_DELIVERIES,
    SYNC_OUTCOMES,
    URL_LINES,
)

_STATUS_COUNTS = """
count(status) AS n_urls, count(*) FILTER (status = 'skipped') AS n_skipped,
count(*) FILTER (status = 'downloaded') AS n_downloaded, count(*) FILTER (status = 'failed') AS n_failed
"""
_THIRD_ATTEMPT_FAULTS = (
    "SELECT url, error AS fault FROM remote_faults WHERE attempt = 3"
)

PENDING_OBJECTS = f"""
SELECT url, path, NOT {IS_UNSAFE} AS is_safe, count(*) AS n_lines, count(DISTINCT manifest) AS n_manifests
FROM ({CURRENT_URLS})
WHERE NOT {IS_MIRRORED}
GROUP BY url, path
"""

FETCH_RESULTS = f"""
SELECT url, coalesce(attempts, 3) AS attempts, size, digest,
       if(size IS NULL, coalesce(fault, 'HTTP 404'), NULL) AS error
FROM (SELECT DISTINCT url FROM ({URL_LINES}))
LEFT JOIN ({FETCHABLE_OBJECTS}) USING (url)
LEFT JOIN ({_THIRD_ATTEMPT_FAULTS}) USING (url)
"""

CATALOG_DOWNLOADS = f"""
SELECT url, listed_size,
       if(is_unsafe OR size IS NULL, 'failed', 'downloaded') AS status,
       if(is_unsafe, 0, coalesce(attempts, 3)) AS attempts,
       if(is_unsafe, NULL, size) AS size, if(is_unsafe, NULL, digest) AS digest,
       CASE WHEN is_unsafe THEN 'unsafe path' WHEN size IS NULL THEN coalesce(fault, 'HTTP 404') END AS error
FROM (SELECT url, size AS listed_size, contains(url, '/../') AS is_unsafe FROM ({MISSING_ARCHIVES}))
LEFT JOIN ({FETCHABLE_OBJECTS}) USING (url)
LEFT JOIN ({_THIRD_ATTEMPT_FAULTS}) USING (url)
"""

LINE_OUTCOMES = f"WITH wanted AS (SELECT manifest, line_no, url, path FROM ({CURRENT_URLS})) {SYNC_OUTCOMES}"

MANIFEST_STATUS = f"""
SELECT manifest, delivered_at, {_STATUS_COUNTS}, n_failed = 0 AS complete, n_failed = 0 AND blocked IS NULL AS retired
FROM ({LATEST_DELIVERIES})
LEFT JOIN ({LINE_OUTCOMES}) USING (manifest)
LEFT JOIN (SELECT DISTINCT manifest, true AS blocked FROM failures WHERE stage = 'download') USING (manifest)
GROUP BY manifest, delivered_at, blocked
"""

FAILURES_AFTER_SYNC = f"""
SELECT run_id, stage, manifest, url, attempts, error
FROM failures
WHERE run_id <> 'sync-20240710' OR stage <> 'download'
UNION ALL
SELECT DISTINCT 'sync-20240710', 'download', manifest, url, attempts,
       if(attempts = 0, 'unsafe path', coalesce(fault, 'HTTP 404'))
FROM ({LINE_OUTCOMES}) LEFT JOIN ({_THIRD_ATTEMPT_FAULTS}) USING (url)
WHERE status = 'failed'
"""

FAILURE_LISTS = """
SELECT DISTINCT if(stage = 'listing', 'failed.txt', coalesce(manifest, 'unknown') || '.failed') AS failure_list, url
FROM failures
WHERE stage IN ('listing', 'download')
"""

RETRY_OUTCOMES = f"""
WITH wanted AS (
    SELECT url, replace(url, 'https://', '') AS path, count(DISTINCT run_id) AS n_runs
    FROM failures
    WHERE stage = 'download'
    GROUP BY url
)
SELECT url, n_runs, status, attempts, size FROM ({SYNC_OUTCOMES})
"""

STABLE_SYNC = f"""
WITH pending AS (SELECT url, path FROM ({PENDING_OBJECTS}) WHERE is_safe),
chances AS (
    SELECT url, 1 AS attempt FROM remote_objects
    UNION
    SELECT url, attempt + 1 FROM remote_faults WHERE attempt >= 1
    EXCEPT
    SELECT url, attempt FROM remote_faults
),
reachable AS (
    SELECT path, (min(attempt) + 2) // 3 AS round_no, min(attempt) AS attempt,
           arg_min(length(hex(content)) // 2, attempt) AS size
    FROM pending JOIN chances USING (url) JOIN remote_objects USING (url)
    GROUP BY path
),
fruitless AS (SELECT 1 AS round_no UNION SELECT round_no + 1 FROM reachable EXCEPT SELECT round_no FROM reachable)
SELECT path, round_no, attempt, size
FROM (SELECT DISTINCT path FROM pending)
LEFT JOIN (FROM reachable WHERE round_no < (SELECT min(round_no) FROM fruitless)) USING (path)
"""

REPAIRS = f"""
SELECT path, problem, damaged.size AS old_size, url IS NOT NULL AS repaired, coalesce(attempts, 3) AS attempts,
       fetched.size AS new_size, digest
FROM ({DAMAGED_FILES}) damaged LEFT JOIN ({FETCHABLE_OBJECTS}) fetched ON url = 'https://' || path
"""

DOWNLOAD_VERIFICATION_RESULTS = f"""
SELECT url, actual, if(sidecar IS NULL, NULL, expected) AS expected,
       CASE WHEN sidecar IS NOT NULL THEN verdict WHEN fault IS NULL THEN 'no_sidecar' ELSE 'unverified' END AS verdict,
       if(sidecar IS NULL, fault, NULL) AS error
FROM ({CHECKSUM_RESULTS})
SEMI JOIN (FROM ({LINE_OUTCOMES}) WHERE status = 'downloaded') USING (url)
LEFT JOIN (SELECT url AS sidecar FROM ({FETCHABLE_OBJECTS})) ON sidecar = url || '.CHECKSUM'
LEFT JOIN (SELECT url AS faulty, error AS fault FROM remote_faults WHERE attempt = 3 AND error <> 'HTTP 404')
    ON faulty = url || '.CHECKSUM'
"""

SPEC_OUTCOMES = f"""
WITH wanted AS (
    SELECT manifest, url, replace(url, 'https://', '') AS path,
           row_number() OVER (PARTITION BY manifest, url) AS copy_no
    FROM ({DISCOVERED_URLS})
),
counted AS (
    SELECT spec_id, manifest, aborted, {_STATUS_COUNTS},
           coalesce(sum(size) FILTER (copy_no = 1), 0)::BIGINT AS bytes_downloaded
    FROM (SELECT spec_id, manifest, aborted FROM ({DISCOVERY_SUMMARY})) LEFT JOIN ({SYNC_OUTCOMES}) USING (manifest)
    GROUP BY spec_id, manifest, aborted
)
SELECT spec_id, manifest,
       CASE WHEN aborted THEN 'aborted' WHEN n_failed > 0 THEN 'incomplete' ELSE 'complete' END AS state,
       n_urls, n_skipped, n_downloaded, n_failed, bytes_downloaded
FROM counted
"""
