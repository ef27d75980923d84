"""DuckDB reference SQL for :mod:`mirrorline.queries.manifests`."""

from mirrorline.queries.recording_sql import (
    CURRENT_URLS,
    IS_UNSAFE,
    LATEST_DELIVERIES,
    MANIFEST_TEXT,
    URL_LINES,
)

WRITTEN_MANIFESTS = f"""
SELECT manifest, count(url) AS n_urls, md5({MANIFEST_TEXT}) AS digest
FROM ({LATEST_DELIVERIES}) LEFT JOIN ({CURRENT_URLS}) USING (manifest)
GROUP BY manifest
"""

DAILY_BUNDLES = f"""
WITH members AS (
    SELECT strftime(delivered_at, 'urls/%Y%m%d.zip') AS bundle, manifest, max(delivered_at) AS delivered_at
    FROM manifest_lines
    GROUP BY 1, 2
)
SELECT bundle, manifest, count(url) AS n_urls, strlen({MANIFEST_TEXT}) AS n_bytes, md5({MANIFEST_TEXT}) AS digest
FROM members LEFT JOIN ({URL_LINES}) USING (manifest, delivered_at)
GROUP BY bundle, manifest
"""

URL_VALIDATION_RESULTS = f"""
SELECT url, path,
       CASE WHEN {IS_UNSAFE} THEN 'unsafe'
            WHEN url NOT LIKE 'https://%' THEN 'not_https'
            WHEN url NOT LIKE 'https://archive.example/%' THEN 'other_host'
            WHEN url NOT LIKE '%.zip' THEN 'not_zip'
            ELSE 'ok' END AS verdict,
       count(*) AS n_lines
FROM ({URL_LINES})
GROUP BY url, path
"""

DEDUPLICATED_URLS = f"""
WITH kept AS (
    SELECT url, manifest, line_no, count(*) OVER (PARTITION BY url) - 1 AS n_dropped
    FROM ({CURRENT_URLS})
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY manifest, line_no) = 1
)
SELECT url, manifest, row_number() OVER (PARTITION BY manifest ORDER BY line_no) AS url_no, n_dropped FROM kept
"""

MANIFEST_CHANGES = f"""
WITH deliveries AS (
    SELECT *, lead(delivered_at) OVER (PARTITION BY manifest ORDER BY delivered_at) AS next_at
    FROM (SELECT DISTINCT manifest, delivered_at FROM manifest_lines)
),
listed AS (SELECT manifest, delivered_at, url FROM ({URL_LINES})),
listed_before AS (
    SELECT manifest, next_at, url FROM listed JOIN deliveries USING (manifest, delivered_at) WHERE next_at IS NOT NULL
)
SELECT *, 'added' AS change FROM (FROM listed EXCEPT FROM listed_before)
UNION ALL
SELECT *, 'removed' FROM (FROM listed_before EXCEPT FROM listed)
"""

MANIFEST_OVERLAP = f"""
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY manifest) AS n_urls
    FROM (SELECT DISTINCT manifest, url FROM ({CURRENT_URLS}) WHERE url LIKE 'https://%')
)
SELECT a.manifest AS manifest_a, b.manifest AS manifest_b, a.n_urls AS n_a, b.n_urls AS n_b, count(*) AS n_shared,
       n_shared / (n_a + n_b - n_shared) AS jaccard, n_shared IN (n_a, n_b) AS nested
FROM sets a JOIN sets b ON a.url = b.url AND a.manifest < b.manifest
GROUP BY 1, 2, 3, 4
"""

URL_REGISTRY = f"""
SELECT manifest, url, min(lines.delivered_at) AS first_seen, max(lines.delivered_at) AS last_seen,
       count(DISTINCT lines.delivered_at) AS n_deliveries,
       bool_or(lines.delivered_at = latest.delivered_at) AS is_current
FROM ({URL_LINES}) lines JOIN ({LATEST_DELIVERIES}) latest USING (manifest)
GROUP BY manifest, url
"""
