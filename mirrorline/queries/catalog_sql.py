"""DuckDB SQL equivalents of the queries in :mod:`mirrorline.queries.catalog`."""

from mirrorline.queries.discovery_sql import ACTIVE_SPECS
from mirrorline.queries.recording_sql import PAGES

ARCHIVE_CATALOG = rf"""
WITH listed AS (
    SELECT regexp_extract(element, '<Key>([^<]*)', 1) AS object_key,
           try_cast(regexp_extract(element, '<Size>(\d+)<', 1) AS BIGINT) AS size,
           try_cast(regexp_extract(element, '<LastModified>([\d-]+T[\d:.]+)Z<', 1) AS TIMESTAMP) AS modified_at
    FROM (SELECT unnest(regexp_extract_all(xml, '(?s)<Contents>.*?</Contents>')) AS element FROM ({PAGES}))
),
newest AS (
    SELECT *, regexp_extract(
        object_key, '(?:^|/)([^/-]+)-[^/-]+-(\d{{4}}-\d\d)(-\d\d)?\.zip$', ['symbol', 'month', 'day']
    ) AS parts
    FROM listed
    WHERE ends_with(object_key, '.zip')
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC NULLS LAST, size DESC NULLS LAST) = 1
),
named AS (
    SELECT *, try_cast(parts['month'] || if(parts['day'] = '', '-01', parts['day']) AS DATE) AS period_start FROM newest
)
SELECT object_key, 'https://archive.example/' || object_key AS url,
       regexp_extract(object_key, '(?s).*/') AS directory,
       if(len(string_split(object_key, '/')) > 2, split_part(object_key, '/', 2), '') AS market,
       if(period_start IS NULL, NULL, parts['symbol']) AS symbol,
       if(period_start IS NULL, NULL, if(parts['day'] = '', 'monthly', 'daily')) AS grain,
       period_start, size, modified_at
FROM named
"""

DATED_ARCHIVES = f"SELECT *, 'archive.example/' || object_key AS path FROM ({ARCHIVE_CATALOG}) WHERE grain IS NOT NULL"

CALENDAR_GAPS = f"""
WITH periods AS (
    SELECT directory, grain, period_start, if(grain = 'daily', INTERVAL 1 DAY, INTERVAL 1 MONTH) AS step,
           lead(period_start) OVER (PARTITION BY directory, grain ORDER BY period_start) AS following
    FROM ({DATED_ARCHIVES})
)
SELECT directory, grain, (period_start + step)::DATE AS gap_start, (following - step)::DATE AS gap_end,
       date_diff(if(grain = 'daily', 'day', 'month'), period_start, following)::INT - 1 AS n_missing
FROM periods
WHERE period_start + step < following
"""

SYMBOL_LIFETIMES = f"""
WITH daily AS (
    SELECT *, max(period_start) OVER (PARTITION BY market, symbol, directory) AS directory_end,
           max(period_start) OVER (PARTITION BY market, symbol) AS symbol_end,
           max(period_start) OVER (PARTITION BY market) AS market_end
    FROM ({DATED_ARCHIVES})
    WHERE grain = 'daily'
)
SELECT market, symbol, min(period_start) AS first_day, max(period_start) AS last_day,
       count(DISTINCT period_start) AS n_days, count(DISTINCT directory) AS n_directories,
       count(DISTINCT directory) FILTER (directory_end < symbol_end) AS n_lagging,
       max(market_end - symbol_end)::INT AS days_behind
FROM daily
GROUP BY market, symbol
"""

UNUSUAL_SIZES = f"""
SELECT object_key, size, median(size) OVER (PARTITION BY directory) AS median_size,
       if(size < median_size, 'small', 'large') AS verdict
FROM ({DATED_ARCHIVES})
WHERE size IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY directory) >= 5 AND size NOT BETWEEN median_size / 4 AND median_size * 4
"""

PUBLICATION_LAG = f"""
WITH lags AS (
    SELECT market, grain, period_start + if(grain = 'daily', INTERVAL 1 DAY, INTERVAL 1 MONTH) AS period_end,
           floor((epoch_us(modified_at) - epoch_us(period_end)) / 1e6)::BIGINT AS seconds
    FROM ({DATED_ARCHIVES})
    WHERE modified_at IS NOT NULL
)
SELECT market, grain, len(sorted) AS n_archives, sorted[(n_archives + 1) // 2] AS median_s,
       sorted[(19 * n_archives + 19) // 20] AS p95_s, sorted[-1] AS max_s
FROM (SELECT market, grain, list(seconds ORDER BY seconds) AS sorted FROM lags GROUP BY market, grain)
"""

# For each directory and symbol, count the active specs that match the directory and those that also select the symbol.
SPEC_MATCHES = f"""
SELECT directory, symbol, count(spec_id) AS n_patterns,
       count(spec_id) FILTER (regexp_full_match(symbol, symbol_regex)) AS n_specs
FROM (SELECT DISTINCT directory, symbol FROM ({DATED_ARCHIVES}))
LEFT JOIN ({ACTIVE_SPECS}) ON replace(pattern, 'SYMBOL', symbol) = directory
GROUP BY directory, symbol
"""

UNSELECTED_SYMBOLS = f"""
SELECT directory, symbol, if(n_patterns > 0, 'no_glob', 'no_pattern') AS reason, count(*) AS n_archives,
       coalesce(sum(size), 0)::BIGINT AS n_bytes, max(period_start) AS newest
FROM ({DATED_ARCHIVES}) JOIN ({SPEC_MATCHES}) USING (directory, symbol)
WHERE n_specs = 0
GROUP BY ALL
"""

CHECKSUM_RESULTS = """
WITH published AS (
    SELECT url, regexp_extract(hex(content), '^((?:3[0-9]|[46][1-6]){64})(?:$|20|0[9A-D])', 1) AS digits,
           nullif(lower(decode(unhex(digits))), '') AS expected
    FROM remote_objects
)
SELECT archives.url, sha256(content) AS actual, expected,
       CASE WHEN published.url IS NULL THEN 'no_sidecar'
            WHEN expected IS NULL THEN 'bad_sidecar'
            WHEN expected = actual THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM remote_objects archives LEFT JOIN published ON published.url = archives.url || '.CHECKSUM'
WHERE ends_with(archives.url, '.zip')
"""
