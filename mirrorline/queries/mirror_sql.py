"""DuckDB reference SQL for :mod:`mirrorline.queries.mirror`."""

from mirrorline.queries.catalog_sql import ARCHIVE_CATALOG, DATED_ARCHIVES, SPEC_MATCHES
from mirrorline.queries.recording_sql import (
    CURRENT_URLS,
    IS_MIRRORED,
    REQUESTS,
    URL_LINES,
)

# Maps a daily archive's `path` column to the path of the monthly archive that covers it.
_MONTHLY_PATH = r"regexp_replace(regexp_replace(path, '/daily/', '/monthly/'), '-\d\d\.zip$', '.zip')"

MISSING_ARCHIVES = f"""
SELECT url, symbol, grain, period_start, size, n_specs
FROM ({DATED_ARCHIVES}) JOIN ({SPEC_MATCHES}) USING (directory, symbol)
WHERE n_specs > 0 AND NOT {IS_MIRRORED}
"""

MONTHLY_FIRST_PLAN = f"""
WITH missing AS (
    SELECT *, if(grain = 'daily' AND contains(object_key, '/daily/'), {_MONTHLY_PATH}, NULL) AS month
    FROM ({DATED_ARCHIVES})
    WHERE NOT {IS_MIRRORED}
),
covered AS (
    SELECT path AS month
    FROM (SELECT month AS path FROM missing)
    WHERE {IS_MIRRORED} OR 'https://' || path IN (SELECT url FROM ({ARCHIVE_CATALOG}))
)
SELECT url, grain, period_start, size, (SELECT count(*) FROM missing days WHERE days.month = planned.path) AS n_replaced
FROM missing planned ANTI JOIN covered USING (month)
"""

MIRROR_COVERAGE = f"""
SELECT ['market_symbol', 'market', 'symbol', 'all'][grouping(archives.market, archives.symbol) + 1] AS level,
       coalesce(archives.market, '') AS market, coalesce(archives.symbol, '') AS symbol,
       count(*) AS n_listed, count(*) FILTER (held) AS n_held, n_held / n_listed AS held_share,
       coalesce(sum(size) FILTER (NOT held), 0)::BIGINT AS bytes_missing,
       min(period_start) FILTER (NOT held) AS oldest_missing
FROM (SELECT *, {IS_MIRRORED} AS held FROM ({DATED_ARCHIVES})) archives
GROUP BY CUBE (archives.market, archives.symbol)
HAVING n_listed > 0
"""

ALIGNED_DAY_RANGES = f"""
WITH daily AS (
    SELECT market, symbol, directory, period_start AS day, bool_or({IS_MIRRORED}) AS held
    FROM ({DATED_ARCHIVES})
    WHERE grain = 'daily'
    GROUP BY 1, 2, 3, 4
),
in_force AS (
    SELECT market, symbol, directory, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily
    GROUP BY 1, 2, 3
),
ready AS (
    SELECT market, symbol, day, day - (row_number() OVER (PARTITION BY market, symbol ORDER BY day))::INT AS run
    FROM in_force LEFT JOIN daily USING (market, symbol, directory, day)
    GROUP BY 1, 2, 3
    HAVING bool_and(coalesce(held, false))
)
SELECT market, symbol, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days
FROM ready
GROUP BY market, symbol, run
"""

DAMAGED_FILES = f"""
SELECT path,
       CASE WHEN listed.modified_at > files.modified_at THEN 'outdated'
            WHEN files.size = 0 AND listed.size > 0 THEN 'empty'
            WHEN files.size < listed.size THEN 'short'
            WHEN files.size > listed.size THEN 'long' END AS problem,
       files.size, listed.size AS listed_size
FROM mirror_files files JOIN ({ARCHIVE_CATALOG}) listed ON path = 'archive.example/' || object_key
WHERE problem IS NOT NULL
"""

ORPHAN_FILES = rf"""
WITH known AS (
    SELECT path FROM ({CURRENT_URLS}) UNION SELECT 'archive.example/' || object_key FROM ({ARCHIVE_CATALOG})
),
files AS (SELECT *, unnest([path, regexp_replace(path, '\.done$', '')]) AS stands_for FROM mirror_files)
SELECT files.path, ends_with(files.path, '.done') AS is_marker, size, max(delivered_at) AS last_listed_at
FROM files
LEFT JOIN known ON known.path = stands_for
LEFT JOIN ({URL_LINES}) lines ON lines.path = stands_for
GROUP BY files.path, size
HAVING count(known.path) = 0
"""

SUPERSEDED_DAILY_FILES = rf"""
WITH days AS (
    SELECT {_MONTHLY_PATH} AS path, size, try_cast(regexp_extract(path, '-(\d{{4}}-\d\d-\d\d)\.zip$', 1) AS DATE) AS day
    FROM mirror_files
    WHERE contains(mirror_files.path, '/daily/')
)
SELECT path AS monthly_path, count(*) AS n_daily, sum(days.size)::BIGINT AS daily_bytes,
       max(monthly.size) AS monthly_size, n_daily = dayofmonth(last_day(max(day))) AS whole_month
FROM days LEFT JOIN mirror_files monthly USING (path)
WHERE day IS NOT NULL AND {IS_MIRRORED}
GROUP BY path
"""

DIRECTORY_USAGE = """
WITH ancestors AS (
    SELECT *, string_split(path, '/') AS segments, unnest(range(1, len(string_split(path, '/'))))::INT AS depth
    FROM mirror_files
)
SELECT array_to_string(segments[:depth], '/') || '/' AS directory, depth,
       count(*) FILTER (path NOT LIKE '%.done') AS n_files, count(*) FILTER (path LIKE '%.done') AS n_markers,
       sum(size)::BIGINT AS n_bytes, max(modified_at) AS newest
FROM ancestors
GROUP BY 1, 2
"""

OPEN_FAILURES = f"""
SELECT url, count(DISTINCT run_id) AS n_runs, count(DISTINCT manifest) AS n_manifests,
       min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at,
       first(error ORDER BY failed_at DESC, error) FILTER (error IS NOT NULL) AS last_error,
       url IN (SELECT url FROM ({ARCHIVE_CATALOG})) AS still_listed
FROM (SELECT *, replace(url, 'https://', '') AS path FROM failures WHERE stage = 'download')
WHERE NOT {IS_MIRRORED}
GROUP BY url
"""

MERGED_INVENTORY = f"""
WITH downloads AS (
    SELECT replace(url, 'https://', '') AS path, size, ended_at
    FROM ({REQUESTS})
    WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY ended_at DESC, request_id DESC) = 1
),
merged AS (
    SELECT path, files.size AS old_size, downloads.size AS new_size, modified_at, ended_at,
           CASE WHEN modified_at IS NULL THEN 'inserted'
                WHEN ended_at > modified_at THEN 'updated'
                ELSE 'kept' END AS action
    FROM mirror_files files FULL JOIN downloads USING (path)
)
SELECT path, if(action = 'kept', old_size, new_size) AS size, greatest(modified_at, ended_at) AS modified_at, action
FROM merged
"""
