"""Shared DuckDB subqueries and expressions over the recorded tables.

Each ``*_sql`` module is an independent reference implementation of the corresponding Spark query
module, and the tests compare their results. DuckDB has no XML parser, so pages are parsed with regexes
that cover standard bucket responses; XML edge cases are tested against a real parser instead.
"""

# Unicode whitespace and the separators U+001C to U+001F.
SPACE = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"

URL_LINES = f"""
SELECT *, replace(url, 'https://', '') AS path
FROM (
    SELECT manifest, delivered_at, line_no, regexp_replace(line, '^{SPACE}+|{SPACE}+$', '', 'g') AS url
    FROM manifest_lines
)
WHERE url <> ''
"""

LATEST_DELIVERIES = "SELECT manifest, max(delivered_at) AS delivered_at FROM manifest_lines GROUP BY manifest"

CURRENT_URLS = f"SELECT * FROM ({URL_LINES}) JOIN ({LATEST_DELIVERIES}) USING (manifest, delivered_at)"

# Predicates on a `path` column.
IS_UNSAFE = "(starts_with(path, '/') OR list_contains(string_split(path, '/'), '..'))"
IS_MIRRORED = "(path IN (SELECT path FROM mirror_files) OR path || '.done' IN (SELECT path FROM mirror_files))"

# Aggregate expression that builds a manifest's text from its `url` values, ordered by `line_no`.
MANIFEST_TEXT = "coalesce(string_agg(url || chr(10), '' ORDER BY line_no), '')"

# Deduplicated pages with namespace prefixes stripped and ampersands decoded. `xml` is null for unreadable pages.
PAGES = r"""
SELECT prefix, marker,
       CASE WHEN regexp_full_match(xml, '(?s)(<\?xml[^>]*>)?\s*<ListBucketResult[ >].*</ListBucketResult>\s*')
            THEN regexp_replace(xml, '&(amp|#38);', '&', 'g') END AS xml
FROM (SELECT DISTINCT prefix, marker, regexp_replace(xml, '<(/?)\w+:', '<\1', 'g') AS xml FROM listing_pages)
"""

REQUESTS = """
SELECT DISTINCT *, regexp_extract(url, '://([^/]*)', 1) AS host,
       started_at + to_milliseconds(coalesce(elapsed_ms, 0)) AS ended_at
FROM fetch_log
"""

# Objects that can be fetched within three attempts, with the first successful attempt for each.
FETCHABLE_OBJECTS = """
SELECT url, min(attempt)::INT AS attempts, any_value(length(hex(content)) // 2) AS size,
       any_value(md5(content)) AS digest
FROM (SELECT url, content, unnest([1, 2, 3]) AS attempt FROM remote_objects)
ANTI JOIN remote_faults USING (url, attempt)
GROUP BY url
"""

# Sync outcome for each row of `wanted`, a relation the caller must define with `url` and `path` columns.
SYNC_OUTCOMES = f"""
SELECT judged.* EXCLUDE (settled),
       coalesce(settled, if(fetched.url IS NULL, 'failed', 'downloaded')) AS status,
       if(settled IS NULL, coalesce(attempts, 3), 0) AS attempts,
       if(settled IS NULL, size, NULL) AS size,
       if(settled IS NULL, digest, NULL) AS digest
FROM (SELECT *, CASE WHEN {IS_UNSAFE} THEN 'failed' WHEN {IS_MIRRORED} THEN 'skipped' END AS settled FROM wanted) judged
LEFT JOIN ({FETCHABLE_OBJECTS}) fetched ON judged.url = fetched.url
"""
