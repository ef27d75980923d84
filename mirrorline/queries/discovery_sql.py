"""DuckDB reference SQL for :mod:`mirrorline.queries.discovery`."""

from mirrorline.queries.recording_sql import MANIFEST_TEXT, PAGES, SPACE

SPEC_STATUSES = """
WITH checked AS (
    SELECT *, CASE WHEN coalesce(pattern, '') = '' THEN 'no_pattern'
                   WHEN coalesce(symbol_glob, '') = '' THEN 'no_glob'
                   WHEN NOT contains(pattern, 'SYMBOL') THEN 'no_placeholder'
                   WHEN NOT ends_with(pattern, '/') THEN 'no_slash' END AS defect,
           if(defect IS NULL, replace(pattern, '/', '_') || '$' || symbol_glob || '.txt', NULL) AS manifest,
           if(defect IS NULL, split_part(pattern, 'SYMBOL', 1), NULL) AS root
    FROM specs
)
SELECT spec_id,
       coalesce(defect, if(spec_id < max(spec_id) OVER (PARTITION BY manifest), 'superseded', 'active')) AS status,
       manifest, root
FROM checked
"""

ACTIVE_SPECS = rf"""
SELECT spec_id, manifest, root, pattern,
       '(?s)' || array_to_string([
           CASE WHEN piece = '*' THEN '.*'
                WHEN piece = '?' THEN '.'
                WHEN length(piece) = 1 THEN regexp_escape(piece)
                ELSE regexp_replace(regexp_replace(piece, '[\\^]', '\\\0', 'g'), '^\[!', '[^') END
           FOR piece IN regexp_extract_all(symbol_glob, '(?s)\[(?:!.|[^!])[^\]]*\]|.')
       ], '') AS symbol_regex
FROM ({SPEC_STATUSES}) JOIN specs USING (spec_id)
WHERE status = 'active'
"""

BUCKET_ENDPOINTS = r"""
SELECT url, nullif(regexp_extract(html, 'var BUCKET_URL = ''([^\n]*?)'';', 1), '') AS endpoint FROM landing_pages
"""

PAGE_SUMMARIES = f"""
SELECT prefix, marker, xml IS NOT NULL AS readable,
       len(regexp_extract_all(xml, '<CommonPrefixes/?>'))::INT AS n_prefixes,
       len(regexp_extract_all(xml, '<Contents/?>'))::INT AS n_keys,
       regexp_matches(xml, '<IsTruncated>{SPACE}*(?i:true){SPACE}*<') AS is_truncated,
       coalesce(
           nullif(regexp_extract(xml, '<NextMarker>([^<]*)', 1), ''),
           nullif(regexp_extract(regexp_split_to_array(xml, '<Contents/?>')[2:][-1], '<Key>([^<]*)', 1), '')
       ) AS next_cursor
FROM ({PAGES})
"""

PAGE_ENTRIES = f"""
WITH names AS (
    SELECT prefix, marker,
           [{{'kind': 'dir', 'name': trim(value[length(prefix) + 1:], '/')}}
            FOR value IN regexp_extract_all(xml, '<CommonPrefixes><Prefix>([^<]*)', 1)]
           || [{{'kind': 'file', 'name': value[length(prefix) + 1:]}}
               FOR value IN regexp_extract_all(xml, '<Key>([^<]*[.]zip)<', 1)] AS listed,
           [entry FOR entry IN listed IF entry.name <> ''] AS entries
    FROM ({PAGES})
)
SELECT prefix, marker, generate_subscripts(entries, 1)::INT AS pos, unnest(entries, recursive := true) FROM names
"""

# One row per page required by a listing. On a listing's last row, `stop` holds the reason pagination ended.
LISTING_STEPS = f"""
WITH RECURSIVE summaries AS MATERIALIZED ({PAGE_SUMMARIES}),
needed AS (
    SELECT DISTINCT prefix, '' AS marker, []::VARCHAR[] AS visited FROM summaries
    UNION ALL
    SELECT prefix, next_cursor, list_append(visited, marker)
    FROM needed JOIN summaries USING (prefix, marker)
    WHERE is_truncated AND next_cursor IS NOT NULL AND NOT list_contains(visited, marker)
)
SELECT prefix, marker, len(visited)::INT + 1 AS page_no, n_keys,
       CASE WHEN list_contains(visited, marker) THEN 'loop'
            WHEN readable IS NULL THEN 'missing'
            WHEN NOT readable THEN 'unreadable'
            WHEN NOT is_truncated THEN 'complete'
            WHEN next_cursor IS NULL THEN 'no_cursor' END AS stop
FROM needed LEFT JOIN summaries USING (prefix, marker)
"""

COMPLETE_LISTINGS = f"""
SELECT prefix
FROM ({LISTING_STEPS}) JOIN ({BUCKET_ENDPOINTS}) ON url = 'https://archive.example/?prefix=' || prefix
WHERE stop IN ('complete', 'no_cursor') AND endpoint IS NOT NULL
"""

DIRECTORY_ENTRIES = f"""
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY page_no, pos) AS entry_no, page_no, kind, name
FROM ({LISTING_STEPS}) JOIN ({PAGE_ENTRIES}) USING (prefix, marker) SEMI JOIN ({COMPLETE_LISTINGS}) USING (prefix)
"""

RESUME_REQUESTS = f"""
SELECT prefix, stop AS reason, page_no - 1 AS pages_read, marker,
       endpoint || '?delimiter=/&prefix=' || replace(url_encode(prefix), '%2F', '/') || '&max-keys=1000'
       || if(marker = '', '', '&marker=' || replace(url_encode(marker), '%2F', '/')) AS url
FROM ({LISTING_STEPS})
LEFT JOIN ({BUCKET_ENDPOINTS}) landing ON landing.url = 'https://archive.example/?prefix=' || prefix
WHERE stop IN ('missing', 'unreadable')
"""

SELECTED_SYMBOLS = f"""
SELECT spec_id, entry_no, name AS symbol, replace(pattern, 'SYMBOL', name) AS prefix
FROM ({ACTIVE_SPECS}) JOIN ({DIRECTORY_ENTRIES}) entries ON entries.prefix = root
WHERE regexp_full_match(name, symbol_regex)
"""

SYMBOL_OBJECTS = f"""
SELECT spec_id, selected.entry_no AS symbol_no, entries.entry_no, symbol, kind,
       'https://archive.example/' || prefix || name AS url
FROM ({SELECTED_SYMBOLS}) selected JOIN ({DIRECTORY_ENTRIES}) entries USING (prefix)
"""

DISCOVERY_SUMMARY = f"""
WITH sizes AS (
    SELECT prefix, count(name) AS n_entries
    FROM ({COMPLETE_LISTINGS}) LEFT JOIN ({DIRECTORY_ENTRIES}) USING (prefix)
    GROUP BY prefix
),
counted AS (
    SELECT spec_id, manifest, roots.n_entries AS n_symbols, count(symbol) AS matched,
           count(symbol) - count(leaves.n_entries) AS broken, coalesce(sum(leaves.n_entries), 0)::BIGINT AS urls
    FROM ({ACTIVE_SPECS})
    LEFT JOIN ({SELECTED_SYMBOLS}) selected USING (spec_id)
    LEFT JOIN sizes roots ON roots.prefix = root
    LEFT JOIN sizes leaves ON leaves.prefix = selected.prefix
    GROUP BY ALL
)
SELECT spec_id, manifest, n_symbols,
       if(n_symbols IS NULL, NULL, matched) AS n_matched,
       if(n_symbols IS NULL, NULL, broken) AS n_broken,
       if(n_symbols IS NULL OR broken > 0, NULL, urls) AS n_urls,
       n_symbols IS NULL OR broken > 0 AS aborted
FROM counted
"""

DISCOVERED_URLS = f"""
SELECT manifest, row_number() OVER (PARTITION BY manifest ORDER BY selected.entry_no, entries.entry_no) AS line_no,
       symbol, 'https://archive.example/' || prefix || name AS url
FROM ({DISCOVERY_SUMMARY})
JOIN ({SELECTED_SYMBOLS}) selected USING (spec_id)
JOIN ({DIRECTORY_ENTRIES}) entries USING (prefix)
WHERE NOT aborted
"""

DISCOVERED_BUNDLE = f"""
WITH members AS (
    SELECT manifest, replace(manifest, '/', '%2F') AS name FROM ({DISCOVERY_SUMMARY})
    WHERE NOT aborted
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY name <> manifest, spec_id DESC) = 1
)
SELECT 'urls/20240710.zip' AS bundle, name AS manifest, count(url) AS n_urls,
       strlen({MANIFEST_TEXT}) AS n_bytes, md5({MANIFEST_TEXT}) AS digest
FROM members LEFT JOIN ({DISCOVERED_URLS}) USING (manifest)
GROUP BY name
"""

DIRECTORY_TREE = f"""
WITH RECURSIVE entries AS MATERIALIZED ({DIRECTORY_ENTRIES}),
reached AS (
    SELECT root, root AS prefix, 0 AS depth FROM ({ACTIVE_SPECS})
    UNION
    SELECT root, prefix || name || '/', depth + 1 FROM reached JOIN entries USING (prefix) WHERE kind = 'dir'
),
contents AS (
    SELECT prefix, count(DISTINCT name) FILTER (kind = 'dir') AS n_dirs,
           count(DISTINCT name) FILTER (kind = 'file') AS n_archives
    FROM ({COMPLETE_LISTINGS}) LEFT JOIN entries USING (prefix)
    GROUP BY prefix
)
SELECT root, prefix, min(depth) AS depth, n_dirs IS NULL AS broken, n_dirs, n_archives
FROM reached LEFT JOIN contents USING (prefix)
GROUP BY ALL
"""
