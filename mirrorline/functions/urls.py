"""Column expressions for URLs and their corresponding mirror paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_encode,
    when,
)

from mirrorline.functions.text import drop_last_chars, strip_whitespace

# Archive and mirror conventions: the URL scheme stripped from mirror paths, the archive file
# extension, the suffix of the marker for a consumed file, and the listing page size.
SCHEME = "https://"
ARCHIVE_SUFFIX = ".zip"
MARKER_SUFFIX = ".done"
PAGE_SIZE = 1000

# Replacements that convert form encoding to path percent-encoding.
_FORM_TO_PATH_ENCODING = {"+": "%20", "*": "%2A", "%7E": "~", "%2F": "/"}


def line_url(line: Column) -> Column:
    """Strip surrounding whitespace from a manifest line, with a fast path for clean archive URLs."""
    return when(
        line.startswith(SCHEME) & line.endswith(ARCHIVE_SUFFIX), line
    ).otherwise(strip_whitespace(line))


def mirror_path(url: Column | str) -> Column:
    """Convert a URL to a path relative to the mirror root, with the host as the top-level directory."""
    return replace(url, lit(SCHEME), lit(""))


def source_url(path: Column | str) -> Column:
    """Return the source URL of a mirror file."""
    return concat(lit(SCHEME), path)


def is_safe_path(path: Column) -> Column:
    """Check that a path cannot escape the mirror root."""
    return ~(path.startswith("/") | concat(lit("/"), path, lit("/")).contains("/../"))


def is_normalized_path(path: Column) -> Column:
    """Check that a path is safe and has no empty or ``.`` segments, which file systems would collapse."""
    padded_path = concat(lit("/"), path, lit("/"))
    return (
        is_safe_path(path) & ~padded_path.contains("//") & ~padded_path.contains("/./")
    )


def is_marker(path: Column) -> Column:
    """Check whether a mirror path is a marker file."""
    return path.endswith(MARKER_SUFFIX)


def object_path(path: Column) -> Column:
    """Return the object path for a mirror file, stripping the marker suffix if present."""
    return when(is_marker(path), drop_last_chars(path, len(MARKER_SUFFIX))).otherwise(
        path
    )


def paths_covered_by(path: Column) -> Column:
    """Return an array of paths whose downloads can be skipped while this mirror file exists."""
    return when(is_marker(path), array(path, object_path(path))).otherwise(array(path))


def base_name(path: Column | str) -> Column:
    """Return the path segment after the last slash."""
    return substring_index(path, "/", -1)


def parent_directory(path: Column | str) -> Column:
    """Return the parent directory with its trailing slash, or an empty string if the path has no slash."""
    return drop_last_chars(path, length(base_name(path)))


def url_host(url: Column | str) -> Column:
    """Extract the raw host between the first ``://`` and the next slash, or an empty string if there is no scheme."""
    return regexp_extract(url, "://([^/]*)", 1)


def object_url(base_url: str, *key_parts: Column | str) -> Column:
    """Build the unescaped download URL for an object key."""
    return concat(lit(base_url.rstrip("/") + "/"), *key_parts)


def landing_url(base_url: str, prefix: Column | str) -> Column:
    """Build the landing page URL for a directory prefix."""
    return object_url(base_url, lit("?prefix="), prefix)


def percent_encode(text: Column | str) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits and ``-._~/``."""
    encoded = url_encode(text)
    for form_token, path_token in _FORM_TO_PATH_ENCODING.items():
        encoded = replace(encoded, lit(form_token), lit(path_token))
    return encoded


def listing_url(
    endpoint: Column | str,
    prefix: Column | str,
    marker: Column,
    page_size: int = PAGE_SIZE,
) -> Column:
    """Build the listing URL for the page of ``prefix`` after ``marker``, or null if the endpoint is null."""
    marker_param = when(
        length(marker) > 0, concat(lit("&marker="), percent_encode(marker))
    ).otherwise("")
    return concat(
        endpoint,
        lit("?delimiter=/&prefix="),
        percent_encode(prefix),
        lit(f"&max-keys={page_size}"),
        marker_param,
    )
