"""Column expressions for dataset patterns such as ``pub/daily/bars/SYMBOL/1m/``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, substring_index, translate, when

# Symbol placeholder in dataset patterns, and the manifest file extension.
PLACEHOLDER = "SYMBOL"
MANIFEST_SUFFIX = ".txt"


def root_prefix(pattern: Column | str) -> Column:
    """Return the prefix before the first placeholder, which is the parent directory of all symbols."""
    return substring_index(pattern, PLACEHOLDER, 1)


def pattern_suffix(pattern: Column | str) -> Column:
    """Return the suffix after the last placeholder."""
    return substring_index(pattern, PLACEHOLDER, -1)


def expand_prefix(pattern: Column | str, symbol: Column | str) -> Column:
    """Build a symbol's directory prefix by replacing every placeholder with the literal symbol."""
    return replace(pattern, lit(PLACEHOLDER), symbol)


def manifest_name(pattern: Column | str, symbol_glob: Column | str) -> Column:
    """Name of a spec's manifest, such as ``pub_daily_bars_SYMBOL_1m_$*ZUD.txt``."""
    return concat(
        translate(pattern, "/", "_"), lit("$"), symbol_glob, lit(MANIFEST_SUFFIX)
    )


def manifest_file_name(manifest: Column | str) -> Column:
    """Escape a manifest name for use as a single path segment.

    Most names are unchanged. Slashes (which globs may contain) and the names ``.`` and
    ``..`` are percent-encoded to prevent path traversal outside the manifest directory.
    """
    escaped = replace(manifest, lit("/"), lit("%2F"))
    return when(
        escaped.isin(".", ".."), replace(escaped, lit("."), lit("%2E"))
    ).otherwise(escaped)
