"""Column expressions for string manipulation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, left, length, lit

# Unicode whitespace plus the separators U+001C to U+001F. Excludes the byte order mark.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def drop_last_chars(text: Column | str, n_characters: Column | int) -> Column:
    """Remove the last ``n_characters`` code points."""
    return left(text, length(text) - n_characters)
