"""Column expressions for shell glob matching, allowing a different pattern per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    substring,
    transform,
    when,
)

# Tokenize a glob into closed character classes, runs of asterisks and single characters.
_GLOB_TOKEN_PATTERN = r"(?s)\[!?+\]?+[^\]]*\]|\*+|."
# Tokenize a character class into ranges and single characters.
_CHAR_CLASS_TOKEN_PATTERN = r"(?s).-.|."


def _escape_char(character: Column) -> Column:
    return concat(lit(r"\x{"), F.hex(F.ascii(character)), lit("}"))


def _range_to_regex(token: Column) -> Column:
    low = substring(token, 1, 1)
    high = substring(token, -1, 1)
    return when(
        low <= high,
        concat(lit("|["), _escape_char(low), lit("-"), _escape_char(high), lit("]")),
    )


def _char_class_to_regex(token: Column) -> Column:
    members = regexp_extract(token, r"(?s)\[!?(.*)\]", 1)
    ranges = transform(
        regexp_extract_all(members, lit(_CHAR_CLASS_TOKEN_PATTERN), 0), _range_to_regex
    )
    lookahead = when(token.startswith("[!"), "(?!").otherwise("(?=")
    # The first alternative never matches, so a class containing only reversed ranges remains valid.
    return concat(lookahead, lit("(?!)"), array_join(ranges, ""), lit(")."))


def _token_to_regex(token: Column) -> Column:
    return (
        when(token.startswith("*"), ".*")
        .when(token == "?", ".")
        .when(length(token) > 1, _char_class_to_regex(token))
        .otherwise(_escape_char(token))
    )


def glob_to_regex(glob: Column | str) -> Column:
    """Convert a case-sensitive shell glob to an equivalent anchored regex.

    ``*``, ``?``, ``[seq]`` and ``[!seq]`` are wildcards. Braces, backslashes and unclosed brackets
    are matched literally.
    """
    regex_parts = transform(
        regexp_extract_all(glob, lit(_GLOB_TOKEN_PATTERN), 0), _token_to_regex
    )
    return concat(lit(r"(?s)\A"), array_join(regex_parts, ""), lit(r"\z"))


def matches_regex(name: Column | str, regex: Column | str) -> Column:
    """Check a name against a :func:`glob_to_regex` pattern. Unlike ``rlike``, this recompiles only when it changes."""
    return regexp_instr(name, regex) > 0
