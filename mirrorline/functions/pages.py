"""Column expressions for parsing archive web pages and XML bucket listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_xml,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

# Matches the JavaScript assignment that defines the bucket endpoint on a landing page.
ENDPOINT_PATTERN = r"var BUCKET_URL = '([^\n]*?)';"

# Fields parsed from a bucket listing. Elements that may repeat within a page are typed as arrays.
LISTING_ROOT = "ListBucketResult"
LISTING_SCHEMA = """
    IsTruncated array<string>,
    NextMarker array<string>,
    CommonPrefixes array<struct<Prefix: array<string>>>,
    Contents array<struct<Key: array<string>, LastModified: string, Size: string>>,
    malformed string
"""
_LISTING_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
}

# from_xml accepts any root element and ignores trailing content, so both are validated separately.
_XML_MISC_PATTERN = r"(?:\s++|<!--.*?-->|<\?.*?\?>)*+"
_DOCTYPE_PATTERN = r"(?:<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*)?>)?"
_LISTING_START_PATTERN = rf"(?s)\A\uFEFF?{_XML_MISC_PATTERN}{_DOCTYPE_PATTERN}{_XML_MISC_PATTERN}<(?:[^\s<>:]+:)?{LISTING_ROOT}[\s/>]"
_ROOT_END_PATTERN = (
    rf"{LISTING_ROOT}(?:(?<=</(?:[^<>]{{1,64}}:)?{LISTING_ROOT})\s*|(?:\s[^<>]*)?/)>"
)
_TRAILING_CONTENT_PATTERN = rf"(?s){_ROOT_END_PATTERN}(?!{_XML_MISC_PATTERN}\z)"
# Sections where tags are literal text. The start of a CDATA section is kept because CDATA is invalid after the root.
_LITERAL_SECTION_PATTERN = r"(?s)(<!\[)CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>"

# from_xml also matches tags case-insensitively. Incorrectly cased names are doubled so they no longer match the schema.
_PARSED_TAGS = (
    "Key|Size|Contents|LastModified|Prefix|CommonPrefixes|IsTruncated|NextMarker"
)
_MISCASED_TAG_PATTERN = (
    rf"(?s)<(?!/?(?:{_PARSED_TAGS})>)"
    rf"(?:(!\[CDATA\[.*?\]\]>)|(/?+(?:[^\s<>:]++:)?+)(?!{_PARSED_TAGS})((?i:{_PARSED_TAGS}))(?=[\s/>]))"
)

_UTC_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|\+00:00)\z"


def bucket_endpoint(html: Column | str) -> Column:
    """Extract the first bucket endpoint from a landing page, or null if missing or empty."""
    return nullif(regexp_extract(html, ENDPOINT_PATTERN, 1), lit(""))


def parse_listing_xml(xml: Column) -> Column:
    """Parse a listing page into a ``LISTING_SCHEMA`` struct.

    Returns null for error pages and other non-listing documents. The struct's
    ``malformed`` field is set if the XML is not well-formed.
    """
    has_trailing_content = xml.rlike(_TRAILING_CONTENT_PATTERN) & regexp_replace(
        xml, _LITERAL_SECTION_PATTERN, "$1"
    ).rlike(_TRAILING_CONTENT_PATTERN)
    listing = when(
        xml.rlike(_LISTING_START_PATTERN) & ~has_trailing_content,
        regexp_replace(xml, _MISCASED_TAG_PATTERN, "<$1$2$3$3"),
    )
    return from_xml(listing, LISTING_SCHEMA, _LISTING_OPTIONS)


def listed_size(text: Column) -> Column:
    """Parse an object size in bytes, returning null unless it consists only of ASCII digits."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def listed_time(text: Column | str) -> Column:
    """Parse an ISO 8601 UTC timestamp from a listing, returning null for any other format."""
    return regexp_extract(text, _UTC_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
