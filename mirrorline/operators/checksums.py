"""Verify archives against their sidecar checksum files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, decode, lower, regexp_extract, sha2, substring

from mirrorline.functions.text import drop_last_chars
from mirrorline.functions.urls import ARCHIVE_SUFFIX

SIDECAR_SUFFIX = ".CHECKSUM"

_VERDICT_EXPR = """
    CASE WHEN published IS NULL THEN 'no_sidecar'
         WHEN published = '' THEN 'bad_sidecar'
         WHEN published = actual THEN 'match'
         ELSE 'mismatch' END
"""


def compare_checksums(digests: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Compare SHA-256 digests (``url, actual``) with their sidecar files (``url, content``).

    Adds ``expected`` and ``verdict``. The verdict is ``match``, ``mismatch``, ``no_sidecar``, or
    ``bad_sidecar`` if the sidecar does not begin with a digest.
    """
    content_prefix = decode(substring("content", 1, 65), "ISO-8859-1")
    published_digests = sidecars.select(
        drop_last_chars("url", len(SIDECAR_SUFFIX)).alias("url"),
        lower(regexp_extract(content_prefix, r"\A(\p{XDigit}{64})(?:\s|\z)", 1)).alias(
            "published"
        ),
    )
    return digests.join(published_digests.hint("merge"), "url", "left").selectExpr(
        "url",
        "actual",
        "nullif(published, '') AS expected",
        f"{_VERDICT_EXPR} AS verdict",
    )


def verify_checksums(objects: DataFrame) -> DataFrame:
    """Verify each archive in ``url, content`` rows. Content is hashed before the join, so only digests are shuffled."""
    url = col("url")
    digests = objects.filter(url.endswith(ARCHIVE_SUFFIX)).select(
        url, sha2("content", 256).alias("actual")
    )
    return compare_checksums(digests, objects.filter(url.endswith(SIDECAR_SUFFIX)))
