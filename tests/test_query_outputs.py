"""Test the side outputs of queries (failure logs and quarantined rows) by reading them back from disk."""

import pytest

from mirrorline.queries import discovery, manifests
from mirrorline.queries.recording import Recording
from mirrorline.sources.run_log import RunLog
from tests.odd_tables import DST_GAP_TIMESTAMP
from tests.support import (
    BASE_URL,
    ENDPOINT,
    LANDING_HTML,
    to_multiset,
    build_listing_xml,
    write_table,
)


@pytest.fixture
def tables(tmp_path, monkeypatch):
    """Write small input tables and redirect each query output to a sibling directory named after its purpose."""
    monkeypatch.setattr(
        Recording, "new_folder", lambda _, purpose: f"{tmp_path}/{purpose}"
    )
    records = {
        "landing_pages": [
            (f"{BASE_URL}/?prefix=cut/", LANDING_HTML),
            (f"{BASE_URL}/?prefix=bare/", "<html>"),
        ],
        "listing_pages": [
            ("cut/", "", "<ListBucket", 2, None, DST_GAP_TIMESTAMP),
            ("bare/", "", build_listing_xml(), 1, None, DST_GAP_TIMESTAMP),
        ],
        "manifest_lines": [
            ("m.txt", DST_GAP_TIMESTAMP, 1, f"{BASE_URL}/a.zip"),
            ("m.txt", DST_GAP_TIMESTAMP, 2, " https://h/../b.zip"),
        ],
    }
    for name, rows in records.items():
        write_table(tmp_path / f"{name}.parquet", rows, name)
    return str(tmp_path)


def read_failures(spark, tables_dir):
    return to_multiset(
        RunLog(f"{tables_dir}/log")
        .failures(spark)
        .select("stage", "url", "attempts", "error")
    )


def test_page_without_endpoint_is_logged_as_failure(spark, tables):
    discovery.resolve_endpoints(spark, tables)
    assert read_failures(spark, tables) == to_multiset(
        [("listing", f"{BASE_URL}/?prefix=bare/", None, "no bucket endpoint")]
    )


def test_malformed_page_is_quarantined_with_raw_xml(spark, tables):
    discovery.parse_listings(spark, tables)
    quarantined_df = RunLog(f"{tables}/log").quarantined(spark, "pages")
    assert quarantined_df.select("prefix", "marker", "xml").collect() == [
        ("cut/", "", "<ListBucket")
    ]


def test_listing_failures_are_logged(spark, tables):
    discovery.list_prefixes(spark, tables)
    assert read_failures(spark, tables) == to_multiset(
        [
            ("listing", f"{BASE_URL}/?prefix=bare/", None, "no bucket endpoint"),
            (
                "listing",
                f"{ENDPOINT}?delimiter=/&prefix=cut/&max-keys=1000",
                2,
                "listing page unreadable",
            ),
        ]
    )


def test_unsafe_lines_are_quarantined(spark, tables):
    manifests.validate_urls(spark, tables)
    quarantined_df = RunLog(f"{tables}/log").quarantined(spark, "unsafe_lines")
    assert quarantined_df.select("manifest", "line_no", "url").collect() == [
        ("m.txt", 2, "https://h/../b.zip")
    ]
