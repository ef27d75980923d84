"""Tests for crawler jobs against a bucket with paginated listings."""

from dataclasses import replace
from datetime import date

import pytest
from mirrorline.plans.archive import mirror_archive
from mirrorline.sources.hosts import LISTING_POLICY
from mirrorline.sources.sites import LiveSite
from tests.support import BASE_URL, ENDPOINT, to_multiset, create_df, read_zip_members

SYMBOLS = ["A&B+ZUD", "AZUD", "KOR", "ÉZUD"]
SPECS = [
    (1, "pub/SYMBOL/1m/", "*ZUD"),
    (2, "pub/SYMBOL/1m/", "KOR"),
    (3, "pub/SYMBOL/1m/", "none"),
    (4, "pub/", "*"),
]


def manifest(glob):
    return f"pub_SYMBOL_1m_${glob}.txt"


def build_manifest_text(*symbols):
    return "".join(
        f"{BASE_URL}/pub/{symbol}/1m/{n}.zip\n" for symbol in symbols for n in range(3)
    )


@pytest.fixture
def site(web):
    keys = [
        f"pub/{symbol}/1m/{n}.zip{suffix}"
        for symbol in SYMBOLS
        for n in range(3)
        for suffix in ("", ".CHECKSUM")
    ]
    web.objects = dict.fromkeys(keys, b"")
    return LiveSite(
        BASE_URL, web.host(), replace(LISTING_POLICY, backoff_seconds=0), page_size=2
    )


def test_resumed_crawl_requests_only_missing_pages(spark, web, site):
    web.faults = {
        "marker=pub/AZUD/1m/1.zip.CHECKSUM": [503] * 3,
        "/?prefix=pub/KOR/1m/": [503] * 3,
    }
    crawl = site.crawl(
        create_df(
            spark, [(f"pub/{symbol}/1m/",) for symbol in SYMBOLS], "prefix string"
        )
    )
    web.faults, n_prior_requests = {}, len(web.requests())

    listings = site.resume(crawl).listings

    expected = [
        (f"pub/{symbol}/1m/", n + 1, f"{n}.zip") for symbol in SYMBOLS for n in range(3)
    ]
    assert to_multiset(
        listings.entries().select("prefix", "entry_no", "name")
    ) == to_multiset(expected)
    # Expect the last page of the AZUD directory and all three pages of KOR.
    assert (
        sum(
            request["url"].startswith(ENDPOINT)
            for request in web.requests()[n_prior_requests:]
        )
        == 4
    )


# The first two specs select different symbols, but their file names collide once the slash is escaped.
CONFLICTING_SPECS = [
    (1, "pub/SYMBOL/1m/", "[K%2F]OR"),
    (2, "pub/SYMBOL/1m/", "[K/]OR"),
    (3, "pub/SYMBOL/1m/", "[A/]ZUD"),
]


def get_manifest_errors(spark, log):
    return {row.manifest: row.error for row in log.failures(spark).collect()}


def test_hidden_and_conflicting_members_are_mirrored_but_not_merged(
    spark, web, site, mirror, log, tmp_path
):
    web.objects |= {"pub/FOR/1m/0.zip": b"1", ".pub/X/0.zip": b"22"}
    specs_df = create_df(spark, [*CONFLICTING_SPECS, (4, ".pub/SYMBOL/", "*")], "specs")
    report_df = mirror_archive(
        specs_df, site, date(2024, 7, 10), str(tmp_path), mirror, log, web.host()
    )
    assert sorted(report_df.drop("manifest", "n_skipped", "n_failed").collect()) == [
        (1, "complete", 4, 4, 1),
        (2, "complete", 3, 3, 0),
        (3, "complete", 3, 3, 0),
        (4, "complete", 1, 1, 2),
    ]
    assert read_zip_members(tmp_path / "urls/20240710.zip") == [
        (".pub_SYMBOL_$*.txt", f"{BASE_URL}/.pub/X/0.zip\n"),
        (manifest("[A%2F]ZUD"), build_manifest_text("AZUD")),
        (
            manifest("[K%2F]OR"),
            f"{BASE_URL}/pub/FOR/1m/0.zip\n{build_manifest_text('KOR')}",
        ),
    ]
    assert get_manifest_errors(spark, log) == {
        manifest("[K/]OR"): "name taken by another manifest"
    }
