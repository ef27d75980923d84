"""Test bundle queries against brute-force implementations, since SQL cannot read ZIP files."""

import hashlib
from collections import Counter

from mirrorline.queries import discovery, discovery_sql, manifests, streams
from tests.support import to_multiset, run_sql
from tests.unpacked_bundles import is_manifest, get_latest_manifests, unpack_each_bundle


def encode_manifest(urls):
    return "".join(f"{url}\n" for url in urls).encode()


def test_audit_bundles(spark, tables_dir):
    n_current = Counter(
        bundle for bundle, _ in get_latest_manifests(tables_dir).values()
    )
    expected = []
    for bundle, members in unpack_each_bundle(tables_dir).items():
        if members is None:
            expected.append((bundle, False, None, None, None, None, None))
            continue
        url_counts = list(
            {name: len(urls) for name, urls in members if is_manifest(name)}.values()
        )
        n_ignored = sum(not is_manifest(name) for name, _ in members)
        expected.append(
            (
                bundle,
                True,
                len(url_counts),
                n_ignored,
                sum(url_counts),
                url_counts.count(0),
                n_current[bundle],
            )
        )
    assert to_multiset(manifests.audit_bundles(spark, tables_dir)) == to_multiset(
        expected
    )


def test_stream_bundles(spark, tables_dir):
    n_bundles = Counter(
        name
        for members in unpack_each_bundle(tables_dir).values()
        for name in dict(members or [])
    )
    assert to_multiset(streams.stream_bundles(spark, tables_dir)) == to_multiset(
        (
            name,
            bundle,
            n_bundles[name],
            len(urls),
            hashlib.md5(encode_manifest(urls)).hexdigest(),
        )
        for name, (bundle, urls) in get_latest_manifests(tables_dir).items()
    )


def test_incremental_manifests(spark, tables_dir):
    seen = {
        (name, url)
        for name, (_, urls) in get_latest_manifests(tables_dir).items()
        for url in urls
    }
    expected, n_new = [], Counter()
    for manifest, _, symbol, url in sorted(
        run_sql(tables_dir, discovery_sql.DISCOVERED_URLS)
    ):
        if (manifest, url) not in seen:
            seen.add((manifest, url))
            n_new[manifest] += 1
            expected.append((manifest, url, n_new[manifest], symbol))
    assert expected
    assert to_multiset(
        discovery.incremental_manifests(spark, tables_dir)
    ) == to_multiset(expected)
