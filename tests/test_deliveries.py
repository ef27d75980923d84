"""Tests for delivery operators on data skewed by a single URL or manifest."""

from itertools import combinations

from mirrorline.operators.deliveries import deduplicate_urls, compute_manifest_overlap
from tests.support import to_multiset, create_df


def test_url_shared_by_all_manifests_yields_each_pair_once(spark):
    names = [f"m{index:03d}" for index in range(600)]
    lines = [
        (name, url)
        for name in names
        for url in ("https://h/everywhere", f"https://h/{name}")
    ]
    overlap_df = compute_manifest_overlap(
        create_df(spark, lines, "manifest string, url string")
    )
    assert to_multiset(overlap_df) == to_multiset(
        (*pair, 2, 2, 1, 1 / 3, False) for pair in combinations(names, 2)
    )


def test_bucketing_hot_urls_preserves_all_pairs(spark):
    url_sets = {
        f"m{index:02d}": {step for step in (1, 2, 3, 7) if index % step == 0} | {0}
        for index in range(60)
    }
    lines = [
        (name, f"https://h/{url}") for name, urls in url_sets.items() for url in urls
    ]
    overlap_df = compute_manifest_overlap(
        create_df(spark, lines, "manifest string, url string"), bucket_size=4
    )
    expected = (
        (a, b, len(url_sets[a] & url_sets[b])) for a, b in combinations(url_sets, 2)
    )
    assert to_multiset(
        overlap_df.select("manifest_a", "manifest_b", "n_shared")
    ) == to_multiset(expected)


def test_large_skewed_manifest_is_deduplicated_and_renumbered(spark):
    lines_df = spark.range(210_000).selectExpr(
        "'m' AS manifest", "id AS line_no", "string(if(id % 3 = 0, 0, id)) AS url"
    )
    distinct_ids = [url_id for url_id in range(210_000) if url_id == 0 or url_id % 3]
    expected = [
        (str(url_id), "m", url_no, 0 if url_id else 69_999)
        for url_no, url_id in enumerate(distinct_ids, start=1)
    ]
    assert to_multiset(deduplicate_urls(lines_df)) == to_multiset(expected)
