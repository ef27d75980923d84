"""Test incrementally updated tables: batches, the failure log, the registry and the inventory."""

from dataclasses import replace
from datetime import datetime

import pytest

from mirrorline.plans.records import StoredInventory
from mirrorline.queries.manifests_sql import URL_REGISTRY
from mirrorline.sources.tables import read_table
from tests.support import to_multiset, read_files, create_df

PAIRS_SCHEMA = "name string, value int"


def test_record_failures_overwrites_only_current_run_and_stage(spark, log):
    def create_urls_df(*urls):
        return create_df(spark, zip(urls), "url string")

    imported_rows = [
        ("run-1", stage, None, "old", None, None, datetime(2024, 1, 1))
        for stage in ("listing", "download")
    ]
    for _ in range(2):
        log.import_failures(create_df(spark, imported_rows * 2, "failures"))
    replace(log, run_id="007").record_failures("download", create_urls_df("other"))
    existing_files = read_files(log.location)
    unaffected_rows = [("007", "download", "other"), *[("run-1", "listing", "old")] * 2]

    for failed_urls in (["a", "b"], ["b"], []):
        log.record_failures("download", create_urls_df(*failed_urls))
        new_rows = [("run-1", "download", url) for url in failed_urls]
        assert to_multiset(
            log.failures(spark).select("run_id", "stage", "url")
        ) == to_multiset(unaffected_rows + new_rows)
    assert existing_files.items() <= read_files(log.location).items()


@pytest.mark.parametrize("run_id", ["", "..", "a/b", "*"])
def test_rejects_path_unsafe_run_id(log, run_id):
    with pytest.raises(ValueError):
        replace(log, run_id=run_id)


def test_inventory_merge_is_idempotent(spark, odd_dir, tmp_path):
    inventory = StoredInventory(spark, str(tmp_path))
    requests_df = read_table(spark, odd_dir, "fetch_log")
    inventory.load(read_table(spark, odd_dir, "mirror_files"))
    first_merge_df = inventory.merge(requests_df)
    second_merge_df = inventory.merge(requests_df)
    assert {row.action for row in first_merge_df.collect()} == {
        "inserted",
        "updated",
        "kept",
    }
    assert {row.action for row in second_merge_df.collect()} == {"kept"}
    assert to_multiset(first_merge_df.drop("action")) == to_multiset(inventory.read())
