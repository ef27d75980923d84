"""Test that streaming results are independent of batch boundaries, arrival order and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from mirrorline.queries import streams_sql
from mirrorline.sources.tables import read_table, stream_inbox
from mirrorline.streaming.bundles import ManifestStore
from mirrorline.streaming.listings import ArchiveQueue, ListingProgress
from mirrorline.streaming.request_log import ErrorRateMonitor, ExhaustedFetches
from tests.odd_tables import DST_GAP_TIMESTAMP
from tests.support import (
    BASE_URL,
    assert_matches_sql,
    to_multiset,
    read_files,
    write_files,
    read_records,
    write_table,
    build_zip_bytes,
)
from tests.unpacked_bundles import get_latest_manifests


def feed_with_restarts(job, inbox, tables_dir, table_name):
    """Stream a table's rows in random order as three batches.

    The second batch fails after it is written but before Spark commits it, so it is replayed on restart.
    """

    def store_batch_and_fail(batch_df, batch_id):
        type(job).store_batch(job, batch_df, batch_id)
        raise RuntimeError("stopped")

    records = read_records(tables_dir, table_name)
    random.Random(0).shuffle(records)
    stream_df = stream_inbox(job.spark, write_files(inbox, {"_empty": b""}), table_name)

    write_table(inbox / "first.parquet", records[0::3], table_name)
    job.drain(stream_df)
    write_table(inbox / "second.parquet", records[1::3], table_name)
    job.store_batch = store_batch_and_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.drain(stream_df)
    del job.store_batch
    write_table(inbox / "third.parquet", records[2::3], table_name)
    return job.drain(stream_df)


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (ErrorRateMonitor, "fetch_log", streams_sql.HOURLY_ERROR_RATES),
        (ExhaustedFetches, "fetch_log", streams_sql.EXHAUSTED_FETCHES),
        (ListingProgress, "listing_pages", streams_sql.LISTING_PROGRESS),
    ],
    ids=["error rates", "exhausted fetches", "listing progress"],
)
def test_monitors_survive_restarts(
    spark, odd_dir, tmp_path, job_type, table, statement
):
    result_df = feed_with_restarts(
        job_type(spark, f"{tmp_path}/job"), tmp_path / "inbox", odd_dir, table
    )
    assert_matches_sql(result_df, odd_dir, statement)


def test_queue_survives_restarts_and_quarantines_pages_once(spark, odd_dir, tmp_path):
    job = ArchiveQueue(
        spark, f"{tmp_path}/job", BASE_URL, read_table(spark, odd_dir, "mirror_files")
    )
    queue_df = feed_with_restarts(job, tmp_path / "inbox", odd_dir, "listing_pages")
    assert_matches_sql(queue_df, odd_dir, streams_sql.ARCHIVE_QUEUE)
    quarantined = sorted(
        (row.prefix.split("/")[-3], row.xml is None)
        for row in job.quarantined().collect()
    )
    assert quarantined == [("BUSY", False), ("CUT", False), ("SILENT", True)]


def test_manifest_store_survives_restarts_and_late_bundles(spark, odd_dir, tmp_path):
    job = ManifestStore(spark, f"{tmp_path}/job", f"{tmp_path}/manifests")
    result_df = feed_with_restarts(job, tmp_path / "inbox", odd_dir, "bundles")
    expected = get_latest_manifests(odd_dir)
    assert to_multiset(result_df.select("manifest", "bundle")) == to_multiset(
        (name, bundle) for name, (bundle, _) in expected.items()
    )
    assert read_files(tmp_path / "manifests") == {
        name: "".join(f"{url}\n" for url in urls).encode()
        for name, (_, urls) in expected.items()
    }
    assert job.quarantined().count() == 4


def test_late_success_removes_url_from_exhausted_fetches(spark, tmp_path):
    def process_attempts(*attempts):
        records = [
            (
                attempt_no,
                "run",
                None,
                "url",
                attempt_no,
                DST_GAP_TIMESTAMP,
                1,
                None,
                None,
                error,
            )
            for attempt_no, error in attempts
        ]
        write_table(tmp_path / f"inbox/{attempts[0][0]}.parquet", records, "fetch_log")
        stream_df = stream_inbox(spark, f"{tmp_path}/inbox", "fetch_log")
        return (
            ExhaustedFetches(spark, f"{tmp_path}/job")
            .drain(stream_df)
            .select("n_requests", "last_error")
            .collect()
        )

    assert process_attempts((3, "third"), (1, "first")) == []
    assert process_attempts((2, "second")) == [(3, "third")]
    assert process_attempts((4, None)) == []


def test_manifest_store_streams_bundles_from_directory(spark, tmp_path):
    for path, text in {"a/20240702.zip": "new", "b/20240701.zip": "old"}.items():
        inbox = write_files(
            tmp_path / "inbox",
            {path: build_zip_bytes(("m.txt", text), ("n" * 300 + ".txt", text))},
        )
        job = ManifestStore(spark, f"{tmp_path}/job", f"{tmp_path}/manifests")
        result_df = job.drain_folder(inbox)
    assert to_multiset(result_df.drop("digest")) == to_multiset(
        [("m.txt", "a/20240702.zip", 2, 1)]
    )
    assert read_files(tmp_path / "manifests") == {"m.txt": b"new\n"}
    assert [row.bundle for row in job.quarantined().collect()] == ["a/20240702.zip"]
