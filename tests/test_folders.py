"""Tests for directory listing and atomic file writes."""

from datetime import datetime, timezone

import pytest
from pyarrow import fs

from mirrorline.operators.inventory import get_mirror_objects
from mirrorline.sources.folders import Folder, Staging, list_files
from mirrorline.sources.mirror import Mirror
from mirrorline.sources.run_log import RunLog
from mirrorline.streaming.request_log import ErrorRateMonitor
from tests.support import to_multiset, read_files, create_df, write_files

EDGE_CASE_NAMES = [
    "_index",
    ".lock",
    "a b+c%20:d.zip",
    "𠀋/*[x]?.zip",
    "empty.zip.done",
    "deep/" * 12 + "end.gz",
]
EDGE_CASE_NAMES += [
    "h/.mirrorline-x.zip",
    ".mirrorline-x/a",
    f".mirrorline-staging-{'0' * 32}",
]


@pytest.mark.parametrize("entries_per_walk", [5_000, 4])
def test_every_file_is_listed_once_under_its_exact_name(
    spark, tmp_path, entries_per_walk
):
    files = {
        name: b"x" * n
        for n, name in enumerate([*EDGE_CASE_NAMES, *(f"wide/{n}" for n in range(40))])
    }
    listing_df = list_files(
        spark, write_files(tmp_path, files), entries_per_walk=entries_per_walk
    )
    assert to_multiset(listing_df.select("path", "size")) == to_multiset(
        (name, len(content)) for name, content in files.items()
    )


def test_modification_times_are_in_utc(spark, tmp_path):
    modified_at = (
        list_files(spark, write_files(tmp_path, {"a": b""})).first().modified_at
    )
    assert (
        abs(
            (
                datetime.now(timezone.utc).replace(tzinfo=None) - modified_at
            ).total_seconds()
        )
        < 600
    )


def test_scan_distinguishes_files_from_done_markers(spark, tmp_path, mirror):
    write_files(
        tmp_path / "mirror",
        {
            "h/a": b"12",
            "h/a.done": b"",
            "h/b.done": b"1",
            "h/c": b"",
            "h/d.done.done": b"",
        },
    )
    assert to_multiset(get_mirror_objects(mirror.scan(spark))) == to_multiset(
        [
            ("h/a", True, True, 2),
            ("h/b", False, True, None),
            ("h/c", True, False, 0),
            ("h/d.done", False, True, None),
        ]
    )


def test_interrupted_write_preserves_existing_file_and_cleans_up_staging(tmp_path):
    with Staging(Folder.at(write_files(tmp_path, {"a.zip": b"old"}))) as staging:
        with pytest.raises(KeyboardInterrupt), staging.write_whole("a.zip") as stream:
            stream.write(b"half")
            raise KeyboardInterrupt
        assert read_files(tmp_path) == {"a.zip": b"old"}
    assert [path.name for path in tmp_path.iterdir()] == ["a.zip"]


def test_files_staged_by_another_job_are_neither_listed_nor_removed(spark, tmp_path):
    folder = Folder.at(f"file://{tmp_path}")
    with Staging(folder) as other_staging, other_staging.write_whole("late.zip"):
        with Staging(folder) as staging, staging.write_whole("h/a.gz") as stream:
            stream.write(b"not compressed")
        assert to_multiset(
            list_files(spark, str(tmp_path)).select("path")
        ) == to_multiset([("h/a.gz",)])
    assert read_files(tmp_path) == {"late.zip": b"", "h/a.gz": b"not compressed"}


def test_directory_is_moved_file_by_file_when_rename_is_unsupported(tmp_path):
    write_files(tmp_path, {"bucket/from/a": b"1", "bucket/from/sub/b": b"2"})
    Folder(
        fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()),
        "bucket",
        "store://bucket",
    ).move("from", "to")
    assert read_files(tmp_path) == {"bucket/to/a": b"1", "bucket/to/sub/b": b"2"}


def test_unknown_scheme_is_not_treated_as_local_path():
    with pytest.raises(ValueError):
        Folder.at("unknownfs:/shared")


def test_state_requires_shared_storage_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="shared storage"):
        ErrorRateMonitor(spark, "state")
    with pytest.raises(ValueError, match="shared storage"):
        RunLog(f"{tmp_path}/log").failures(spark)
    assert Folder.at(f"file://{tmp_path}").base == str(tmp_path)


def test_digest_partition_count_scales_with_total_file_size(spark, tmp_path):
    files_df = create_df(
        spark,
        [(f"h/{n}.zip", 128 << 20) for n in range(50)],
        "path string, size bigint",
    )
    assert Mirror(str(tmp_path)).digests(files_df).rdd.getNumPartitions() == 50
