"""Test the requests, stored files and logs of the download jobs."""

import hashlib
from dataclasses import replace
from pathlib import Path

import pytest
from mirrorline.sources.folders import Folder
from mirrorline.sources.hosts import FetchPolicy
from tests.support import BASE_URL, to_multiset, read_files, create_df, write_files

NO_BACKOFF_POLICY = FetchPolicy(backoff_seconds=0)


def create_manifest_lines_df(spark, **manifests):
    records = [
        (name, f"{BASE_URL}/{key}") for name, keys in manifests.items() for key in keys
    ]
    return create_df(spark, records, "manifest string, url string")


def seed_mirror(mirror, files):
    write_files(Path(mirror.location, "archive.example"), files)


def read_mirror_files(mirror):
    return {
        path.removeprefix("archive.example/"): content
        for path, content in read_files(mirror.location).items()
    }


def read_failures(spark, log):
    failures = log.failures(spark).collect()
    return sorted(
        (row.run_id, row.manifest, row.url.removeprefix(f"{BASE_URL}/"), row.error)
        for row in failures
    )


def track_file_system_access(monkeypatch, access_log_path):
    """Patch ``Folder`` to log every file system path accessed by any task."""

    def log_and_resolve_path(folder, path, resolve_path=Folder._full):
        with open(access_log_path, "a") as log_file:
            log_file.write(f"{folder.base}/{path}\n")
        return resolve_path(folder, path)

    spy_folder_cls = type("Watched", (Folder,), {"_full": log_and_resolve_path})
    monkeypatch.setattr(Folder, "at", spy_folder_cls.at)


def test_repeat_sync_makes_one_file_system_call_per_directory(
    spark, mirror, tmp_path, monkeypatch
):
    keys = [f"{directory}/{number}.zip" for directory in "abc" for number in range(100)]
    seed_mirror(mirror, dict.fromkeys([*keys[1:], "unrelated/x.zip"], b""))
    track_file_system_access(monkeypatch, tmp_path / "calls")
    missing_df = mirror.missing(
        create_manifest_lines_df(
            spark, one=[*keys, "a//1.zip", "a/./1.zip", "new/1.zip"]
        )
    )
    assert to_multiset(missing_df) == to_multiset(
        (f"{BASE_URL}/{key}",)
        for key in ["a/0.zip", "a//1.zip", "a/./1.zip", "new/1.zip"]
    )
    accessed_dirs = [
        line.rpartition("/")[2]
        for line in (tmp_path / "calls").read_text().split()
        if "example/" in line
    ]
    assert sorted(accessed_dirs) == ["a", "b", "c", "new"]
