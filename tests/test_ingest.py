"""Test ingestion of mirrored archives into a table."""

import hashlib

import pytest

from mirrorline.plans import ingest
from mirrorline.plans.ingest import ArchiveTable
from tests.support import to_multiset, read_files, write_files


def test_retry_after_interrupted_load_ingests_each_archive_exactly_once(
    spark, mirror, tmp_path, monkeypatch
):
    def interrupt_before_writing_markers(*args):
        raise KeyboardInterrupt

    first_batch = {"h/_large.zip": bytes(range(256)) * 9, "h/empty.zip": b""}
    skipped_files = {
        "h/marked.zip": b"old",
        "h/marked.zip.done": b"kept",
        "h/upper.ZIP": b"",
        "h/gone.zip.done": b"",
    }
    table = ArchiveTable(spark, f"{tmp_path}/table")
    write_files(tmp_path / "mirror", first_batch | skipped_files)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ingest, "materialize", interrupt_before_writing_markers)
        table.load(mirror, part_bytes=7)
    assert read_files(mirror.location) == first_batch | skipped_files

    second_batch = {"h/late.zip": b"new"}
    write_files(tmp_path / "mirror", second_batch)
    assert to_multiset(table.load(mirror)) == to_multiset(
        (path, None) for path in first_batch | second_batch
    )
    assert table.load(mirror).collect() == []
    assert read_files(mirror.location) == first_batch | second_batch | skipped_files | {
        f"{path}.done": b"" for path in first_batch | second_batch
    }
    assert to_multiset(table.describe()) == to_multiset(
        (path, load_no, len(content), hashlib.md5(content).hexdigest())
        for load_no, files in enumerate([first_batch, second_batch], start=1)
        for path, content in files.items()
    )
