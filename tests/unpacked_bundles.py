"""Reference implementation that unpacks the ``bundles`` table sequentially with ``zipfile``."""

import io
import re
import zipfile

from tests.support import read_records


def is_manifest(name):
    return re.fullmatch(r"(?s)(?!\.)[^/]*\.txt", name) is not None


def unpack_each_bundle(tables_dir):
    """Return ``{bundle: [(name, urls), ...]}`` in unpacking order. Unreadable bundles map to None."""
    members_by_bundle = {}
    for path, content in sorted(
        read_records(tables_dir, "bundles"),
        key=lambda row: (row[0].split("/")[-1], row[0]),
    ):
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                members = [
                    (entry.filename, archive.read(entry).decode())
                    for entry in archive.infolist()
                ]
        except (zipfile.BadZipFile, ValueError):
            members_by_bundle[path] = None
            continue
        members_by_bundle[path] = [
            (name, [line.strip() for line in re.split("[\r\n]", text) if line.strip()])
            for name, text in members
        ]
    return members_by_bundle


def get_latest_manifests(tables_dir):
    """Return ``{manifest: (bundle, urls)}``, taking each manifest from the last bundle that contains it."""
    return {
        name: (bundle, urls)
        for bundle, members in unpack_each_bundle(tables_dir).items()
        for name, urls in members or []
        if is_manifest(name)
    }
