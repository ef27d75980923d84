"""Access to folders on storage shared by all executors, treating file names literally.

Spark's file sources interpret ``*`` and ``[`` in a name as glob patterns, hide names that start with
``_`` or ``.``, and skip empty files. All three cases are common in manifests and mirrors, so this module
uses Arrow file systems instead: a mounted path, or an ``hdfs://``, ``s3://`` or ``gs://`` location.
"""

from __future__ import annotations

import errno
import io
import os
import posixpath
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import DataFrame, SparkSession

from mirrorline.execution import (
    is_local,
    map_partitions,
    materialize,
    create_single_row_df,
    repartition_by_workload,
    union_all,
    prevent_auto_broadcast,
)

CHUNK_BYTES = 1 << 20
ENTRIES_PER_WALK = 5_000

# Errors specific to a single path, as opposed to a full disk or a lost connection.
PATH_ERRNOS = {
    errno.ENAMETOOLONG,
    errno.EINVAL,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
}

_STAGING_PREFIX = ".mirrorline-staging-"
_STAGING_NAME = re.compile(re.escape(_STAGING_PREFIX) + "[0-9a-f]{32}")


def describe_path_error(error: OSError) -> str:
    """Return the message to record for a path-specific error. Re-raise any other error."""
    if error.errno not in PATH_ERRNOS:
        raise error
    return f"unusable path ({errno.errorcode[error.errno]})"


def _on_cluster() -> bool:
    try:
        return not is_local(SparkSession.active())
    except PySparkRuntimeError:
        return False


class _PythonFile(io.RawIOBase):
    """Arrow file adapter that fails a seek before the start like a Python file does, as ``zipfile`` requires."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        return self._file.readinto(buffer)

    def seek(self, offset: int, whence: int = os.SEEK_SET) -> int:
        position = offset + (0, self._file.tell(), self._file.size())[whence]
        if position < 0:
            raise OSError(errno.EINVAL, "Cannot seek before the start of a file")
        return self._file.seek(min(position, self._file.size()))


@dataclass(frozen=True)
class Folder:
    """A folder on a shared file system. Methods take paths relative to it."""

    filesystem: fs.FileSystem
    base: str
    uri: str

    @classmethod
    def at(cls, location: str) -> Folder:
        """Open a folder by URI. Paths without a scheme are rejected on a cluster, where they would be node-local."""
        is_plain_path = not re.match(r"[\w+.-]+:/", location)
        if is_plain_path and _on_cluster():
            raise ValueError(
                f"Name shared storage for {location!r}: hdfs://, s3a://, gs://, or file:// for a mount."
            )
        if is_plain_path or location.startswith("file:"):
            base = os.path.abspath(re.sub("^file:(//)?", "", location))
            return cls(fs.LocalFileSystem(), base, f"file:{base}")
        filesystem, base = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
        return cls(filesystem, base.rstrip("/"), location.rstrip("/"))

    def _full(self, path: str) -> str:
        if "\0" in path:
            raise OSError(errno.EINVAL, "A path cannot hold a null character", path)
        return f"{self.base}/{path}" if path else self.base

    def info(self, path: str = "") -> fs.FileInfo:
        """Return metadata for ``path``. A path that is invalid on this file system is reported as not found."""
        try:
            return self.filesystem.get_file_info(self._full(path))
        except OSError as exc:
            if exc.errno not in PATH_ERRNOS:
                raise
        return fs.FileInfo(path, fs.FileType.NotFound)

    def exists(self, path: str = "") -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self.info(path).type != fs.FileType.NotFound

    def is_directory(self, path: str = "") -> bool:
        """Return whether ``path`` is a directory."""
        return self.info(path).type == fs.FileType.Directory

    def children(self, path: str = "") -> Iterator[tuple[str, fs.FileInfo | None]]:
        """List a directory's entries, with metadata if the listing provides it. Excludes staging directories."""
        directory = self._full(path)
        if self.filesystem.type_name == "local":
            entries = ((entry.name, None) for entry in os.scandir(directory))
        else:
            entries = (
                (info.base_name, info)
                for info in self.filesystem.get_file_info(fs.FileSelector(directory))
            )
        return (
            (posixpath.join(path, name), info)
            for name, info in entries
            if path or not self._is_staging(name)
        )

    def _is_staging(self, name: str) -> bool:
        return bool(_STAGING_NAME.fullmatch(name)) and self.is_directory(name)

    def file_names(self, path: str) -> Iterator[str]:
        """Yield the file names in a directory using a single listing. Yields nothing if it does not exist."""
        try:
            directory = self._full(path)
            if self.filesystem.type_name == "local":
                yield from (
                    entry.name for entry in os.scandir(directory) if entry.is_file()
                )
            else:
                entries = self.filesystem.get_file_info(
                    fs.FileSelector(directory, allow_not_found=True)
                )
                yield from (entry.base_name for entry in entries if entry.is_file)
        except OSError as exc:
            if exc.errno not in {errno.ENOENT, *PATH_ERRNOS}:
                raise

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self.filesystem.open_input_file(self._full(path))

    @contextmanager
    def open_buffered(self, path: str) -> Iterator[BinaryIO]:
        """Open a buffered reader for Python libraries that make many small reads."""
        with self.open(path) as stream:
            yield io.BufferedReader(_PythonFile(stream))

    def read_chunks(self, path: str) -> Iterator[bytes]:
        """Yield a file's contents in chunks."""
        with self.open(path) as stream:
            while chunk := stream.read(min(CHUNK_BYTES, stream.size())):
                yield chunk

    def create(self, path: str) -> pa.NativeFile:
        """Open a new file for writing, without inferring compression from its extension."""
        return self.filesystem.open_output_stream(self._full(path), compression=None)

    def make_directory(self, path: str = "", parents: bool = True) -> None:
        """Create a directory if it does not exist."""
        if not self.is_directory(path):
            self.filesystem.create_dir(self._full(path), recursive=parents)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, creating the target's parents. Moving a file overwrites an existing file."""
        self.make_directory(posixpath.dirname(target))
        if self.filesystem.type_name in ("local", "hdfs") or not self.is_directory(
            source
        ):
            self.filesystem.move(self._full(source), self._full(target))
            return
        # Object stores cannot rename directories, so move each child individually.
        for child, _ in list(self.children(source)):
            self.move(child, posixpath.join(target, posixpath.basename(child)))


class Staging:
    """Context manager that creates a per-job staging directory for temporary files and deletes it on exit."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.path = f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
        self._own_directory: str | None = None

    def __enter__(self) -> Staging:
        self.folder.make_directory(self.path)
        return self

    def __exit__(self, *exc_info: object) -> None:
        # Retry the cleanup, since tasks of a cancelled job may briefly keep writing.
        for delay_seconds in (0, 0.1, 1, 5):
            time.sleep(delay_seconds)
            with suppress(OSError):
                self.folder.filesystem.delete_dir(f"{self.folder.base}/{self.path}")
            if not self.folder.exists(self.path):
                return

    def new_file(self) -> str:
        """Return a unique path for a temporary file."""
        if self._own_directory is None:
            # Every task gets its own copy of this object, so tasks do not contend for one directory.
            directory = f"{self.path}/{uuid.uuid4().hex}"
            self.folder.make_directory(directory, parents=False)
            self._own_directory = directory
        return f"{self._own_directory}/{uuid.uuid4().hex}"

    @contextmanager
    def write_whole(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and move it to ``path`` only once the write succeeds."""
        temp_path = self.new_file()
        try:
            with self.folder.create(temp_path) as stream:
                yield stream
            self.folder.move(temp_path, path)
        except BaseException:
            with suppress(OSError):
                self.folder.filesystem.delete_file(f"{self.folder.base}/{temp_path}")
            raise


def list_files(
    spark: SparkSession,
    location: str,
    below: str = "",
    entries_per_walk: int = ENTRIES_PER_WALK,
    recursive: bool = True,
) -> DataFrame:
    """Return ``path, size, modified_at`` for all files in a folder, or only those at or under the path ``below``.

    Listing runs on executors. Each depth-first traversal visits up to ``entries_per_walk`` entries and
    returns the unvisited paths, which the next pass redistributes across the cluster. This prevents a
    deep or very wide directory from skewing the work onto one task.
    """
    folder = Folder.at(location)

    def walk(roots: Iterator[dict]) -> Iterator[dict]:
        for root in roots:
            stack = [(root["path"], None)]
            remaining_entries = entries_per_walk
            while stack:
                path, info = stack.pop()
                info = info or folder.info(path)
                if info.is_file:
                    yield {
                        "path": path,
                        "size": info.size,
                        "modified_at": info.mtime_ns // 1000,
                    }
                elif info.type == fs.FileType.Directory and (
                    recursive or path == below
                ):
                    for child, child_info in folder.children(path):
                        remaining_entries -= 1
                        if remaining_entries >= 0 or (
                            child_info and child_info.is_file
                        ):
                            stack.append((child, child_info))
                        else:
                            yield {"path": child}

    unvisited_df = create_single_row_df(spark, path=below)
    pass_results = []
    while True:
        pass_results.append(
            materialize(
                map_partitions(
                    unvisited_df,
                    walk,
                    "path string, size bigint, modified_at timestamp_ntz",
                )
            )
        )
        unvisited_df = pass_results[-1].filter("size IS NULL").select("path")
        if unvisited_df.isEmpty():
            return prevent_auto_broadcast(
                union_all(pass_results).filter("size IS NOT NULL")
            )
        unvisited_df = repartition_by_workload(
            unvisited_df, "path", n_files=unvisited_df.count()
        )
