"""An HTTP host that writes the request log used for download reporting and monitoring."""

from __future__ import annotations

import secrets
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq

from mirrorline.sources.folders import Folder, Staging
from mirrorline.sources.hosts import FetchError, FetchPolicy, Get, HttpHost

# The ``fetch_log`` schema without ``manifest``, since one request serves all manifests that list its URL.
_LOG_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "run_id": pa.string(),
        "url": pa.string(),
        "attempt": pa.int32(),
        "started_at": pa.timestamp("us"),
        "elapsed_ms": pa.int64(),
        "status": pa.int32(),
        "size": pa.int64(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True, kw_only=True)
class LoggedHost(HttpHost):
    """An :class:`HttpHost` that logs each attempt as a ``fetch_log`` row under the absolute path ``location``.

    Each task flushes a Parquet file every ``flush_seconds``, so a streaming query can monitor a running sync.
    """

    location: str
    run_id: str
    flush_seconds: float = 60.0

    @contextmanager
    def connect(self, policy: FetchPolicy) -> Iterator[Get]:
        """Open a session for one task and flush any remaining log rows when the task ends."""
        log = _TaskLog(Folder.at(self.location), self.run_id, self.flush_seconds)
        try:
            with HttpHost.connect(self, policy) as get:
                yield partial(log.watch, get)
        finally:
            log.flush()


class _TaskLog:
    """Thread-safe buffer of a task's unwritten log rows, one per attempt."""

    def __init__(self, folder: Folder, run_id: str, flush_seconds: float) -> None:
        self._folder = folder
        self._run_id = run_id
        self._flush_seconds = flush_seconds
        self._rows = []
        self._flushed_at = time.monotonic()
        self._lock = threading.RLock()

    def watch(self, get: Get, request: dict, attempt: int) -> Iterator[bytes]:
        row = {
            "url": request["url"],
            "attempt": attempt,
            "started_at": datetime.now(timezone.utc),
        }
        start_time, size = time.monotonic(), 0
        try:
            for chunk in get(request, attempt):
                size += len(chunk)
                yield chunk
        except FetchError as exc:
            self._add({**row, "status": exc.status, "error": str(exc)}, start_time)
            raise
        self._add({**row, "status": 200, "size": size}, start_time)

    def _add(self, row: dict, start_time: float) -> None:
        elapsed_ms = int((time.monotonic() - start_time) * 1000)
        row.update(
            request_id=secrets.randbits(63), run_id=self._run_id, elapsed_ms=elapsed_ms
        )
        with self._lock:
            self._rows.append(row)
            if time.monotonic() - self._flushed_at >= self._flush_seconds:
                self.flush()

    def flush(self) -> None:
        with self._lock:
            if self._rows:
                with Staging(self._folder) as staging, staging.write_whole(
                    f"{uuid.uuid4().hex}.parquet"
                ) as stream:
                    pq.write_table(
                        pa.Table.from_pylist(self._rows, _LOG_SCHEMA), stream
                    )
            self._rows, self._flushed_at = [], time.monotonic()
