"""Hosts that serve responses from live HTTP servers or from tables of recorded responses."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mirrorline.execution import materialize_table
from mirrorline.sources.folders import CHUNK_BYTES

NOT_FOUND = "HTTP 404"

# Performs one attempt, given the request row and attempt number. Yields the response body in chunks.
Get = Callable[[dict, int], Iterator[bytes]]


class FetchError(Exception):
    """Raised when a fetch attempt fails. The message is recorded; ``status`` is the HTTP error code, if any."""

    def __init__(self, message: str, status: int | None = None) -> None:
        super().__init__(message)
        self.status = status


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, retry and timeout settings for requests to a host.

    At most ``max_concurrency`` requests are in flight across the cluster. Each occupies one task by
    default; raise ``threads_per_task`` to run several per task on a cluster with few cores.

    Each URL is tried up to ``attempts`` times, numbered from ``first_attempt``, with exponential backoff
    starting at ``backoff_seconds``. An attempt times out after ``silence_seconds`` without data, or
    after ``deadline_seconds`` in total.

    Results are persisted in batches of ``wave_length`` URLs per request slot, which limits how many
    requests are resent after an executor is lost; ``None`` runs everything in a single batch.
    """

    max_concurrency: int = 10
    threads_per_task: int = 1
    attempts: int = 3
    first_attempt: int = 1
    backoff_seconds: float = 1.0
    silence_seconds: float = 60.0
    deadline_seconds: float | None = None
    wave_length: int | None = 5_000

    def __post_init__(self) -> None:
        if self.attempts < 1 or not 1 <= self.threads_per_task <= self.max_concurrency:
            raise ValueError(
                "A policy needs attempts >= 1 and max_concurrency >= threads_per_task >= 1."
            )

    def fitted_to(self, cores: int) -> FetchPolicy:
        """Return a copy with the fewest threads per task needed to reach ``max_concurrency`` on the given cores."""
        n_tasks = max(n for n in range(1, cores + 1) if self.max_concurrency % n == 0)
        return replace(self, threads_per_task=self.max_concurrency // n_tasks)

    @property
    def n_tasks(self) -> int:
        """Maximum number of tasks that may send requests concurrently."""
        return self.max_concurrency // self.threads_per_task

    @property
    def attempt_numbers(self) -> range:
        """Range of attempt numbers available to each URL."""
        return range(self.first_attempt, self.first_attempt + self.attempts)


DOWNLOAD_POLICY = FetchPolicy()
LISTING_POLICY = FetchPolicy(max_concurrency=5, silence_seconds=10, deadline_seconds=10)


class Host(Protocol):
    """Interface for serving requests, which are rows with a ``url`` column."""

    def limited_to(self, urls: DataFrame) -> Host:
        """Return a host for requesting only the given URLs, possibly many times."""

    def prepare(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Add any columns required by :meth:`connect`."""

    def connect(self, policy: FetchPolicy) -> AbstractContextManager[Get]:
        """Open a connection for one task. This method is pickled and runs on an executor."""


def new_session() -> Any:
    """Create a ``requests`` session, which keeps connections alive between requests."""
    try:
        import requests
    except ImportError as exc:
        raise ImportError(
            "Live HTTP needs the 'requests' package on every executor."
        ) from exc
    return requests.Session()


@dataclass(frozen=True)
class HttpHost:
    """A host that fetches URLs over HTTP. Pass a ``session_factory`` to add proxies or credentials."""

    session_factory: Callable[[], Any] = new_session

    def limited_to(self, urls: DataFrame) -> HttpHost:
        """Return this host unchanged, since a live host has no data to filter."""
        return self

    def prepare(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Return the requests unchanged, since a live request needs only a URL."""
        return requests

    @contextmanager
    def connect(self, policy: FetchPolicy) -> Iterator[Get]:
        """Open one session for all of a task's requests."""
        with self.session_factory() as session:
            yield lambda request, attempt: _http_get(session, request["url"], policy)


def _http_get(session: Any, url: str, policy: FetchPolicy) -> Iterator[bytes]:
    start_time = time.monotonic()
    try:
        with session.get(url, stream=True, timeout=policy.silence_seconds) as response:
            if response.status_code >= 400:
                raise FetchError(f"HTTP {response.status_code}", response.status_code)
            # The deadline is only checked between reads, so use small chunks when one is set.
            for chunk in response.iter_content(
                CHUNK_BYTES if policy.deadline_seconds is None else 8192
            ):
                if (
                    policy.deadline_seconds is not None
                    and time.monotonic() - start_time > policy.deadline_seconds
                ):
                    raise FetchError("timeout")
                yield chunk
    except (OSError, ValueError) as exc:
        # requests raises subclasses of these for network errors and malformed URLs.
        raise FetchError(type(exc).__name__) from exc


HTTP = HttpHost()


def _replay(request: dict, attempt: int) -> Iterator[bytes]:
    fault = dict(request["faults"] or ()).get(attempt)
    if fault is not None:
        raise FetchError(fault)
    if request["content"] is None:
        raise FetchError(NOT_FOUND)
    yield request["content"]


@dataclass(frozen=True)
class RecordedHost:
    """A host that replays recorded responses, to simulate a sync or populate a mirror from captured bodies.

    ``objects`` contains ``url, content``; any other URL fails with HTTP 404. ``faults`` contains
    ``url, attempt, error`` for the attempts that fail. Responses are joined onto the request rows.
    """

    objects: DataFrame
    faults: DataFrame

    def limited_to(self, urls: DataFrame) -> RecordedHost:
        """Filter and materialize the responses for these URLs, so later requests avoid full table scans."""
        objects, faults = (
            table.join(urls, "url", "left_semi")
            for table in (self.objects, self.faults)
        )
        return RecordedHost(materialize_table(objects), materialize_table(faults))

    def prepare(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Join each request with its response body and the faults within the policy's attempt range.

        If ``requests`` is small enough to broadcast, unrequested bodies are filtered out before the shuffle.
        """
        attempt_numbers = policy.attempt_numbers
        faults = (
            self.faults.filter(
                f"attempt BETWEEN {attempt_numbers[0]} AND {attempt_numbers[-1]}"
            )
            .groupBy("url")
            .agg(
                expr("map_from_entries(collect_list(struct(attempt, error))) AS faults")
            )
        )
        bodies = self.objects.select("url", "content").join(
            requests, "url", "left_semi"
        )
        partitioned_df = requests.repartition(policy.n_tasks, "url")
        return partitioned_df.join(faults.hint("merge"), "url", "left").join(
            bodies.hint("merge"), "url", "left"
        )

    @staticmethod
    def connect(policy: FetchPolicy) -> AbstractContextManager[Get]:
        """Replay responses from the columns added by :meth:`prepare`."""
        return nullcontext(_replay)
