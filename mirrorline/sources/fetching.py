"""Execute a DataFrame of requests on executors, within a host's limits. Failures are returned as rows."""

from __future__ import annotations

import hashlib
import math
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from mirrorline.execution import map_partitions, materialize_table, new_storage_path
from mirrorline.sources.hosts import (
    DOWNLOAD_POLICY,
    HTTP,
    FetchError,
    FetchPolicy,
    Get,
    Host,
)

_QUEUED_PER_THREAD = 500


def fetch_with_retries(
    get: Get,
    request: dict,
    policy: FetchPolicy,
    consume: Callable[[Iterator[bytes]], dict],
) -> dict:
    """Retry a request until ``consume`` reads the full response body or all attempts are exhausted.

    Returns the number of ``attempts`` made, plus the result of ``consume`` or the last ``error``.
    ``consume`` is not called if an attempt fails before the first chunk arrives.
    """
    for attempt_count, attempt_number in enumerate(policy.attempt_numbers, start=1):
        try:
            chunks = get(request, attempt_number)
            return {
                "attempts": attempt_count,
                **consume(chain([next(chunks, b"")], chunks)),
            }
        except FetchError as exc:
            error = str(exc)
        if attempt_count < policy.attempts and policy.backoff_seconds:
            time.sleep(policy.backoff_seconds * 2 ** (attempt_count - 1))
    return {"attempts": policy.attempts, "error": error}


def measure(
    chunks: Iterator[bytes],
    write: Callable[[bytes], object] | None = None,
    algorithm: str = "md5",
) -> dict:
    """Compute the ``size`` and ``digest`` of a byte stream, passing each chunk to ``write`` if provided."""
    digest, size = hashlib.new(algorithm), 0
    for chunk in chunks:
        digest.update(chunk)
        size += len(chunk)
        if write:
            write(chunk)
    return {"size": size, "digest": digest.hexdigest()}


def _split_into_batches(
    requests: DataFrame, policy: FetchPolicy
) -> Iterable[DataFrame]:
    if policy.wave_length is None:
        return [requests]
    n_batches = math.ceil(
        requests.count() / (policy.wave_length * policy.max_concurrency)
    )
    if n_batches <= 1:
        return [requests]
    location = new_storage_path(requests.sparkSession, "waves")
    batched_df = requests.withColumn("wave", pmod(xxhash64("url"), lit(n_batches)))
    batched_df.repartition("wave").write.partitionBy("wave").parquet(location)
    stored_df = requests.sparkSession.read.schema(batched_df.schema).parquet(location)
    return (
        stored_df.filter(col("wave") == batch_id).drop("wave")
        for batch_id in range(n_batches)
    )


def run_requests(
    requests: DataFrame,
    host: Host,
    policy: FetchPolicy,
    handler: Callable[[Get, dict], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Eagerly call ``handler`` on each ``url`` row of the materialized ``requests`` and persist the results.

    The cluster-wide concurrency limit is enforced only by the task and thread counts, with no
    coordination, so keep speculative execution disabled. Reusing the results or losing an executor
    afterwards does not resend any request.
    """
    connect = host.connect
    n_threads = policy.threads_per_task

    def fetch_partition(rows: Iterator[dict]) -> Iterator[dict]:
        with connect(policy) as get:
            for request in rows:
                yield from handler(get, request)

    def fetch_partition_threaded(rows: Iterator[dict]) -> Iterator[dict]:
        with connect(policy) as get, ThreadPoolExecutor(n_threads) as pool:
            while queued := list(islice(rows, n_threads * _QUEUED_PER_THREAD)):
                yield from chain.from_iterable(
                    pool.map(lambda request: list(handler(get, request)), queued)
                )

    location = new_storage_path(requests.sparkSession, "responses")
    for batch_df in _split_into_batches(requests, policy):
        partitioned_df = host.prepare(batch_df, policy).repartition(
            policy.n_tasks, "url"
        )
        map_partitions(
            partitioned_df,
            fetch_partition if n_threads == 1 else fetch_partition_threaded,
            schema,
        ).write.parquet(location, mode="append")
    return requests.sparkSession.read.schema(schema).parquet(location)


def fetch_urls(
    urls: DataFrame,
    host: Host = HTTP,
    policy: FetchPolicy = DOWNLOAD_POLICY,
    keep_content: bool = False,
) -> DataFrame:
    """Fetch each distinct ``url`` and return ``url, attempts, size, digest, error``.

    ``keep_content`` adds the response body as ``content``, which is suitable for pages but not archives.
    """

    def read_content(chunks: Iterator[bytes]) -> dict:
        body = bytearray()
        return {**measure(chunks, body.extend), "content": bytes(body)}

    def handle_request(get: Get, request: dict) -> Iterator[dict]:
        yield {
            "url": request["url"],
            **fetch_with_retries(
                get, request, policy, read_content if keep_content else measure
            ),
        }

    schema = "url string, attempts int, size bigint, digest string, error string"
    requests = materialize_table(urls.select("url").distinct())
    return run_requests(
        requests,
        host,
        policy,
        handle_request,
        f"{schema}, content binary" if keep_content else schema,
    )
