"""Tests for HTTP retries, backoff, timeouts and concurrency limits."""

import hashlib

import pytest

from mirrorline.operators.request_log import (
    find_retry_policy_violations,
    build_run_report,
)
from mirrorline.sources import fetching
from mirrorline.sources.fetching import fetch_urls, fetch_with_retries, measure
from mirrorline.sources.hosts import (
    DOWNLOAD_POLICY,
    LISTING_POLICY,
    FetchError,
    FetchPolicy,
)
from mirrorline.sources.logged_host import LoggedHost
from mirrorline.sources.tables import read_table
from tests.support import BASE_URL, to_multiset, create_df

NO_BACKOFF_POLICY = FetchPolicy(backoff_seconds=0)


def create_urls_df(spark, keys):
    return create_df(spark, [(f"{BASE_URL}/{key}",) for key in keys], "url string")


def test_default_limits():
    assert (DOWNLOAD_POLICY.max_concurrency, DOWNLOAD_POLICY.attempts) == (10, 3)
    assert (
        LISTING_POLICY.max_concurrency,
        LISTING_POLICY.attempts,
        LISTING_POLICY.deadline_seconds,
    ) == (5, 3, 10)


@pytest.mark.parametrize(
    "settings", [{"max_concurrency": 0}, {"attempts": 0}, {"threads_per_task": 11}]
)
def test_invalid_policies_are_rejected(settings):
    with pytest.raises(ValueError):
        FetchPolicy(**settings)


@pytest.mark.parametrize(
    ("cores", "n_tasks", "n_threads"),
    [(1, 1, 10), (3, 2, 5), (4, 2, 5), (8, 5, 2), (100, 10, 1)],
)
def test_fitted_policy_respects_core_count_and_concurrency_limit(
    cores, n_tasks, n_threads
):
    policy = DOWNLOAD_POLICY.fitted_to(cores)
    assert (policy.n_tasks, policy.threads_per_task) == (n_tasks, n_threads)


def test_backoff_increases_between_attempts_and_is_skipped_after_last(monkeypatch):
    def always_fail(request, attempt):
        raise FetchError(f"attempt {attempt}")

    delays = []
    monkeypatch.setattr(fetching.time, "sleep", delays.append)
    assert fetch_with_retries(always_fail, {}, DOWNLOAD_POLICY, measure) == {
        "attempts": 3,
        "error": "attempt 3",
    }
    assert delays == [1, 2]


def test_all_failure_types_are_retried_and_returned_as_rows(spark, web):
    web.objects = {"fine": b"body", "empty": b"", "third": b"body", "down": b"body"}
    web.faults = {"third": ["cut", 503], "down": [500, 500, "refuse"]}
    urls_df = create_urls_df(spark, [*web.objects, "fine", "absent"]).union(
        create_df(spark, [("https://",)], "url string")
    )
    body_md5 = hashlib.md5(b"body").hexdigest()
    empty_md5 = hashlib.md5().hexdigest()
    assert to_multiset(
        fetch_urls(urls_df, web.host(), NO_BACKOFF_POLICY, keep_content=True)
    ) == to_multiset(
        [
            (f"{BASE_URL}/fine", 1, 4, body_md5, None, b"body"),
            (f"{BASE_URL}/empty", 1, 0, empty_md5, None, b""),
            (f"{BASE_URL}/third", 3, 4, body_md5, None, b"body"),
            (f"{BASE_URL}/down", 3, None, None, "ConnectionError", None),
            (f"{BASE_URL}/absent", 3, None, None, "HTTP 404", None),
            ("https://", 3, None, None, "InvalidURL", None),
        ]
    )
    assert web.requested_keys() == {
        "fine": 1,
        "empty": 1,
        "third": 3,
        "down": 3,
        "absent": 3,
    }


def test_response_exceeding_deadline_times_out(spark, web):
    web.objects, web.delay = {"slow": b"body"}, 0.05
    policy = FetchPolicy(attempts=1, silence_seconds=7, deadline_seconds=0.01)
    assert (
        fetch_urls(create_urls_df(spark, ["slow"]), web.host(), policy).first().error
        == "timeout"
    )
    assert web.requests()[0]["timeout"] == 7


@pytest.mark.parametrize(("limit", "threads_per_task"), [(2, 1), (4, 4), (5, 2)])
def test_in_flight_requests_stay_within_concurrency_limit(
    spark, web, limit, threads_per_task
):
    web.objects, web.delay = {str(n): b"" for n in range(40)}, 0.03
    fetch_urls(
        create_urls_df(spark, web.objects),
        web.host(),
        FetchPolicy(limit, threads_per_task),
    )
    assert web.requested_keys() == dict.fromkeys(web.objects, 1)
    assert threads_per_task <= web.most_in_flight() <= limit


def test_batched_fetch_requests_each_url_once_across_multiple_actions(spark, web):
    web.objects = {str(n): b"" for n in range(30)}
    fetched_df = fetch_urls(
        create_urls_df(spark, web.objects),
        web.host(),
        FetchPolicy(max_concurrency=2, wave_length=4),
    )
    assert fetched_df.count() == fetched_df.distinct().count() == 30
    assert web.requested_keys() == dict.fromkeys(web.objects, 1)


@pytest.mark.parametrize("flush_seconds", [0, 60])
def test_logged_host_writes_fetch_log_readable_by_reports(
    spark, web, tmp_path, flush_seconds
):
    web.objects, web.faults = {"fine": b"12", "third": b"345"}, {
        "third": [429, "refuse"]
    }
    log_path = f"{tmp_path}/fetch_log.parquet"
    host = LoggedHost(
        web.host().session_factory,
        location=log_path,
        run_id="run",
        flush_seconds=flush_seconds,
    )
    fetch_urls(
        create_urls_df(spark, web.objects),
        host,
        FetchPolicy(4, threads_per_task=2, backoff_seconds=0.05),
    )

    requests_df = read_table(spark, str(tmp_path), "fetch_log")
    assert to_multiset(
        requests_df.select("attempt", "status", "size", "error")
    ) == to_multiset(
        [
            (1, 200, 2, None),
            (1, 429, None, "HTTP 429"),
            (2, None, None, "ConnectionError"),
            (3, 200, 3, None),
        ]
    )
    assert build_run_report(requests_df).select(
        "run_id", "n_requests", "n_recovered", "n_bytes"
    ).first() == ("run", 4, 1, 5)
    assert find_retry_policy_violations(requests_df, backoff_ms=50).isEmpty()
