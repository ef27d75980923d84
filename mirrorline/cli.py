"""Discover the files of a remote archive and keep a mirror of them.

Every job prints the start of its report. The exit status is 1 if it left anything undone.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from mirrorline.execution import materialize
from mirrorline.plans import archive, discover, sync
from mirrorline.session import build_session
from mirrorline.sources.bundles import Bundles
from mirrorline.sources.folders import Folder
from mirrorline.sources.hosts import (
    DOWNLOAD_POLICY,
    HTTP,
    LISTING_POLICY,
    FetchPolicy,
    HttpHost,
)
from mirrorline.sources.logged_host import LoggedHost
from mirrorline.sources.manifests import ManifestFolder
from mirrorline.sources.mirror import Mirror
from mirrorline.sources.run_log import RunLog, new_run_id
from mirrorline.sources.sites import LiveSite
from mirrorline.sources.tables import read_specs
from mirrorline.streaming.sync import BundleSyncStream, SyncStream


@dataclass(frozen=True)
class _Jobs:
    """The jobs, set up from parsed options."""

    spark: SparkSession
    options: argparse.Namespace
    host: HttpHost

    def _log(self) -> RunLog:
        return RunLog(self.options.log, self.options.run_id)

    def _policy(self, defaults: FetchPolicy, limit: int) -> FetchPolicy:
        retries = {
            "attempts": self.options.attempts,
            "backoff_seconds": self.options.backoff,
        }
        return replace(defaults, max_concurrency=limit, **retries)

    def _target(self) -> tuple[Mirror, RunLog, HttpHost, FetchPolicy]:
        """What every download job takes."""
        options, host = self.options, self.host
        if options.request_log:
            host = LoggedHost(
                host.session_factory,
                location=Folder.at(options.request_log).uri,
                run_id=options.run_id,
            )
        policy = self._policy(DOWNLOAD_POLICY, options.max_concurrency)
        return (
            Mirror(options.mirror),
            self._log(),
            host,
            policy.fitted_to(self.spark.sparkContext.defaultParallelism),
        )

    def _site(self) -> LiveSite:
        return LiveSite(
            self.options.base_url,
            self.host,
            self._policy(LISTING_POLICY, self.options.max_listings),
        )

    def _specs(self) -> DataFrame:
        if self.options.specs:
            return read_specs(self.spark, self.options.specs)
        return discover.single_spec(
            self.spark, self.options.pattern, self.options.symbol_glob
        )

    def discover(self) -> DataFrame:
        """List datasets and write their manifests, loose or into the day's bundle."""
        options = self.options
        if options.bundles:
            found = discover.discover_to_bundle(
                self._specs(), self._site(), options.date, options.bundles, self._log()
            )
        else:
            found = discover.discover_to_folder(
                self._specs(), self._site(), options.manifests, self._log()
            )
        return found.summary()

    def sync(self) -> DataFrame:
        """Download what manifests list and the mirror lacks."""
        options = self.options
        if options.bundle:
            bundles = Bundles.from_files(self.spark, options.bundle)
            return sync.sync_bundles(bundles, *self._target(), options.unfinished)
        if options.url_file:
            return sync.sync_manifest_folder(
                ManifestFolder.of_one(self.spark, options.url_file), *self._target()
            )
        return sync.drain_inbox(self.spark, options.manifests, *self._target())

    def mirror(self) -> DataFrame:
        """Discover, pack the day's bundle and sync from it."""
        options = self.options
        return archive.mirror_archive(
            self._specs(), self._site(), options.date, options.bundles, *self._target()
        )

    def retry(self) -> DataFrame:
        """Try again every download that the log records as failed."""
        return sync.retry_failures(self._log().failures(self.spark), *self._target())

    def _follow(self, job_type: type[SyncStream | BundleSyncStream]) -> DataFrame:
        options = self.options
        mirror, log, host, policy = self._target()
        job = job_type(
            self.spark, options.checkpoint, mirror, host, policy, log.location
        )
        job.follow(options.inbox, options.interval).awaitTermination()
        return job.result()

    def watch(self) -> DataFrame:
        """Sync the manifests that are new in an inbox."""
        return self._follow(SyncStream)

    def watch_bundles(self) -> DataFrame:
        """Sync the bundles that are new in an inbox."""
        return self._follow(BundleSyncStream)


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--log", required=True, help="folder for failures and rejected input"
    )
    parser.add_argument(
        "--run-id", default=new_run_id(), help="name under which failures are recorded"
    )
    parser.add_argument(
        "--attempts",
        type=int,
        default=DOWNLOAD_POLICY.attempts,
        help="tries per request",
    )
    parser.add_argument(
        "--backoff",
        type=float,
        default=DOWNLOAD_POLICY.backoff_seconds,
        help="first wait in seconds",
    )
    parser.add_argument(
        "--report", help="new folder to which the whole report is written as Parquet"
    )


def _add_listing_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--base-url", required=True, help="web address of the archive")
    datasets = parser.add_mutually_exclusive_group(required=True)
    datasets.add_argument(
        "--specs", help="CSV file with the columns spec_id, pattern and symbol_glob"
    )
    datasets.add_argument(
        "--pattern", help="one dataset's directory, with SYMBOL as a placeholder"
    )
    parser.add_argument(
        "--symbol-glob",
        default="",
        help="shell glob that picks the symbols for --pattern",
    )
    parser.add_argument(
        "--max-listings",
        type=int,
        default=LISTING_POLICY.max_concurrency,
        help="listings at once",
    )
    today = datetime.now(timezone.utc).date()
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=today,
        help="day of the bundle, by default in UTC",
    )


def _add_download_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--mirror", required=True, help="folder that holds the downloaded files"
    )
    parser.add_argument(
        "--max-concurrency",
        type=int,
        default=DOWNLOAD_POLICY.max_concurrency,
        help="downloads at once",
    )
    parser.add_argument(
        "--request-log",
        help="folder to which every download attempt is written as Parquet",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mirrorline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(
        job: Callable, undone: str, *option_sets: Callable
    ) -> argparse.ArgumentParser:
        """Add a job. ``undone`` is true for the rows of its report that call for another run."""
        own = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        own.set_defaults(job=job, undone=undone)
        for add_options in (*option_sets, _add_common_options):
            add_options(own)
        return own

    output = command(
        _Jobs.discover, "aborted", _add_listing_options
    ).add_mutually_exclusive_group(required=True)
    output.add_argument("--manifests", help="folder for loose manifests")
    output.add_argument("--bundles", help="folder for urls/YYYYMMDD.zip")

    syncing = command(_Jobs.sync, "NOT complete", _add_download_options)
    source = syncing.add_mutually_exclusive_group(required=True)
    source.add_argument("--url-file", help="one manifest")
    source.add_argument(
        "--manifests",
        help="folder of manifests, of which finished ones are retired in the log",
    )
    source.add_argument("--bundle", help="one bundle, or a folder of bundles")
    syncing.add_argument(
        "--unfinished",
        help="folder in which the incomplete manifests of --bundle are kept",
    )

    mirroring = command(
        _Jobs.mirror, "state != 'complete'", _add_listing_options, _add_download_options
    )
    mirroring.add_argument(
        "--bundles", required=True, help="folder for urls/YYYYMMDD.zip"
    )

    command(_Jobs.retry, "status = 'failed'", _add_download_options)

    for job, undone in {
        _Jobs.watch: "status = 'failed'",
        _Jobs.watch_bundles: "state != 'complete'",
    }.items():
        watching = command(job, undone, _add_download_options)
        watching.add_argument(
            "--inbox", required=True, help="folder below which the files arrive"
        )
        watching.add_argument(
            "--checkpoint", required=True, help="folder that remembers what is done"
        )
        watching.add_argument(
            "--interval",
            help="keep looking this often, such as '5 minutes', instead of once",
        )
    return parser


def main(arguments: Sequence[str] | None = None, host: HttpHost = HTTP) -> int:
    """Run one job and return its exit status. Pass a ``host`` to add proxies or credentials."""
    options = _build_parser().parse_args(arguments)
    report = materialize(options.job(_Jobs(build_session(), options, host)))
    if options.report:
        report.write.parquet(Folder.at(options.report).uri)
    report.show(truncate=False)
    return 0 if report.filter(options.undone).isEmpty() else 1
