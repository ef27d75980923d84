"""End-to-end CLI tests covering options, output files and exit codes."""

from pathlib import Path

import pytest

from mirrorline.cli import main
from mirrorline.operators.specs import validate_specs
from mirrorline.sources.tables import read_specs
from tests.support import (
    BASE_URL,
    to_multiset,
    read_files,
    write_files,
    build_zip_bytes,
    read_zip_members,
)


@pytest.fixture
def run(spark, web, log):
    web.objects = {
        "pub/AZUD/1.zip": b"a",
        "pub/BZUD/1.zip": b"b",
        "pub/KOR/1.zip": b"k",
    }
    return lambda command: main(
        [*command.split(), "--log", log.location, "--backoff", "0"], web.host()
    )


def list_mirrored_symbols(mirror):
    return sorted(path.split("/")[2] for path in read_files(mirror.location))


def test_discover_then_sync_one_manifest(run, mirror, tmp_path):
    assert (
        run(
            f"discover --base-url {BASE_URL} --pattern pub/SYMBOL/ --symbol-glob *ZUD --manifests {tmp_path}/m"
        )
        == 0
    )
    assert (
        run(
            f"sync --url-file {tmp_path}/m/pub_SYMBOL_$*ZUD.txt --mirror {mirror.location} --max-concurrency 2"
        )
        == 0
    )
    assert list_mirrored_symbols(mirror) == ["AZUD", "BZUD"]


def test_mirror_reports_incomplete_specs_and_retry_completes_them(
    spark, run, web, mirror, tmp_path
):
    write_files(
        tmp_path,
        {
            "specs.csv": b'spec_id,pattern,symbol_glob\n1,pub/SYMBOL/,*ZUD\n2,pub/SYMBOL/,"[K,]OR"\n'
        },
    )
    web.faults = {"BZUD/1.zip": [503] * 3}
    options = f"--base-url {BASE_URL} --specs {tmp_path}/specs.csv --date 2024-07-10 --report {tmp_path}/report"
    assert run(f"mirror {options} --bundles {tmp_path} --mirror {mirror.location}") == 1
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert to_multiset(report_df.select("spec_id", "state")) == to_multiset(
        [(1, "incomplete"), (2, "complete")]
    )

    web.faults = {}
    assert run(f"retry --mirror {mirror.location}") == 0
    assert list_mirrored_symbols(mirror) == ["AZUD", "BZUD", "KOR"]
    assert (
        run(f"sync --bundle {tmp_path}/urls/20240710.zip --mirror {mirror.location}")
        == 0
    )
    assert web.requested_keys() == {
        "pub/AZUD/1.zip": 1,
        "pub/BZUD/1.zip": 4,
        "pub/KOR/1.zip": 1,
    }


def test_mirror_reports_unavailable_site(run, web, mirror, tmp_path):
    web.faults = {"": [503] * 3}
    options = (
        f"--base-url {BASE_URL} --pattern pub/SYMBOL/ --symbol-glob * --date 2024-07-10"
    )
    assert run(f"mirror {options} --bundles {tmp_path} --mirror {mirror.location}") == 1
    assert read_zip_members(tmp_path / "urls/20240710.zip") == []


def test_watch_reads_each_text_manifest_once(spark, run, web, mirror, log, tmp_path):
    command = f"watch --inbox {tmp_path}/inbox --checkpoint {tmp_path}/job --mirror {mirror.location}"
    write_files(
        tmp_path / "inbox", {"1/a$*ZUD.txt": f"{BASE_URL}/pub/AZUD/1.zip\r\n".encode()}
    )
    assert run(command) == 0
    write_files(
        tmp_path / "inbox",
        {"1/a$* [+]%.txt": f"{BASE_URL}/pub/KOR/1.zip\n{BASE_URL}/gone".encode()},
    )
    assert run(command) == 1
    assert web.requested_keys() == {"pub/AZUD/1.zip": 1, "pub/KOR/1.zip": 1, "gone": 3}
    assert [row.manifest for row in log.failures(spark).collect()] == ["a$* [+]%.txt"]


def test_watch_bundles_reports_unreadable_bundle(run, mirror, tmp_path):
    write_files(
        tmp_path / "inbox",
        {
            "1.zip": build_zip_bytes(("m.txt", f"{BASE_URL}/pub/KOR/1.zip")),
            "2.zip": b"",
        },
    )
    assert (
        run(
            f"watch-bundles --inbox {tmp_path}/inbox --checkpoint {tmp_path}/job --mirror {mirror.location}"
        )
        == 1
    )
    assert list_mirrored_symbols(mirror) == ["KOR"]


def test_example_specs_are_all_active(spark):
    specs_df = read_specs(
        spark, str(Path(__file__).parents[1] / "examples/market_data_specs.csv")
    )
    assert [row.status for row in validate_specs(specs_df).collect()] == ["active"] * 9
