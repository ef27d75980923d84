"""Shared fixtures, including the Spark session and test table directories."""

import os

import pytest

from mirrorline.session import build_session
from mirrorline.sources.mirror import Mirror
from mirrorline.sources.run_log import RunLog
from tests import odd_tables
from tests.fake_web import FakeWeb


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Allow one retry per task, so tests can simulate executor loss.
            "spark.master": "local[8, 2]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Test queries are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
            "spark.driver.memory": "4g",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def recorded_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["recorded", "odd"])
def tables_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def web(tmp_path):
    return FakeWeb(tmp_path / "requests.jsonl")


@pytest.fixture
def log(tmp_path):
    return RunLog(str(tmp_path / "log"), "run-1")


@pytest.fixture
def mirror(tmp_path):
    return Mirror(str(tmp_path / "mirror"))
