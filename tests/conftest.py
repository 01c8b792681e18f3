import os
from pathlib import Path

import pytest

from reviewlens import build_session
from reviewlens.functions.urls import HOST_ENV_VAR
from reviewlens.operators.skew import MAX_BROADCAST_KEYS, HOT_KEY_ROWS, TILE_ROWS
from reviewlens.session import temporary_settings
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # Retry failed tasks once, to mimic a cluster. A time zone far from UTC exposes any result that
    # depends on the session time zone.
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ui.retainedExecutions": "1",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def host_of_the_sample_addresses():
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(HOST_ENV_VAR, "forge.example")
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def hot_keys(spark):
    """Lower the thresholds so that small inputs trigger hot-key splitting and shuffle joins."""
    limits = {HOT_KEY_ROWS.key: "25", TILE_ROWS.key: "12", MAX_BROADCAST_KEYS.key: "5"}
    with temporary_settings(spark, limits):
        yield
