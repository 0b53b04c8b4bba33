from __future__ import annotations

import os
from pathlib import Path

import pytest

from leadflow.session import build_session
from leadflow.storage import Location
from tests.brute_force import Data
from tests.odd_tables import EdgeCaseTableGenerator, write_tables
from tests.support import CallLog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Day and hour boundaries are defined in UTC; a large offset exposes code that relies on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Allow two attempts per task so that tests can simulate task failures and retries on a cluster.
    session = build_session("leadflow-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def make_tables(tmp_path_factory, data_root):
    """Return a factory that writes the given rows as a full set of tables."""
    return lambda **tables: Data(
        write_tables(tmp_path_factory.mktemp("tables"), data_root / "sf0.001", tables)
    )


@pytest.fixture(scope="session")
def sample(data_root) -> Data:
    return Data(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> Data:
    return Data(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd(make_tables) -> Data:
    return make_tables(**EdgeCaseTableGenerator(7).build())


@pytest.fixture(scope="session")
def empty(make_tables) -> Data:
    return make_tables()


@pytest.fixture
def data(request) -> Data:
    """Return the dataset fixture named by the test's indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def call_log(tmp_path_factory) -> CallLog:
    return CallLog(tmp_path_factory.mktemp("calls"))


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))
