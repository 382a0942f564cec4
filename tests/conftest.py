import os
from pathlib import Path

import pytest

from dealflow.session import build_session
from dealflow.sources.tables import read_warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.boundary_data import ACCOUNTS, DEALS
from tests.support import use_non_utc_time_zone, like_large_tables, write_test_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers must be able to import the library and the scorers defined in the tests.
    repo_root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    # On tables this small, the JVM's optimising JIT compiler costs more time than it saves.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    )
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with like_large_tables(spark):
        yield


@pytest.fixture
def far_from_utc(spark):
    with use_non_utc_time_zone(spark):
        yield


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_test_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_test_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture(scope="session")
def boundary_folder(tmp_path_factory):
    return write_test_tables(
        tmp_path_factory.mktemp("boundary"), accounts=ACCOUNTS, deals=DEALS
    )


@pytest.fixture
def boundary(spark, boundary_folder):
    """Load the manually verified boundary-value accounts and deals."""
    return read_warehouse(spark, boundary_folder)
