import os

import pytest

from riskloom import build_session
from riskloom.operators.groups import MAX_GROUP_ROWS_SETTING
from tests.helpers import LARGE_TABLE_SETTINGS, settings
from tests.odd_warehouse import write_edge_case_warehouse
from tests.planted_signal import write_lender_dataset


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "riskloom-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_warehouse(warehouse_dir)
    return str(warehouse_dir)


@pytest.fixture(scope="session")
def lender(tmp_path_factory):
    return write_lender_dataset(tmp_path_factory.mktemp("lender"))


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["ordinary", "oversized"])
def either_route(request, spark):
    """Run a test twice: on the default code path, and with every group of two or more rows treated as oversized."""
    oversized_conf = LARGE_TABLE_SETTINGS | {MAX_GROUP_ROWS_SETTING: "1"}
    with settings(spark, oversized_conf if request.param == "oversized" else {}):
        yield
