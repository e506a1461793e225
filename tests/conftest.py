"""Shared fixtures for the Spark session and source table directories."""

import os

import pytest

from tallymart.operators.hot_keys import SLICE_ROWS_SETTING
from tallymart.operators.sizes import LARGE_INPUT_SETTING
from tallymart.session import build_session, settings
from tallymart.sinks.warehouse import RANGE_SETTING, Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the generated tables at several scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths on small data: salting, slicing, partitioning, shuffle joins."""
    conf_overrides = {
        LARGE_INPUT_SETTING: "0",
        SLICE_ROWS_SETTING: "8",
        RANGE_SETTING: "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["small", "large"])
def at_either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
