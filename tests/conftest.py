"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from deedmart.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, get_session
from tests.awkward_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "3",
            # Deliberately far from UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample dataset (about 35,000 realistic lines)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_huge(spark):
    """Force the large-table code paths on small data by disabling broadcasts and splitting groups."""
    settings = {
        MAX_GROUP_ROWS: "20",
        MAX_BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "huge"])
def either_scale(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
