"""Shared fixtures: a local SparkSession and the shop datasets that every job is tested on."""

import os
from pathlib import Path

import pytest

from clickglow.session import build_session
from tests.rough_shop import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, ShopDataset, settings


def pytest_addoption(parser):
    parser.addoption(
        "--shops",
        default="rough,sf0.001",
        help="folders under TEST_DATA_DIR to run the jobs on; 'rough' is built by the tests",
    )


def pytest_generate_tests(metafunc):
    if "shop" in metafunc.fixturenames:
        metafunc.parametrize(
            "shop", metafunc.config.getoption("shops").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # This variable would override ``spark.local.dir``, where tests look for shuffle files.
    os.environ.pop("SPARK_LOCAL_DIRS", None)
    session = build_session(
        "clickglow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            # Results must not depend on the session time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(data_dir)
    return ShopDataset(data_dir)


@pytest.fixture
def at_scale(spark):
    """Configure Spark to use large-scale query plans on small test inputs."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def shop(request):
    if request.param != "rough":
        return ShopDataset(request.getfixturevalue("data_root") / request.param)
    request.getfixturevalue("at_scale")
    return request.getfixturevalue("rough")
