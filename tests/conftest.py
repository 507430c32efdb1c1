"""Shared SparkSession and warehouse fixtures."""

import os
from pathlib import Path

import pytest

from ledgersift.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST exposes any step that converts a naive timestamp through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def small_warehouse():
    return _sample_warehouse_path("sf0.001")


@pytest.fixture(scope="session")
def medium_warehouse():
    return _sample_warehouse_path("sf0.01")


@pytest.fixture(scope="session")
def odd_warehouse(spark, tmp_path_factory):
    return made_up.write_warehouse(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_warehouse(spark, tmp_path_factory):
    return made_up.write_warehouse(tmp_path_factory.mktemp("empty"), {})


def _sample_warehouse_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample warehouses.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
