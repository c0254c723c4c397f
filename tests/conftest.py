"""Shared SparkSession and dataset fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cardsieve.session import build_session
from tests.awkward import write_edge_case_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with DST and a half-hour UTC offset, to catch time zone dependencies."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("cardsieve-tests", "local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small datasets covering ties, boundary values, duplicates and nulls."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_datasets(data_dir)
    return data_dir
