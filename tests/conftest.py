import os
from pathlib import Path

import pytest

from tallymill.session import get_session
from tests.support.messy_books import write_messy_books
from tests.support.small_books import SmallBooks


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the folder containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return a folder of small tables in which almost every row is an edge case."""
    return write_messy_books(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture
def small(tmp_path):
    """Return clean master data that each test extends with the rows it needs."""
    return SmallBooks(tmp_path / "landed")
