"""Shared fixtures for the Spark session and test data directories."""

import pytest

from kinetrace.session import build_session
from kinetrace.sources.storage import SHARED_FOLDER_SETTING
from tests import odd_tables
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """A realistic dataset large enough for model training."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A small dataset consisting mostly of edge cases."""
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """The standard tables with no rows."""
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def output(tmp_path):
    """A temporary output path for a job."""
    return str(tmp_path / "output")
