import os
from pathlib import Path

import pytest

from milepost.session import build_session
from tests.awkward import make_edge_case_tables, write_dataset


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "milepost-tests",
        "local[4]",
        {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def recorded_dir():
    """Return the path to a dataset of realistic traffic and documents."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of datasets")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return the path to a small dataset with ties, duplicates, nulls and extreme values."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return the path to a dataset of empty tables."""
    return write_dataset(
        tmp_path_factory.mktemp("empty"), {name: [] for name in make_edge_case_tables()}
    )
