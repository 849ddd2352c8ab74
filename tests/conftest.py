import os
from pathlib import Path

import pytest

from monthcast.session import build_local_session
from monthcast.sources.dataset import Dataset
from monthcast.storage import Location
from tests.odd_rows import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark():
    session = build_local_session()
    session.sparkContext.setLogLevel("ERROR")
    # DST transitions in this time zone skip midnight; results must not depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory):
    """Path to a copy of the smallest dataset with handwritten edge-case rows added."""
    folder = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def data(spark, data_dir):
    return Dataset(spark, data_dir)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))
