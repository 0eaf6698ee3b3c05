import os
from pathlib import Path

import pytest

from tallyhouse import Warehouse
from tests import hostile
from tests.support import start_session, write_export


@pytest.fixture(scope="module")
def spark():
    """Return the shared SparkSession, restarted only after a module that needed a different config."""
    return start_session()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("hostile"), hostile.tables(seed=1))


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse without views, which take longer than these small loads; tests that read by name opt in."""
    return Warehouse(spark, str(tmp_path / "ware house [1]"), named=False)


@pytest.fixture
def landing(tmp_path) -> Path:
    root = tmp_path / "landing 100%"
    for folder in ("source_crm", "source_erp"):
        (root / folder).mkdir(parents=True)
    return root
