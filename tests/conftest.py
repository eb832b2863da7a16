import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from duebook.session import get_session
from tests.awkward import write_edge_case_tables
from tests.support import configured, planned_as_if_large


@pytest.fixture(scope="session")
def spark():
    # A half-hour UTC offset exposes results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), data_root / "sf0.001", seed=1
    )


@pytest.fixture(scope="session", params=["sf0.01", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    """Parametrize tests over the realistic dataset and the small edge-case dataset."""
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def as_if_large(spark):
    with planned_as_if_large(spark):
        yield
