import os
from pathlib import Path

import pytest

from gridclim.runtime import CHECKPOINT_SETTING, session_builder
from tests.building import write_data_folder
from tests.odd_rows import write_edge_case_folder
from tests.random_rows import write_random_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("gridclim-tests")
        # Retry each failed task once, to mimic task retries on a cluster.
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Honolulu")
        .config(CHECKPOINT_SETTING, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def random_data(spark, tmp_path_factory) -> str:
    seed = int(os.environ.get("TEST_SEED", "1"))
    return write_random_folder(tmp_path_factory.mktemp("random"), seed)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), lambda table: [])


@pytest.fixture(params=["medium_data", "odd_data", "random_data", "empty_data"])
def data_dir(request) -> str:
    """Parametrise a test over the realistic, edge-case, random and empty data directories."""
    return request.getfixturevalue(request.param)
