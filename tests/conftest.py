import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelkin.limits import CONF_PREFIX
from reelkin.sources.scratch import scratch_scope
from tests.odd_data import write_edge_case_folder
from tests.support import write_folder


@pytest.fixture(scope="session")
def session():
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the session time zone, so test with a large UTC offset.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    """Yield the shared SparkSession and clean up the test's scratch tables on teardown."""
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def limits(session):
    """Yield a function that overrides size limits for one test, so small inputs exercise large-input code paths."""
    overridden_names = set()

    def set_limits(**overrides: int) -> None:
        for name, value in overrides.items():
            session.conf.set(CONF_PREFIX + name, str(value))
        overridden_names.update(overrides)

    yield set_limits
    for name in overridden_names:
        session.conf.unset(CONF_PREFIX + name)
