"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from lexitally.session import build_session
from tests import awkward_tables
from tests.data_cases import DATA_CASES, large_data_paths, open_case

# The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session with a time zone far from UTC to expose any dependence on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force a test to use the large-data code paths."""
    with large_data_paths(spark):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest generated dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small, handwritten edge-case tables."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory where all tables are empty except keys, job configs and word lists."""
    reference_tables = ("report_keys", "job_configs", "word_lists")
    tables = {
        name: rows if name in reference_tables else []
        for name, rows in awkward_tables.build_tables().items()
    }
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=DATA_CASES)
def data_dir(request):
    """Yield the data directory for each case in DATA_CASES."""
    with open_case(request) as case_dir:
        yield case_dir
