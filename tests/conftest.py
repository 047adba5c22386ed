import os
from pathlib import Path

import pytest

from stagewarden.catalog import QUERIES
from stagewarden.session import build_session
from tests.support.hostile import generate_adversarial_tables
from tests.support.landing import write_tables
from tests.support.results import collect_sorted_tuples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession whose time zone has DST and a half-hour offset.

    Results must not depend on the session time zone.
    """
    session = build_session(
        "stagewarden-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Increase the JVM code cache because the tests compile thousands of query plans.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Some tests inject stage failures, and several may hit the same stage.
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile():
    return generate_adversarial_tables(seed=1)


@pytest.fixture(scope="session")
def hostile_dir(hostile, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hostile"), hostile)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that writes a fleet's scans, runs a query and collects the sorted rows.

    ``columns`` is a space-separated list of columns to select; the default is all columns.
    """

    def run_query(query, fleet, columns=""):
        return collect_sorted_tuples(
            QUERIES[query](spark, fleet.land(tmp_path)), *columns.split()
        )

    return run_query
