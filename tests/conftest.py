"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from tests import samples
from tripline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # Test inputs are too small for the optimizing JIT compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A half-hour UTC offset with DST exposes jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Low enough to trigger salting of hot keys on small inputs.
        "spark.tripline.join.rowsPerSalt": "40",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _generated_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def given_dir() -> str:
    """Directory of generated tables at scale factor 0.01."""
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Directory of generated tables at scale factor 0.001."""
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Directory of generated tables at scale factor 0.1, for tests that need many labels."""
    return _generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables: ties, boundary values, nulls, duplicates, hot keys."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which every table is empty."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["given_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the generated and edge-case datasets."""
    return request.getfixturevalue(request.param)
