"""Shared fixtures for the Spark session, the sample exports and an empty store."""

import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from textmill import get_session, open_store
from textmill.sources.store import Partitioning

cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            # Allow one retry per task to mimic a cluster.
            "spark.master": "local[4,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "4",
            # Results must not depend on the time zone, so use one with DST and a half-hour offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty store that uses ``/vol`` as the mount point in stored paths."""
    root = str(tmp_path / "my store[1]")
    return open_store(spark, root, mount="/vol", partitioning=Partitioning(buckets=4))
