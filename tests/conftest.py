"""Shared fixtures for the Spark session and source table folders."""

import os

import pytest

from schoolpulse import build_session
from tests import awkward
from tests.plans import CLUSTER_SETTINGS
from tests.rows import write_sources


def data_folder(scale):
    """Return the path to the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a small session in a time zone far from UTC to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def like_a_cluster(spark):
    """Apply cluster settings for one test so that Spark plans as if the tables were large."""
    for name, value in CLUSTER_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in CLUSTER_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_folder():
    """Path to a dataset with several hundred schools."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    """Path to a dataset with several thousand schools, enough to evaluate models and estimates."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Path to a small dataset with nulls, ties, duplicates, boundary values and hot keys."""
    return write_sources(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Path to a dataset in which every source table is empty."""
    return write_sources(tmp_path_factory.mktemp("empty"))
