"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest

from barrelbook.session import SHARED_FOLDER_SETTING, build_session
from tests import awkward_data
from tests.support import LARGE_SCALE_CONF, DATA_SETS, session_settings

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # The suite runs thousands of tiny jobs that finish too quickly to benefit from the C2 JIT.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", SETTINGS)
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a representative dataset with a few thousand data points."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write a small dataset covering a wide range of edge cases and return its path."""
    folder = str(tmp_path_factory.mktemp("awkward"))
    awkward_data.write_tables(folder)
    return folder


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write a dataset in which every input table is empty and return its path."""
    folder = str(tmp_path_factory.mktemp("empty"))
    awkward_data.write_tables(folder, empty=True)
    return folder


@pytest.fixture(params=DATA_SETS)
def data_dir(request):
    """Parametrize a test over all datasets."""
    if request.param.endswith("as if huge"):
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param.split()[0]}_dir")


@pytest.fixture
def folder(tmp_path):
    """Return a job output path containing spaces and a percent sign."""
    return str(tmp_path / "job output 100%")


@pytest.fixture
def as_if_huge(spark):
    """Force small inputs through the large-scale code paths."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield
