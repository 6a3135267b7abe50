"""Shared fixtures: one local Spark session and the folder of input tables.

The input folder comes from ``TEST_DATA_DIR``, which holds one sub-folder per
scale (``sf0.001``, ``sf0.01``, ``sf0.1``).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from skein.session import local_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="skein-tests")
    if not (s.sparkContext.getConf().get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skein-tests-"))
    yield s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture()
def tmp_out(tmp_path) -> str:
    return str(tmp_path)
