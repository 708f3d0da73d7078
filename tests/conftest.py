import os
import tempfile

import pytest

from opsledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    assert "TEST_DATA_DIR" in os.environ, "set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1"
    session = build_session("local[4]", app="opsledger-tests", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
