import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from cadence.session import local_session

    session = local_session(cores="4", shuffle_partitions=8, app="cadence-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Folder of one table set: $TEST_DATA_DIR/sf0.01."""
    root = os.environ["TEST_DATA_DIR"]
    return f"{root.rstrip('/')}/sf0.01"
