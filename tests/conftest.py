import tempfile

import pytest

from citaflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="citaflow-test-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=4,
        warehouse_dir=f"{scratch}/warehouse",
        checkpoint_dir=f"{scratch}/checkpoints",
    )
    yield session
    session.stop()
