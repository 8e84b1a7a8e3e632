import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from requestmart.session import build_session

    session = build_session("local[4]", app_name="requestmart-tests", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="requestmart-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder below the shared checkpoint folder."""
    from requestmart.session import new_run_folder

    return new_run_folder(spark, "test")
