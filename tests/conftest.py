import itertools
import os
from pathlib import Path

import pytest

from shortlist.session import build_session
from shortlist.sources import store
from tests.awkward import make_edge_case_tables
from tests.helpers import make_learnable_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the directory of a sample dataset with enough bookings for training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("learnable"), **make_learnable_tables())
