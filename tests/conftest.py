import os
from pathlib import Path

import pytest

from linemill.plans.limits import BROADCAST_THRESHOLD_KEY, HOT_KEY_ROWS_KEY
from linemill.session import get_session
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "linemill tests",
        master="local[4]",
        settings={
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return str(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths: hot-key splitting, salting and no broadcast joins."""
    conf_overrides = {
        HOT_KEY_ROWS_KEY: "5",
        BROADCAST_THRESHOLD_KEY: "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with the default thresholds and with the `as_if_large` fixture."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
