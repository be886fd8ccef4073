import os
import time
from contextlib import ExitStack
from pathlib import Path

import pytest

from gridtally.session import build_session, overridden


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a zone with daylight saving to verify that results do not depend on the system or session time zone.
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    session = build_session(
        "gridtally tests",
        {
            # Four cores, with one retry per failed task.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "6g",
            # Workers cannot import from the working directory, just as on a cluster.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a session config value until the end of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(overridden(spark, {key: value}))
