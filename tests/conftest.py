import os

import pytest

from quotemill.operators.skew import MAX_GROUP_ROWS_SETTING
from quotemill.session import build_session
from quotemill.sources.warehouse import Warehouse
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # The suite's thousands of tiny plans finish before the optimising JIT would pay off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Use a zone far from UTC with daylight saving to catch time-zone-dependent results.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_groups(spark):
    """Treat keys with a few dozen rows as skewed, and disable auto-broadcast so it can't mask skew."""
    with settings(
        spark, {MAX_GROUP_ROWS_SETTING: 20, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
