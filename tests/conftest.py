import os

import pytest

from martloom.run_calendar import Calendar
from martloom.session import build_session
from tests.sample_calendar import SAMPLE_CALENDAR

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session", autouse=True)
def sample_calendar():
    """Pin the calendar so jobs without explicit dates use the as-of date of the sample tables."""
    Calendar.pin(SAMPLE_CALENDAR)


@pytest.fixture
def real_clock():
    Calendar.pin(None)
    yield
    Calendar.pin(SAMPLE_CALENDAR)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE coalescing so small data stays spread over all shuffle partitions, as large data would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture
def visible_skew(settings, many_partitions):
    """Lower the AQE skew join thresholds so a few kilobytes behave like a few hundred megabytes."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
