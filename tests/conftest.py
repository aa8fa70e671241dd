import logging
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillhouse tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        # The suite runs thousands of tiny jobs, so limit UI history and skip call-site capture.
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = spark.conf.getAll
    changed_keys = set()

    def set_conf(key: str, value: object) -> None:
        changed_keys.add(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in changed_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture
def many_partitions(configure: Callable[[str, object], None]) -> None:
    """Disable AQE coalescing so that small shuffles span multiple partitions, like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def job_log(caplog: pytest.LogCaptureFixture) -> pytest.LogCaptureFixture:
    caplog.set_level(logging.INFO, "tillhouse")
    return caplog


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
