import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.fleet import write_edge_case_archive, write_empty_archive
from voltspan.operators.timeline import MIN_HOT_ROWS_SETTING
from voltspan.settings import session_builder

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session whose time zone has daylight saving, on which no result may depend."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample archive {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_archive() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_archive() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def hot_keys_split(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that even a tiny table's frequent keys are split into small blocks."""
    spark.conf.set(MIN_HOT_ROWS_SETTING, "1")
    yield
    spark.conf.unset(MIN_HOT_ROWS_SETTING)


@pytest.fixture(params=["whole", "split"])
def either_way(request: pytest.FixtureRequest) -> None:
    """Run a test once with plain window functions and once with hot-key splitting."""
    if request.param == "split":
        request.getfixturevalue("hot_keys_split")
