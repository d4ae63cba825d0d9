"""Shared pytest fixtures, including a single local Spark session for all tests."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from feedlens.session import build_session
from tests import awkward
from tests.support import LARGE_INPUT_SETTINGS, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("feedlens-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def stop_streams(spark: SparkSession) -> Iterator[None]:
    yield
    for query in spark.streams.active:
        query.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str | None], None]]:
    """Yield a function that sets or unsets a Spark config value for the current test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: str | None) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        set_conf(key, value)


@pytest.fixture
def as_on_large_input(configure: Callable[[str, str], None]) -> None:
    """Force large-input query plans (many partitions and shuffle joins) on small test data."""
    for key, value in LARGE_INPUT_SETTINGS.items():
        configure(key, value)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small input tables covering edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
