from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from linkloom.operators.skew import ROWS_PER_SALT_SETTING
from linkloom.session import build_session
from tests.odd_wiki import write_edge_case_wiki, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            # Lets the sessions in a sweep share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            # A large, fractional-hour UTC offset exposes any accidental use of local time.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_wiki() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_wiki() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_wiki(tmp_path_factory) -> str:
    return write_edge_case_wiki(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_wiki(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def hot_keys(configure, monkeypatch) -> None:
    """Lower the thresholds so that small datasets exercise key salting and file splitting."""
    monkeypatch.setattr("linkloom.sources.archives.MIN_BLOCKS_PER_PART", 1)
    configure(ROWS_PER_SALT_SETTING, 6)


@pytest.fixture(params=["tiny_wiki", "odd_wiki"])
def wiki(request) -> str:
    """Parametrize over the tiny wiki with default settings and the edge-case wiki with hot keys."""
    if request.param == "odd_wiki":
        request.getfixturevalue("hot_keys")
    return request.getfixturevalue(request.param)
