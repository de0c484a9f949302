from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from coppice.session import get_session
from coppice.sources.lake import Lake
from tests import odd_tables
from tests.builders import settings, write_tables

# The tests run many short jobs, so use a small pre-touched heap and fast (C1-only) JIT compilation.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xms1g -Xmn400m -XX:+AlwaysPreTouch -XX:TieredStopAtLevel=1"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = get_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"{_JVM_OPTIONS} -XX:ReservedCodeCacheSize=256m",
            "spark.sql.shuffle.partitions": "4",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Disable partition coalescing and auto-broadcast joins so small data is planned like large data.

    Also sets a non-UTC session time zone.
    """
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "America/Bogota",
        },
    ):
        yield


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(odd_tables.build_edge_case_tables(), []),
    )
