"""Shared Spark session and data fixtures. TEST_DATA_DIR points to the directory of sample extracts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from farehouse.operators.skew import MIN_ROWS_SETTING
from farehouse.session import build_session
from farehouse.sources.warehouse import Warehouse
from tests.made_up import generate_edge_case_tables, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.driver.memory": "4g",
        # Thousands of small jobs would overflow the JVM's default code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale(spark) -> SparkSession:
    """Return a session that simulates large tables: no auto-broadcast or coalescing, and a 20-row hot key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    session.conf.set(MIN_ROWS_SETTING, "20")
    return session


@pytest.fixture(params=["spark", "large_scale"])
def either_scale(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), namespace_prefix=None)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture(scope="session")
def small_extract() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_extract() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), {})
