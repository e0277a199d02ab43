"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from termwise import Warehouse
from termwise.operators import joins, sizing, skew
from termwise.session import start_session
from tests.builders import write_feeds
from tests.tangled import generate_edge_case_feeds

# Thousands of tiny queries generate a lot of code that runs only once, and Hadoop spawns a process per local file.
_JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:TieredStopAtLevel=1",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else "",
)


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = start_session(
        "local[4]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Realistic feeds for a few hundred customers."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Realistic feeds with enough rows to evaluate estimates and trained models."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small edge-case feeds with ties, nulls, duplicates and rows on window boundaries."""
    return write_feeds(
        tmp_path_factory.mktemp("tangled"), **generate_edge_case_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Feeds with no rows."""
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def eight_tasks(set_conf) -> None:
    """Force eight shuffle partitions regardless of data size."""
    set_conf("spark.sql.shuffle.partitions", "8")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def as_if_large(set_conf, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the large-input code paths on small data: disable broadcast joins and split hot keys."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(skew, "ROWS_PER_WINDOW", 40)
