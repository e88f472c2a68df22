"""Shared fixtures for the Spark session and source data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from martwright.session import build_session
from tests.messy_tables import generate_messy_tables
from tests.support import ALL_SOURCES, LARGE_TABLE_SETTINGS, add_source_file, settings


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # This zone's DST transitions are at midnight, which exposes any time zone dependence.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_table_plans(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def full_folder() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("messy")
    for name, records in generate_messy_tables().items():
        add_source_file(folder, name, records[::2])
        add_source_file(folder, name, records[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in ALL_SOURCES:
        add_source_file(folder, name, [])
    return str(folder)
