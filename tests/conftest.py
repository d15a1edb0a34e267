"""Shared fixtures: a Spark session, sample archives and scratch databases."""

import os
from pathlib import Path

import pytest

from siftwell.session import build_session
from siftwell.sources.scratch import release_scratch, scratch_database
from tests.archives import EdgeCaseGenerator, write_archive


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark = build_session(
        "siftwell tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "8",
            # DST and a half-hour offset expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    yield session
    release_scratch(session)


@pytest.fixture
def database(spark):
    return scratch_database(spark)


@pytest.fixture(scope="session")
def sample():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("odd"), **EdgeCaseGenerator(1).feeds())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))
