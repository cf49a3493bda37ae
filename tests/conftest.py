"""Shared fixtures for the Spark session, table stores and warehouses."""

import os
from pathlib import Path

import pytest

from campaignmart.session import build_session
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.settings import large_table_paths
from tests.support.tables import write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "campaignmart-tests",
        {
            # Allow one retry per task, since tasks can also be retried on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample warehouses sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a warehouse with nulls, duplicates, ties, skewed keys and edge-case text, in three files per table."""
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a warehouse that is empty except for a calendar, a cursor and registered snapshots."""
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def awkward(spark, awkward_dir):
    return Warehouse(spark, awkward_dir)


@pytest.fixture
def build_warehouse(spark, tmp_path_factory):
    """Return a factory that builds a warehouse from lists of rows keyed by table name."""
    return lambda **tables: Warehouse(
        spark, write_warehouse(tmp_path_factory.mktemp("warehouse"), tables)
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    """Run a test against both the small-table and the large-table code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
