"""Context managers that temporarily override configuration and behavior in tests."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from campaignmart.operators import skew
from campaignmart.sources.store import Store
from tests.support.results import physical_plan


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def spark_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def large_table_paths(spark):
    """Force large-table code paths on small inputs by disabling automatic broadcasts and splitting hot keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    skew_overrides = {
        "SAMPLE_FRACTION": 1.0,
        "MIN_HOT_ROWS": 1,
        "SMALL_INPUT_BYTES": -1,
    }
    with spark_settings(spark, settings), patch.multiple(skew, **skew_overrides):
        yield


@contextmanager
def stop_before_publishing(table: str, after: int = 0):
    """Allow ``after`` commits to ``table``, then simulate a crash between writing its files and committing them."""
    original_commit = Store._commit
    allowed_commits = iter(range(after))

    def commit_or_fail(store, base, changes):
        if table in changes.tables and next(allowed_commits, None) is None:
            raise Stopped(table)
        original_commit(store, base, changes)

    with patch.object(Store, "_commit", commit_or_fail):
        yield


@contextmanager
def recorded_writes():
    """Record the physical plan of every Parquet write by output path, for both stored and scratch tables."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def record_and_write(writer, path, **options):
        plans[path] = physical_plan(writer._df)
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans
