"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from campaignmart.sources.files import FileSystemClient

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCRATCH_PREFIX = "campaignmart-scratch-"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    parent = f"file:{tempfile.gettempdir()}"
    sc.setCheckpointDir(
        FileSystemClient(spark, parent).new_temporary_folder(parent, "campaignmart-")
    )
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique directory path for a job with no configured output location."""
    parent = get_checkpoint_folder(spark)
    return FileSystemClient(spark, parent).new_folder(parent, "campaignmart-output-")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is kept until the application exits.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also allows column pruning
    on later reads and gives the join planner accurate size statistics.
    """
    parent = get_checkpoint_folder(rows.sparkSession)
    return _write_and_read(
        rows,
        FileSystemClient(rows.sparkSession, parent).new_temporary_folder(
            parent, _SCRATCH_PREFIX
        ),
    )


class ScratchSpace:
    """Context manager for scratch tables (see :func:`materialize`) that are deleted on release or on exit."""

    def __init__(self, spark: SparkSession):
        self._parent = get_checkpoint_folder(spark)
        self._files = FileSystemClient(spark, self._parent)
        self._tables: dict[str, DataFrame | None] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        while self._tables:
            self._files.remove_if_own(self._tables.popitem()[0])

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame to a scratch table and read it back."""
        directory = self._files.new_folder(self._parent, _SCRATCH_PREFIX)
        self._tables[directory] = None
        self._tables[directory] = _write_and_read(rows, directory)
        return self._tables[directory]

    def release(self, df: DataFrame) -> None:
        """Delete a scratch table that will not be read again. DataFrames not created by this instance are ignored."""
        for directory in [
            directory
            for directory, tracked_df in self._tables.items()
            if tracked_df is df
        ]:
            self._files.remove_if_own(directory)
            del self._tables[directory]

    def advance(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's DataFrame, then release the previous one."""
        next_df = self.materialize(rows)
        self.release(previous_df)
        return next_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the context exits."""
    with ScratchSpace(rows.sparkSession) as scratch:
        yield scratch.materialize(rows)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _write_and_read(rows: DataFrame, directory: str) -> DataFrame:
    rows.write.parquet(f"{directory}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{directory}/rows")
