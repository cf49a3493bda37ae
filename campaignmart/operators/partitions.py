"""Helpers for collecting partition values and repartitioning DataFrames for partitioned writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.errors import DataError
from campaignmart.operators.skew import (
    fingerprint,
    hot_keys,
    salt_bucket_count,
    shuffle_partitions,
    estimate_task_count,
)

# About 270 years of daily partitions. A column with higher cardinality is unsuitable for partitioning.
MAX_PARTITIONS = 100_000


def collect_pruning_values(df: DataFrame, partition_col: Column | str) -> list | None:
    """Collect the distinct values of a partition column, or return None if there are too many for pruning."""
    rows = df.select(partition_col).distinct().take(MAX_PARTITIONS + 1)
    return [value for (value,) in rows] if len(rows) <= MAX_PARTITIONS else None


def collect_partition_values(df: DataFrame, partition_col: str) -> list:
    """Collect all distinct values of a column such as week, load date or product, raising if there are too many."""
    values = collect_pruning_values(df, partition_col)
    if values is None:
        raise DataError(
            f"{partition_col} has more than {MAX_PARTITIONS} values, too many to partition by"
        )
    return values


def repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Repartition so that each small partition is written as one file and large ones are split by row count.

    Sizes are estimated from ``like``, if given: a DataFrame with the same partitions that is cheaper to compute.
    """
    hot = hot_keys(df if like is None else like, partition_by)
    if not hot:
        return df.hint("rebalance", *partition_by)
    salted = df.withColumn(
        "_piece", F.spark_partition_id() % salt_bucket_count(hot, partition_by)
    )
    return salted.repartition(shuffle_partitions(df), *partition_by, "_piece").drop(
        "_piece"
    )


def join_and_repartition_for_write(
    df: DataFrame,
    partition_by: Sequence[str],
    key: str,
    enrich: Callable[[DataFrame], DataFrame],
    salt_source: Column,
) -> DataFrame:
    """Repartition like :func:`repartition_for_write`, adding the columns that ``enrich`` looks up by ``key``.

    ``df`` is shuffled once, regardless of the lookup table's size: ``enrich`` receives only the keys each task
    needs, and its results are routed to that task. ``salt_source`` is a numeric expression used to salt large
    partitions. ``df`` is read twice, so ``salt_source`` must be deterministic for each row.
    """
    num_tasks = estimate_task_count(df)
    salt = F.pmod(
        salt_source,
        salt_bucket_count(hot_keys(df, partition_by, num_tasks), partition_by),
    )
    assigned = df.withColumn(
        "_task",
        F.pmod(fingerprint([*partition_by, salt]), F.lit(num_tasks)).cast("int"),
    )
    lookup_df = enrich(assigned.select("_task", key).distinct()).repartitionById(
        num_tasks, "_task"
    )
    joined = assigned.repartitionById(num_tasks, "_task").join(
        lookup_df.hint("shuffle_hash"), ["_task", key], "left"
    )
    return joined.select(*df.columns, *lookup_df.drop("_task", key).columns)
