"""Load a family of weekly date-sharded tables into one partitioned table, and repair their tiers."""

from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.errors import MissingTableError
from campaignmart.operators.layout import union_all
from campaignmart.plans.tiers.repair import (
    MOBILE_LINE_PATTERN,
    repair_tiers,
    repaired_table_name,
)
from campaignmart.sources.audit import FAILED, SUCCESS, AuditedRun
from campaignmart.sources.files import FileSystemClient
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.schemas import WEEKLY_SNAPSHOTS
from campaignmart.sources.sinks import create_table_as
from campaignmart.sources.store import Store

FAMILY_TABLE = "snapshot_family"

# Maximum number of weeks to repair in parallel.
MAX_CONCURRENT_WEEKS = 6

_REPORT_SCHEMA = (
    "snapshot_date date, status string, prom_group_prev string, is_repaired boolean"
)


def read_family(spark: SparkSession, paths_by_date: Mapping[date, str]) -> DataFrame:
    """Union the Parquet tables in ``paths_by_date``, tagging each with its ``snapshot_date``.

    The mapping is explicit because the table names follow no consistent pattern. Columns are matched by name.
    The result has the standard snapshot columns plus any extra source columns; missing columns are null.
    """
    if missing_paths := [
        path
        for path in paths_by_date.values()
        if not FileSystemClient(spark, path).exists(path)
    ]:
        raise MissingTableError(f"No weekly table at {', '.join(missing_paths)}")
    empty_snapshot = create_literal_df(spark, [], WEEKLY_SNAPSHOTS).drop("source_table")
    snapshot_dfs = (
        spark.read.parquet(path).withColumn("snapshot_date", F.lit(day))
        for day, path in paths_by_date.items()
    )
    return union_all([empty_snapshot, *snapshot_dfs])


def load_family(store: Store, paths_by_date: Mapping[date, str]) -> DataFrame:
    """Overwrite only the given date partitions of ``snapshot_family`` and return the full table."""
    snapshots = read_family(store.spark, paths_by_date)
    with store.publish() as txn:
        txn.replace_partitions(
            FAMILY_TABLE, snapshots, ["snapshot_date"], paths_by_date.keys()
        )
    return store.read(FAMILY_TABLE)


def repair_family(
    store: Store,
    paths_by_date: Mapping[date, str],
    promotions: DataFrame,
    line_pattern: str = MOBILE_LINE_PATTERN,
) -> dict[date, BaseException]:
    """Repair each weekly table, write it to ``repaired_tiers_<yyyyMMdd>``, and return any exceptions by date.

    A failed week writes no output and does not stop the others. Each week's audit record includes its source table.
    A rerun overwrites the outputs for the given dates.
    """
    run_time = datetime.now()

    def repair_week(day: date) -> None:
        with AuditedRun(store, repaired_table_name(day), run_time).step(
            "repair", paths_by_date[day]
        ) as audit:
            repaired = repair_tiers(
                read_family(store.spark, {day: paths_by_date[day]}),
                promotions,
                line_pattern,
            )
            stored = create_table_as(
                store,
                repaired_table_name(day),
                repaired.drop("snapshot_date"),
                replace=True,
            )
            audit.number_of_records = stored.count()

    with ThreadPoolExecutor(MAX_CONCURRENT_WEEKS) as pool:
        futures = {
            day: pool.submit(inheritable_thread_target(store.spark)(repair_week), day)
            for day in sorted(paths_by_date)
        }
    return {
        day: future.exception() for day, future in futures.items() if future.exception()
    }


def build_family_report(
    store: Store, dates: Collection[date], failed_dates: Collection[date]
) -> DataFrame:
    """Count total and repaired rows per date and tier. Each failed date gets one row with zero counts."""
    outputs = (
        store.read(repaired_table_name(day)).select(
            F.lit(day).alias("snapshot_date"),
            F.lit(SUCCESS).alias("status"),
            "prom_group_prev",
            (~F.col("prom_group_prev").eqNullSafe(F.col("x_attr_13"))).alias(
                "is_repaired"
            ),
        )
        for day in dates
        if day not in failed_dates
    )
    failures = create_literal_df(
        store.spark, [(day, FAILED, None, None) for day in failed_dates], _REPORT_SCHEMA
    )
    return (
        union_all([failures, *outputs])
        .groupBy("snapshot_date", "status", "prom_group_prev")
        .agg(
            F.count("is_repaired").alias("row_count"),
            F.count_if("is_repaired").alias("repaired_rows"),
        )
    )
