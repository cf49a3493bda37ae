"""Individual tier repair stages, exposed as standalone queries for inspection and debugging."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT
from campaignmart.functions import promotions, text
from campaignmart.plans.tiers import repair, reports
from campaignmart.plans.tiers.queries import AFFECTED_DATES
from campaignmart.sources import sinks
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse


def affected_snapshots(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = AFFECTED_DATES
) -> DataFrame:
    """Return the weekly snapshots read by the backfill. The date filter is pushed down to skip other weeks."""
    return (
        Warehouse(spark, data_dir)
        .table("weekly_snapshots")
        .filter(F.col("snapshot_date").isin(*dates))
    )


def recorded_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per snapshot and recorded tier, treating null and empty tiers as ``NONE``."""
    recorded_tier = text.default_if_missing("x_attr_13", promotions.NO_TIER).alias(
        "recorded_tier"
    )
    snapshots = Warehouse(spark, data_dir).table("weekly_snapshots")
    return snapshots.groupBy("snapshot_date", recorded_tier).agg(
        F.count("*").alias("row_count")
    )


def snapshots_with_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join snapshot rows to their mobile promotion. Promotions from other product lines do not match."""
    joined = repair.with_promotion(
        *Warehouse(spark, data_dir).tables("weekly_snapshots", "promotions")
    )
    return joined.select(
        "snapshot_date",
        ACCOUNT,
        "mob_promotion_key",
        "promotion_group_lvl1",
        "promotion_group_lvl4",
    )


def outdated_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a recorded SIM-only tier but a non-SIM promotion. The repair keeps these stale tiers."""
    joined = repair.with_promotion(
        *Warehouse(spark, data_dir).tables("weekly_snapshots", "promotions")
    )
    outdated = joined.filter(
        F.col("x_attr_13").like("SIMO%") & ~F.col("promotion_group_lvl1").like("%SIM%")
    )
    return outdated.select(
        "snapshot_date", ACCOUNT, "x_attr_13", "promotion_group_lvl1"
    )


def repair_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed repair decisions: row counts by recorded tier, status, promotion group and result."""
    repaired = repair.repair_tiers(
        *Warehouse(spark, data_dir).tables("weekly_snapshots", "promotions")
    )
    by_decision = repaired.groupBy(
        "x_attr_13", "mob_gsm_service_status", "promotion_group_lvl1", "prom_group_prev"
    )
    return by_decision.agg(F.count("*").alias("row_count"))


def account_tier_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's tier state per weekly feature snapshot, the input to the tier migration report."""
    return reports.derive_account_states(
        *Warehouse(spark, data_dir).tables("feature_archive", "promotions")
    )


def offered_allowance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct allowance label in the responses with its row count, kind and parsed gigabytes."""
    responses = Warehouse(spark, data_dir).table("responses")
    label_counts = responses.groupBy(F.col("x_attr_4").alias("label")).agg(
        F.count("*").alias("row_count")
    )
    return label_counts.withColumns(
        {
            "allowance_kind": promotions.allowance_kind("label"),
            "allowance_gb": promotions.allowance_gb("label"),
        }
    )


def offered_gigabytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of offers with a numeric allowance and their exact total in gigabytes, per product."""
    gigabytes = text.strip_to_number("x_attr_4", promotions.LABEL_TOKENS)
    by_product = Warehouse(spark, data_dir).table("responses").groupBy("product_name")
    return by_product.agg(
        F.count(gigabytes).alias("offers"), F.sum(gigabytes).alias("offered_gb")
    )


def store_all_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair all weekly snapshots, write them to one new compressed table and return the stored rows."""
    repaired = repair.repair_tiers(
        *Warehouse(spark, data_dir).tables("weekly_snapshots", "promotions")
    )
    return sinks.create_table_as(Store.fresh(spark), repair.REPAIRED, repaired)
