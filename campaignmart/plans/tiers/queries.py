"""Entry points that run the tier jobs and reports against a warehouse directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from campaignmart.plans.tiers import repair, reports
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse

# Weekly snapshot dates known to need tier repair.
AFFECTED_DATES = (
    date(2018, 9, 2),
    date(2018, 10, 7),
    date(2018, 10, 14),
    date(2018, 10, 21),
    date(2018, 10, 28),
    date(2018, 11, 4),
    date(2018, 11, 11),
    date(2018, 11, 18),
    date(2018, 12, 23),
    date(2018, 12, 30),
)


def tier_repair(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = AFFECTED_DATES[-1],
    line_pattern: str = repair.MOBILE_LINE_PATTERN,
) -> DataFrame:
    """Fill the missing mobile tiers in one weekly snapshot, write it and return the stored rows."""
    return repair.repair_snapshot(
        Warehouse(spark, data_dir), Store.fresh(spark), snapshot_date, line_pattern
    )


def tier_repair_backfill(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = AFFECTED_DATES
) -> DataFrame:
    """Repair the given weekly snapshots, write one partition per date and return the stored rows."""
    store = Store.fresh(spark)
    repair.backfill_tiers(Warehouse(spark, data_dir), store, dates)
    return store.read(repair.REPAIRED)


def tier_repair_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with an unparseable allowance label, and count them per week and promotion."""
    return reports.summarize_rejects(
        repair.quarantine_unreadable(Warehouse(spark, data_dir), Store.fresh(spark))
    )


def tier_repair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repair coverage per snapshot, with unrepaired rows broken down by reason."""
    return reports.compute_repair_coverage(
        *Warehouse(spark, data_dir).tables("weekly_snapshots", "promotions")
    )


def promotion_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each promotion's parsed allowance and how many live accounts a parsing error would affect."""
    return reports.summarize_allowances(
        *Warehouse(spark, data_dir).tables("promotions", "account_features")
    )


def tier_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each repaired tier's conversion rate with its product's overall rate."""
    return reports.compute_conversion_by_tier(
        *Warehouse(spark, data_dir).tables("weekly_snapshots", "promotions")
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account tier transitions between weekly snapshots, including new, ceased and removed accounts."""
    return reports.count_state_transitions(
        *Warehouse(spark, data_dir).tables("feature_archive", "promotions")
    )
