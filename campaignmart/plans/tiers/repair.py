"""Tier repair: derive missing mobile tiers in snapshot rows from each account's promotion."""

from collections.abc import Sequence
from datetime import date
from itertools import batched
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT
from campaignmart.errors import DataError
from campaignmart.functions.promotions import (
    SIM_ONLY,
    allowance_kind,
    is_live,
    lacks_tier,
    promotion_tier,
    repaired_tier,
)
from campaignmart.operators.joins import lookup
from campaignmart.sources.sinks import create_table_as, quarantine_table_name
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse

REPAIRED = "repaired_tiers"

# LIKE pattern matching the mobile product lines.
MOBILE_LINE_PATTERN = "%Mob%"


def get_mobile_promotions(
    promotions: DataFrame, line_pattern: str = MOBILE_LINE_PATTERN
) -> DataFrame:
    """Return mobile promotions with their ``tier``. Labels are parsed once per promotion, not per fact row."""
    return promotions.filter(F.col("promotion_product_line").like(line_pattern)).select(
        F.col("edw_product_key").alias("mob_promotion_key"),
        "promotion_group_lvl1",
        "promotion_group_lvl4",
        promotion_tier("promotion_group_lvl1", "promotion_group_lvl4").alias("tier"),
        F.lit(True).alias("has_promotion"),
    )


def with_promotion(
    df: DataFrame, promotions: DataFrame, line_pattern: str = MOBILE_LINE_PATTERN
) -> DataFrame:
    """Left join each row to its mobile promotion. Promotion columns are null for unmatched rows."""
    return lookup(
        df, get_mobile_promotions(promotions, line_pattern), ["mob_promotion_key"]
    )


def repair_tiers(
    snapshots: DataFrame, promotions: DataFrame, line_pattern: str = MOBILE_LINE_PATTERN
) -> DataFrame:
    """Return every snapshot row with its repaired tier in ``prom_group_prev``."""
    return with_promotion(snapshots, promotions, line_pattern).select(
        "snapshot_date",
        "x_attr_13",
        "mob_gsm_service_status",
        "promotion_group_lvl1",
        "product_name",
        ACCOUNT,
        F.to_date("execution_launch_dt").alias("execution_launch_dt"),
        "wave_id",
        "campaign_id",
        repaired_tier("x_attr_13", "mob_gsm_service_status", "tier").alias(
            "prom_group_prev"
        ),
    )


def repaired_table_name(snapshot_date: date) -> str:
    """Return the output table name for a repaired snapshot."""
    return f"{REPAIRED}_{snapshot_date:%Y%m%d}"


def repair_snapshot(
    warehouse: Warehouse,
    store: Store,
    snapshot_date: date,
    line_pattern: str = MOBILE_LINE_PATTERN,
    replace: bool = False,
) -> DataFrame:
    """Repair one weekly snapshot, write it to ``repaired_tiers_<yyyyMMdd>`` and return the table."""
    snapshot = warehouse.table("weekly_snapshots").filter(
        F.col("snapshot_date") == snapshot_date
    )
    repaired = repair_tiers(snapshot, warehouse.table("promotions"), line_pattern).drop(
        "snapshot_date"
    )
    return create_table_as(store, repaired_table_name(snapshot_date), repaired, replace)


def backfill_tiers(
    warehouse: Warehouse,
    store: Store,
    dates: Sequence[date],
    line_pattern: str = MOBILE_LINE_PATTERN,
    run_id: str | None = None,
    dates_per_commit: int = 5,
) -> None:
    """Overwrite the given date partitions of ``repaired_tiers``, leaving other partitions unchanged.

    Dates are committed in batches. A restart with the same ``run_id`` skips dates that are already committed.
    """
    run_id = run_id or uuid4().hex
    snapshots, promotions = warehouse.tables("weekly_snapshots", "promotions")
    pending_dates = [
        day for day in sorted(set(dates)) if store.mark(f"{REPAIRED}/{day}") != run_id
    ]
    for batch_dates in batched(pending_dates, dates_per_commit):
        repaired = repair_tiers(
            snapshots.filter(F.col("snapshot_date").isin(*batch_dates)),
            promotions,
            line_pattern,
        )
        with store.publish() as txn:
            txn.replace_partitions(REPAIRED, repaired, ["snapshot_date"], batch_dates)
            for day in batch_dates:
                txn.mark(f"{REPAIRED}/{day}", run_id)


def quarantine_unreadable(
    warehouse: Warehouse, store: Store, strict: bool = False
) -> DataFrame:
    """Quarantine and return the rows that need a tier but have an unparseable SIM-only allowance.

    The repair leaves these rows unchanged. With ``strict``, any such row raises a ``DataError`` reporting its label.
    """
    snapshots, promotions = warehouse.tables("weekly_snapshots", "promotions")
    invalid_promotions = get_mobile_promotions(promotions).filter(
        (F.col("promotion_group_lvl1") == SIM_ONLY)
        & (allowance_kind("promotion_group_lvl4") == "INVALID")
    )
    repair_candidates = snapshots.filter(
        lacks_tier("x_attr_13") & is_live("mob_gsm_service_status")
    )
    invalid_labels = invalid_promotions.select(
        "mob_promotion_key", "promotion_group_lvl4"
    )
    rejected = lookup(repair_candidates, invalid_labels, ["mob_promotion_key"], "inner")
    quarantined = create_table_as(
        store, quarantine_table_name(REPAIRED), rejected, replace=True
    )
    if strict and (row := quarantined.first()):
        raise DataError(
            f"Promotion {row.mob_promotion_key} has the unreadable label {row.promotion_group_lvl4!r}"
        )
    return quarantined
