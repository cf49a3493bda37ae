"""Tests for tier job writes, reruns and restarts."""

import pytest

from campaignmart.errors import DataError, MissingTableError, TableExistsError
from campaignmart.plans.tiers import family, repair, sql, steps
from campaignmart.plans.tiers.queries import AFFECTED_DATES
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.store import Store
from tests.support.results import (
    assert_results_equal,
    to_multiset,
    column,
    physical_plan,
    run_sql,
)
from tests.support.settings import Stopped, stop_before_publishing

LAST_AFFECTED_DATE = AFFECTED_DATES[-1]


def test_overwriting_repaired_snapshot_requires_replace_flag(awkward, store):
    first_df = repair.repair_snapshot(awkward, store, LAST_AFFECTED_DATE)
    assert all(file.endswith(".zstd.parquet") for file in first_df.inputFiles())
    with pytest.raises(TableExistsError):
        repair.repair_snapshot(
            awkward, store, LAST_AFFECTED_DATE, line_pattern="no such line"
        )
    second_df = repair.repair_snapshot(
        awkward, store, LAST_AFFECTED_DATE, line_pattern="no such line", replace=True
    )
    assert column(second_df, "promotion_group_lvl1") == [None] * first_df.count()


def test_resumed_backfill_processes_only_remaining_dates(spark, awkward, store):
    with stop_before_publishing(repair.REPAIRED, after=1), pytest.raises(Stopped):
        repair.backfill_tiers(awkward, store, AFFECTED_DATES, run_id="night")
    committed_files = set(store.read(repair.REPAIRED).inputFiles())
    repair.backfill_tiers(
        awkward, Store(spark, store.root), AFFECTED_DATES, run_id="night"
    )
    assert committed_files and committed_files < set(
        store.read(repair.REPAIRED).inputFiles()
    )
    assert_results_equal(
        store.read(repair.REPAIRED), run_sql(awkward.folder, sql.TIER_REPAIR_BACKFILL)
    )


def test_backfill_rerun_overwrites_only_requested_dates(awkward, store):
    repair.backfill_tiers(awkward, store, AFFECTED_DATES, dates_per_commit=10)
    before_df = store.read(repair.REPAIRED)
    repair.backfill_tiers(
        awkward,
        store,
        [LAST_AFFECTED_DATE, LAST_AFFECTED_DATE],
        line_pattern="no such line",
    )
    after_df = store.read(repair.REPAIRED)
    is_last_date = f"snapshot_date = '{LAST_AFFECTED_DATE}'"
    assert_results_equal(
        after_df.filter(f"NOT {is_last_date}"), before_df.filter(f"NOT {is_last_date}")
    )
    assert (
        column(after_df.filter(is_last_date), "promotion_group_lvl1")
        == [None] * before_df.filter(is_last_date).count()
    )


def test_strict_validation_reports_unparseable_label(build_warehouse, store):
    plan = {
        "promotion_product_line": "Mobile",
        "promotion_group_lvl1": "SIM Only",
        "promotion_group_lvl4": "D-500MB",
    }
    row = {
        "snapshot_date": LAST_AFFECTED_DATE,
        "source_table": "T",
        "mob_gsm_service_status": "L",
        "mob_promotion_key": 1,
    }
    promotions = [plan | {"edw_product_key": 1}]
    handset_warehouse = build_warehouse(
        promotions=promotions, weekly_snapshots=[row | {"x_attr_13": "Handset"}]
    )
    assert repair.quarantine_unreadable(handset_warehouse, store, strict=True).isEmpty()
    with pytest.raises(DataError, match="D-500MB"):
        repair.quarantine_unreadable(
            build_warehouse(promotions=promotions, weekly_snapshots=[row]),
            store,
            strict=True,
        )


def test_load_family_resolves_columns_by_name_and_overwrites_only_mapped_dates(
    spark, store, tmp_path
):
    first_date, second_date = AFFECTED_DATES[:2]
    old_path = str(tmp_path / "ALL_SNAP")
    new_path = str(tmp_path / "new_snap")
    create_literal_df(
        spark, [("C1", "")], "campaign_id string, x_attr_5 string"
    ).write.parquet(old_path)
    create_literal_df(
        spark, [(7, "C2")] * 2, "extra int, CAMPAIGN_ID string"
    ).write.parquet(new_path)
    columns = ["snapshot_date", "campaign_id", "x_attr_5", "extra"]

    with pytest.raises(MissingTableError, match="gone"):
        family.load_family(
            store, {first_date: old_path, second_date: str(tmp_path / "gone")}
        )
    assert not store.has(family.FAMILY_TABLE)
    loaded_df = family.load_family(store, {first_date: old_path, second_date: new_path})
    assert to_multiset(loaded_df.select(columns)) == {
        (first_date, "C1", "", None): 1,
        (second_date, "C2", None, 7): 2,
    }
    reloaded_df = family.load_family(store, {second_date: old_path})
    assert to_multiset(reloaded_df.select(columns)) == {
        (first_date, "C1", "", None): 1,
        (second_date, "C1", "", None): 1,
    }


def test_repair_uses_pruned_scan_without_shuffle(spark, awkward):
    snapshots_df = steps.affected_snapshots(spark, awkward.folder)
    plan = physical_plan(repair.repair_tiers(snapshots_df, awkward.table("promotions")))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert "In(snapshot_date" in plan and "monthly_spend" not in plan
