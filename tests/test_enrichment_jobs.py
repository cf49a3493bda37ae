"""Tests for the enrichment jobs' output tables, failure handling and reruns."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from campaignmart.errors import DataError
from campaignmart.operators import joins, partitions
from campaignmart.plans import weeks
from campaignmart.plans.enrichment import (
    backfill,
    features,
    merge_back,
    monitoring,
    sql,
    steps,
    weekly,
)
from campaignmart.plans.responses.table import RESPONSES_TABLE, read_responses
from campaignmart.sources.audit import read_audit
from campaignmart.sources.sinks import quarantine_table_name
from tests.support.results import (
    assert_results_equal,
    to_multiset,
    column,
    physical_plan,
    run_sql,
    count_shuffles_with_column,
    to_tuples,
)
from tests.support.settings import (
    Stopped,
    recorded_writes,
    spark_settings,
    stop_before_publishing,
)
from tests.support.tables import CURSOR, RUN_TIME, add_file, make_response

SAME_KEY = {"billing_account_key": 2, "treatment_id": 2}


@pytest.fixture
def warehouse(build_warehouse):
    """Build a warehouse with responses that cover the merge edge cases.

    Response 1 has an exact duplicate and shares its merge key with the older response 6.
    Responses 2 and 3 share a merge key, 4 is for TV, and 5 has no account features.
    """
    older_response = make_response(
        6,
        billing_account_key=1,
        treatment_id=1,
        execution_launch_dt=None,
        x_attr_5="Old",
    )
    responses = [
        make_response(1),
        make_response(1),
        make_response(2),
        make_response(3, **SAME_KEY),
        make_response(4, product_name="TV"),
    ]
    live_account = {"bb_product_status": "L", "bb_promotion_group_curr": "Fibre"}
    accounts = [live_account | {"bill_accnt_key": key} for key in (1, 2, 4)]
    return build_warehouse(
        responses=[*responses, make_response(5), older_response],
        account_features=accounts,
    )


def get_enriched_response_ids(store):
    return column(read_responses(store).filter("x_attr_5 = 'Fibre'"), "response_id")


def test_enrichment_stores_snapshot_and_merges_unambiguous_keys(warehouse, store):
    assert weekly.run_weekly_enrichment(warehouse, store, "SIMO") == 0
    assert column(store.read(weekly.SNAPSHOT_TABLE), "x_attr_5") == [None] * 5
    assert get_enriched_response_ids(store) == [1, 1, 6]
    assert_results_equal(
        read_responses(store).drop("x_attr_5"),
        warehouse.table(RESPONSES_TABLE).drop("x_attr_5"),
    )
    assert to_tuples(
        store.read(merge_back.AMBIGUOUS_KEYS_TABLE).select(
            "first_response_id", "last_response_id"
        )
    ) == [(2, 3)]
    assert to_tuples(
        read_audit(store).select("product_name", "status", "number_of_records")
    ) == [("SIMO", "SUCCESS", 5)]
    assert weeks.get_due_week(warehouse, store, ["SIMO"]).cursor == CURSOR


def test_merge_rewrites_only_files_with_changed_values(
    build_warehouse, store, either_size
):
    live_account = {"bb_product_status": "L", "bb_promotion_group_curr": "Fibre"}
    accounts = [live_account | {"bill_accnt_key": key} for key in range(9)]
    earlier_launch = {"execution_launch_dt": datetime(2019, 1, 2)}
    warehouse = build_warehouse(responses=[make_response(1)], account_features=accounts)
    add_file(
        warehouse.folder,
        RESPONSES_TABLE,
        [make_response(2, billing_account_key=1, treatment_id=1, **earlier_launch)],
    )
    add_file(warehouse.folder, RESPONSES_TABLE, [make_response(3, product_name="TV")])
    add_file(warehouse.folder, RESPONSES_TABLE, [make_response(4, x_attr_5="Basic")])
    add_file(
        warehouse.folder,
        RESPONSES_TABLE,
        [make_response(n, wave_id=f"W{n}", **earlier_launch) for n in (5, 6)],
    )

    def enrich_and_list_files(*products):
        weekly.enrich_week(warehouse, store, products, RUN_TIME)
        return set(store.read(RESPONSES_TABLE).inputFiles())

    def get_source_file_stems(files):
        return sorted(Path(file).stem for file in files if warehouse.folder in file)

    first_run_files = enrich_and_list_files("SIMO")
    second_run_files = enrich_and_list_files("TV", "Sport")
    assert get_source_file_stems(first_run_files) == ["part-2", "part-3", "part-4"]
    assert [Path(file).stem for file in first_run_files - second_run_files] == [
        "part-2"
    ]
    assert enrich_and_list_files("SIMO", "TV") == second_run_files
    assert Counter(column(store.read(weekly.SNAPSHOT_TABLE), "product_name")) == {
        "SIMO": 2,
        "TV": 1,
    }
    assert (
        get_enriched_response_ids(store) == [1, 2, 3]
        and read_responses(store).count() == 6
    )


@pytest.mark.parametrize(
    ("product", "tables", "complaint"),
    [
        ("Landline", {}, "Not a listed product"),
        ("SIMO", {"snapshot_registry": []}, "No feature snapshot"),
        ("SIMO", {"calendar_days": []}, "calendar has no row"),
        ("SIMO", {"run_cursor": []}, "run_cursor is empty"),
    ],
)
def test_failed_enrichment_is_audited_and_returns_exit_code_1(
    build_warehouse, store, product, tables, complaint
):
    assert weekly.run_weekly_enrichment(build_warehouse(**tables), store, product) == 1
    ((status, message),) = to_tuples(read_audit(store).select("status", "message"))
    assert status == "FAILED" and complaint in message
    assert not store.has(weekly.SNAPSHOT_TABLE)


def test_strict_merge_failure_or_interruption_leaves_responses_unchanged(
    warehouse, store
):
    with pytest.raises(DataError, match="share the merge key"):
        merge_back.merge_back_week(warehouse, store, strict=True)
    with stop_before_publishing(merge_back.AMBIGUOUS_KEYS_TABLE), pytest.raises(
        Stopped
    ):
        merge_back.merge_back_week(warehouse, store)
    assert_results_equal(read_responses(store), warehouse.table(RESPONSES_TABLE))
    merge_back.merge_back_week(warehouse, store, ["TV"], strict=True)
    assert get_enriched_response_ids(store) == [4]


def test_large_merge_skips_shuffle_for_unmatched_waves(spark):
    responses_df = spark.range(60_000).selectExpr(
        "'SIMO' AS product_name",
        "'C1' AS campaign_id",
        "nullif(id % 3, 2) AS wave_id",
        "id AS treatment_id",
        "id AS billing_account_key",
        "'Old' AS x_attr_5",
    )
    source_df = responses_df.filter("wave_id = 0").withColumns(
        {"x_attr_5": F.lit("New"), "ambiguous": F.lit(False)}
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        merged_df = merge_back.apply_merge(responses_df, source_df)
        assert "BroadcastHashJoin LeftAnti" in physical_plan(merged_df)
        value_counts = to_multiset(merged_df.select("wave_id", "x_attr_5"))
    assert value_counts == {
        (0, "New"): 20_000,
        (1, "Old"): 20_000,
        (None, "Old"): 20_000,
    }


def test_feature_columns_are_derived_from_schemas(awkward, store):
    current_df, archive_df = awkward.tables("account_features", "feature_archive")
    assert (
        "app_logins_30d" not in features.select_features(current_df, archive_df).columns
    )
    assert (
        "app_logins_30d"
        in features.select_features(
            current_df, archive_df.withColumn("APP_LOGINS_30D", F.lit(0))
        ).columns
    )

    profile_df = monitoring.profile_columns(awkward, store, {"SEPARATED": r"%\_%"})
    assert Counter(column(profile_df, "verdict")) == {
        "KEPT": 1,
        "NOT_ARCHIVED": 1,
        "SEPARATED": 15,
    }
    assert column(store.read(monitoring.COLUMN_LISTS_TABLE), "column_list") == [
        "segment"
    ]


def test_backfill_writes_each_response_exactly_once_across_reruns(awkward, store):
    backfill.backfill_enrichment(awkward, store)
    backfill.backfill_enrichment(awkward, store, [CURSOR, date(2019, 1, 13)])
    enriched_df = store.read(backfill.ENRICHED_WEEKS_TABLE)
    quarantined_df = store.read(quarantine_table_name(backfill.ENRICHED_WEEKS_TABLE))
    id_dfs = [
        df.select("response_id")
        for df in (enriched_df, quarantined_df, awkward.table(RESPONSES_TABLE))
    ]
    assert to_multiset(id_dfs[0]) + to_multiset(id_dfs[1]) == to_multiset(id_dfs[2])
    assert set(column(quarantined_df, "reason")) == {
        "UNLISTED_PRODUCT",
        "NO_LAUNCH",
        "NO_SNAPSHOT",
    }
    assert_results_equal(
        backfill.backfill_report(store),
        run_sql(awkward.folder, sql.ENRICHMENT_BACKFILL),
    )


def test_partial_backfill_prunes_scan_and_detects_hot_keys_before_join(
    awkward, store, as_if_large
):
    with recorded_writes() as writes, patch.object(
        partitions, "hot_keys", wraps=partitions.hot_keys
    ) as hot_keys_spy:
        backfill.backfill_enrichment(awkward, store, [CURSOR, date(2019, 1, 13)])
    for week_start in ("2019-01-07", "2019-01-28"):
        assert all(
            f"GreaterThanOrEqual(execution_launch_dt,{week_start}" in plan
            for plan in writes.values()
        )
    assert (
        sum("account_features" in plan for plan in writes.values())
        == hot_keys_spy.call_count
        == 1
    )
    assert "account_features" not in physical_plan(hot_keys_spy.call_args.args[0])


def test_backfill_shuffles_full_response_rows_once_with_large_feature_table(
    awkward, store, as_if_large
):
    broadcast_registry_only = patch.object(
        joins, "fits_broadcast", lambda df: "table_name" in df.columns
    )
    with recorded_writes() as writes, broadcast_registry_only:
        backfill.backfill_enrichment(awkward, store)
    assert [
        count_shuffles_with_column(plan, "offer_description")
        for plan in writes.values()
    ] == [1, 1]
    enriched_df = store.read(backfill.ENRICHED_WEEKS_TABLE).drop(
        "week_end", "table_name", "create_dt"
    )
    quarantined_df = store.read(quarantine_table_name(backfill.ENRICHED_WEEKS_TABLE))
    valid_df = awkward.table(RESPONSES_TABLE).join(
        quarantined_df, "response_id", "left_anti"
    )
    features_df = features.select_features(
        *awkward.tables("account_features", "feature_archive")
    )
    assert_results_equal(enriched_df, features.with_features(valid_df, features_df))


def test_late_response_catch_up_and_week_archiving_are_idempotent(awkward, store):
    for _ in range(2):
        backfill.catch_up_late_responses(awkward, store)
        backfill.archive_week(awkward, store, weeks.get_initial_week(awkward))
    assert (
        store.read(backfill.LATE_RESPONSES_TABLE).count()
        == run_sql(awkward.folder, sql.LATE_RESPONSE_CATCHUP).num_rows
    )
    assert_results_equal(
        backfill.archive_totals(store.read(backfill.ARCHIVE_TABLE)),
        run_sql(awkward.folder, sql.SNAPSHOT_APPEND),
    )


def test_week_and_product_filters_are_pushed_down(spark, awkward_dir):
    plan = physical_plan(steps.cursor_week_responses(spark, awkward_dir))
    assert (
        "GreaterThanOrEqual(execution_launch_dt,2019-01-28" in plan
        and "In(product_name" in plan
    )


def test_change_history_uses_one_shuffle(awkward):
    assert (
        physical_plan(
            monitoring.build_change_history(awkward.table("feature_archive"))
        ).count("hashpartitioning")
        == 1
    )
