"""Tests for quotas and for the state that the sampling job and weekly cycle persist between runs."""

from collections import Counter
from datetime import datetime

import pytest

from campaignmart.errors import DataError
from campaignmart.plans import cycle
from campaignmart.plans.enrichment.weekly import SNAPSHOT_TABLE
from campaignmart.plans.sampling import queries, sql, steps, strata, weekly
from campaignmart.plans.sql import WITH_TERMS
from campaignmart.plans.weeks import ONE_WEEK, get_stored_cursor
from campaignmart.sources.audit import read_audit
from campaignmart.sources.store import Store
from tests.support.results import (
    assert_results_equal,
    to_multiset,
    column,
    run_sql,
    to_tuples,
)
from tests.support.settings import Stopped, recorded_writes, stop_before_publishing
from tests.support.tables import CURSOR, RUN_TIME, make_response, rule


@pytest.fixture
def regulars(build_warehouse):
    """Build a warehouse with weekly SIMO and TV contacts for accounts 1, 2 and null. Account 1 starts excluded."""
    contacts = [
        (week, product, key)
        for week in range(4)
        for product in ("SIMO", "TV")
        for key in (1, 2, None)
    ]
    launch_dt = datetime(2019, 1, 30)
    return build_warehouse(
        responses=[
            make_response(
                n,
                product_name=product,
                billing_account_key=key,
                execution_launch_dt=launch_dt + week * ONE_WEEK,
            )
            for n, (week, product, key) in enumerate(contacts)
        ],
        sampling_rules=[rule(1, "100"), rule(3, "100", product_name="TV")],
        exclusions=[{"billing_account_key": 1}, {"billing_account_key": None}],
        account_features=[
            {
                "bill_accnt_key": 2,
                "bb_product_status": "L",
                "bb_promotion_group_curr": "Fibre",
            }
        ],
    )


def accounts(store, table, product="SIMO"):
    return column(
        store.read(table).filter(f"product_name = '{product}'"), "billing_account_key"
    )


@pytest.mark.parametrize(
    ("counts", "rates", "quotas", "legacy_quotas"),
    [
        ([100, 900], ["7", "2"], [7, 14], [7, 14]),
        (
            [101, 900, 50, 400],
            ["10", "2", "50", "3"],
            [11, 22, 25, 75],
            [51, 153, 25, 75],
        ),
        ([101, 900, 50], ["10", "2", "50"], [11, 22, 25], [51, 22, 25]),
        ([0, 900], ["10", "2"], [0], [0]),
        ([100, 5, 0], ["50", "2", None], [50, 100], [0, 100]),
    ],
)
def test_paired_quotas(spark, build_warehouse, counts, rates, quotas, legacy_quotas):
    warehouse = build_warehouse(
        responses=[
            make_response(key, x_attr_1=str(key))
            for key, count in enumerate(counts, 1)
            for _ in range(count)
        ],
        sampling_rules=[
            rule(key, rate, x_attr_1=str(key)) for key, rate in enumerate(rates, 1)
        ],
    )
    plan_df = queries.stratum_plan_last_rate_wins(spark, warehouse.folder).orderBy(
        "rule_key"
    )
    assert to_tuples(plan_df.select("quota", "legacy_quota")) == list(
        zip(quotas, legacy_quotas, strict=True)
    )


@pytest.mark.parametrize(
    "condition",
    [
        "conversion = ",
        "colour = 'red'",
        "treatment_id + 1",
        "count(*) > 1",
        "",
        "x_attr_1 > 5",
    ],
)
def test_invalid_condition_raises_error_with_rule_key(spark, awkward_dir, condition):
    with pytest.raises(DataError, match="Rule 12 "):
        queries.assign_strata(
            spark, awkward_dir, {1: "conversion = 'Y'", 12: condition}
        )


def test_assign_strata_accepts_any_number_of_conditions(spark, regulars):
    assert queries.assign_strata(spark, regulars.folder, {}).isEmpty()
    strata_df = queries.assign_strata(
        spark, regulars.folder, {key: f"response_id = {key}" for key in range(120)}
    )
    assert (
        column(strata_df, "rule_key")
        == column(strata_df, "response_id")
        == [0, 1, 2, 6, 7, 8, 12, 13, 14, 18, 19, 20]
    )


def test_weekly_sample_matches_sample_schema_and_fills_quotas_from_eligible_rows(
    spark, awkward_dir
):
    sample_df = queries.weekly_sample(spark, awkward_dir)
    eligible_sql = f"{sql.STRATA_IN_SAMPLE_LAYOUT} WHERE product_name = 'SIMO' AND week_end = '{CURSOR}' AND NOT excluded"
    sizes_sql = f"SELECT rule_key, drawn FROM ({sql.SAMPLE_RECONCILE}) WHERE product_name = 'SIMO' AND drawn > 0"
    assert_results_equal(
        sample_df.limit(0), run_sql(awkward_dir, f"{eligible_sql} LIMIT 0")
    )
    assert to_multiset(sample_df) <= to_multiset(run_sql(awkward_dir, eligible_sql))
    assert Counter(column(sample_df, "rule_key")) == dict(
        to_tuples(run_sql(awkward_dir, sizes_sql))
    )


def test_only_final_sample_write_reads_wide_columns(awkward, store, either_size):
    with recorded_writes() as writes:
        weekly.sample_week(awkward, store, ["SIMO"], RUN_TIME, log_draws=True)
    wide_write_paths = [
        path
        for path, plan in writes.items()
        if "offer_description" in plan or "x_attr_25" in plan
    ]
    assert len(writes) > 4 and [path.split("/")[-2] for path in wide_write_paths] == [
        weekly.SAMPLE_TABLE
    ]


def test_sample_balance_counts_population_and_sampled_rows(spark, awkward_dir):
    balance_df = queries.sample_balance(spark, awkward_dir)
    expected_sql = f"""{WITH_TERMS}
        SELECT rule_key, feature, feature_value, count(*) AS population_rows,
               count(*) FILTER (NOT excluded) AS eligible_rows,
               population_rows / sum(population_rows) OVER stratum AS population_share,
               eligible_rows / nullif(sum(eligible_rows) OVER stratum, 0) AS eligible_share,
               eligible_share / population_share AS exclusion_ratio
        FROM (SELECT rule_key, excluded, unnest(['segment', 'region_name', 'tenure_years']) AS feature,
                     unnest([segment, region_name, floor(tenure_months / 12)::BIGINT::VARCHAR]) AS feature_value
              FROM matches LEFT JOIN account_features ON bill_accnt_key = billing_account_key
              WHERE week_end = '{CURSOR}')
        GROUP BY rule_key, feature, feature_value WINDOW stratum AS (PARTITION BY rule_key, feature)"""
    assert_results_equal(
        balance_df.drop("sample_rows", "sample_share"),
        run_sql(awkward_dir, expected_sql),
    )
    sample_sizes = run_sql(
        awkward_dir, f"SELECT rule_key, drawn FROM ({sql.SAMPLE_RECONCILE})"
    )
    totals_df = (
        balance_df.groupBy("rule_key", "feature").sum("sample_rows").drop("feature")
    )
    assert (
        to_multiset(totals_df) == dict.fromkeys(to_tuples(sample_sizes), 3)
        and balance_df.filter("sample_rows > eligible_rows").isEmpty()
    )


def test_sql_conditions_match_same_rows_as_rule_table(build_warehouse):
    values = ["it's", "back\\slash", "", "50%"]
    rules = [
        rule(key, "1", x_attr_1=value) for key, value in enumerate([*values, None])
    ]
    warehouse = build_warehouse(
        responses=[make_response(n, x_attr_1=v) for n, v in enumerate(values)],
        sampling_rules=rules,
    )
    responses_df, rules_df = warehouse.tables("responses", "sampling_rules")
    matched_df = strata.match_rule_conditions(
        responses_df, strata.get_rule_conditions(rules_df, ["SIMO"])
    )
    assert_results_equal(
        matched_df, strata.match_rules(responses_df, rules_df).drop("rate")
    )


def test_scheduled_cycle_samples_merged_rows_and_shares_exclusions_across_runs(
    spark, build_warehouse
):
    products = ["Broadband", "Fibre"]
    launch_dt = datetime(2019, 1, 30)
    contacts = [
        (week, product, key)
        for week in range(2)
        for product in products
        for key in (1, 2, 3, 4)
    ]
    warehouse = build_warehouse(
        responses=[
            make_response(
                n,
                product_name=product,
                billing_account_key=key,
                execution_launch_dt=launch_dt + week * ONE_WEEK,
            )
            for n, (week, product, key) in enumerate(contacts)
        ],
        sampling_rules=[
            rule(1, "100", product_name="Broadband"),
            rule(3, "100", product_name="Fibre"),
        ],
        exclusions=[{"billing_account_key": 1}],
        account_features=[
            {
                "bill_accnt_key": key,
                "bb_product_status": "L",
                "bb_promotion_group_curr": group,
            }
            for key, group in enumerate(["Basic", "Basic", "Fibre 40"], 1)
        ],
    )
    log_df = cycle.scheduled_rule_cycle(spark, warehouse.folder).drop(
        "rule_key", "response_id"
    )
    assert to_multiset(log_df) == {
        (
            run,
            products[(run - 1) % 2],
            key,
            "Basic",
            2,
            key % 2 == run % 2,
            key % 2 != run % 2,
        ): 1
        for run in (1, 2, 3, 4)
        for key in (1, 2)
    }


def test_interrupted_multi_week_cycle_resumes_from_first_incomplete_run(
    spark, regulars, store
):
    settings = {"n_weeks": 2, "share_exclusions": True, "log_draws": True}
    with stop_before_publishing(weekly.SAMPLE_TABLE, after=3), pytest.raises(Stopped):
        cycle.run_cycle(regulars, store, ["SIMO", "TV"], RUN_TIME, **settings)
    cycle.run_cycle(
        regulars, Store(spark, store.root), ["SIMO", "TV"], RUN_TIME, **settings
    )
    assert column(store.read(weekly.DRAW_LOG_TABLE).filter("drawn"), "response_id") == [
        1,
        2,
        3,
        5,
        7,
        8,
        9,
        11,
    ]
    assert Counter(column(read_audit(store), "status")) == {"SUCCESS": 8, "FAILED": 1}


def test_sampled_account_is_excluded_for_exactly_one_run(regulars, store):
    for run, account in enumerate([2, 1, 2], 1):
        assert weekly.run_weekly_sample(regulars, store, "SIMO") == 0
        assert accounts(store, weekly.SAMPLE_TABLE) == [None, account]
        assert accounts(store, weekly.EXCLUSIONS_TABLE) == [account]
        assert get_stored_cursor(store, "SIMO") == CURSOR + run * ONE_WEEK
    assert to_tuples(
        store.read(weekly.PLAN_TABLE).select("row_count", "size_rank", "quota")
    ) == [(3, 1, 3)]
    assert get_stored_cursor(store, "TV") is None


def test_unknown_product_fails_without_creating_cursor(regulars, store):
    assert weekly.run_weekly_sample(regulars, store, "Simo") == 1
    assert get_stored_cursor(store, "Simo") is None
    assert "Neither listed nor" in read_audit(store).first().message


def test_products_share_exclusions_only_when_enabled(regulars, store):
    weekly.sample_week(regulars, store, ["SIMO", "TV"], RUN_TIME)
    weekly.sample_week(regulars, store, ["SIMO"], RUN_TIME)
    assert (
        accounts(store, weekly.SAMPLE_TABLE),
        accounts(store, weekly.SAMPLE_TABLE, "TV"),
    ) == ([None, 1], [None, 2])
    with pytest.raises(DataError, match="share a cursor"):
        weekly.sample_week(regulars, store, ["SIMO", "TV"], RUN_TIME)
    weekly.sample_week(regulars, store, ["TV"], RUN_TIME, share_exclusions=True)
    assert accounts(store, weekly.SAMPLE_TABLE, "TV") == [None]


def test_sample_week_supports_custom_conditions_and_legacy_quotas(
    build_warehouse, store
):
    rules = [rule(1, "10"), rule(3, "50"), rule(5, "100", product_name="TV")]
    warehouse = build_warehouse(
        responses=[make_response(n) for n in range(30)], sampling_rules=rules
    )
    conditions = {1: "response_id < 20", 3: "response_id >= 20", 5: "true"}
    weekly.sample_week(
        warehouse, store, ["SIMO"], RUN_TIME, conditions=conditions, last_rate_wins=True
    )
    assert to_multiset(
        store.read(weekly.SAMPLE_TABLE).selectExpr("rule_key", "response_id < 20")
    ) == {(1, True): 10, (3, False): 5}


def test_interrupted_catch_up_preserves_state_and_resumes_from_cursor(
    spark, regulars, store
):
    end_date = CURSOR + 3 * ONE_WEEK
    with stop_before_publishing(weekly.SAMPLE_TABLE, after=1):
        with pytest.raises(Stopped):
            weekly.catch_up(regulars, store, ["SIMO"], end_date, RUN_TIME)
        assert weekly.run_weekly_sample(regulars, store, "SIMO") == 1
    assert (
        accounts(store, weekly.SAMPLE_TABLE),
        accounts(store, weekly.EXCLUSIONS_TABLE),
    ) == ([None, 2], [2])
    assert get_stored_cursor(store, "SIMO") == CURSOR + ONE_WEEK

    weekly.catch_up(regulars, Store(spark, store.root), ["SIMO"], end_date, RUN_TIME)
    assert column(store.read(weekly.DRAW_LOG_TABLE).filter("drawn"), "response_id") == [
        1,
        2,
        6,
        8,
        13,
        14,
    ]
    assert Counter(column(read_audit(store), "status")) == {"SUCCESS": 3, "FAILED": 2}


def test_catch_up_log_is_consistent_across_runs(spark, awkward_dir):
    log_rows = to_tuples(queries.weekly_sample_catchup(spark, awkward_dir))
    expected_sql = f"""{WITH_TERMS}
        SELECT (week_end - DATE '{CURSOR}') // 7 + 1 AS run_no, product_name, rule_key, response_id,
               billing_account_key, quota
        FROM matches JOIN planned USING (week_end, rule_key, product_name) WHERE run_no BETWEEN 1 AND 4"""
    assert Counter(row[:6] for row in log_rows) == to_multiset(
        run_sql(awkward_dir, expected_sql)
    )

    initial_exclusions = {
        account for (account,) in to_tuples(run_sql(awkward_dir, "FROM exclusions"))
    }
    sampled_keys = {
        (run, product, account)
        for run, product, _, _, account, _, _, is_sampled in log_rows
        if is_sampled
    }
    eligible_counts = Counter()
    sampled_counts = Counter()
    for run, product, rule_key, _, account, quota, is_excluded, is_sampled in log_rows:
        in_exclusions = (
            account in initial_exclusions
            if run == 1
            else (run - 1, product, account) in sampled_keys
        )
        assert is_excluded == (account is not None and in_exclusions) and not (
            is_excluded and is_sampled
        )
        eligible_counts[run, rule_key, quota] += not is_excluded
        sampled_counts[run, rule_key, quota] += is_sampled
    assert all(
        sampled_counts[stratum] == min(stratum[2], size)
        for stratum, size in eligible_counts.items()
    )


def test_steps_return_rotated_exclusions_and_run_messages(spark, regulars):
    assert to_multiset(steps.rotated_exclusions(spark, regulars.folder)) == {
        ("SIMO", 2): 1,
        ("TV", 2): 1,
    }
    messages = column(steps.consecutive_runs(spark, regulars.folder, runs=2), "message")
    assert messages == [
        "Sampled the week ending 2019-02-03",
        "Sampled the week ending 2019-02-10",
    ]


def test_restarted_cycle_is_idempotent_and_samples_merged_responses(
    spark, regulars, store
):
    products = ["SIMO", "TV"]
    with stop_before_publishing(weekly.SAMPLE_TABLE), pytest.raises(Stopped):
        cycle.run_cycle(regulars, store, products, RUN_TIME)
    for _ in range(2):
        cycle.run_cycle(regulars, Store(spark, store.root), products, RUN_TIME)
    assert to_multiset(cycle.cycle_report(store, products)) == {
        (name, 3, 1, 2, CURSOR + ONE_WEEK): 1 for name in products
    }
    assert column(store.read(SNAPSHOT_TABLE), "x_attr_5") == [None] * 6
    assert column(store.read(weekly.SAMPLE_TABLE), "x_attr_5") == [
        None,
        None,
        "Fibre",
        "Fibre",
    ]
    assert to_multiset(read_audit(store).select("job", "status")) == {
        ("weekly_enrichment", "SUCCESS"): 2,
        ("weekly_sample", "FAILED"): 2,
        ("weekly_sample", "SUCCESS"): 2,
    }
