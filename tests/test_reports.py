"""Tests for shuffle partitioning in the reports."""

import re

from campaignmart.operators import skew
from campaignmart.plans.reports import campaigns, sql
from tests.support.results import assert_results_equal, physical_plan, run_sql
from tests.support.tables import make_response


def test_rollup_scales_partitions_with_input_size_and_counts_hot_account_once(
    build_warehouse, as_if_large, monkeypatch
):
    account_keys = [[7, 7, None, n % 50][n % 4] for n in range(400)]
    rows = [
        make_response(n, billing_account_key=key, campaign_id=["C1", "", None][n % 3])
        for n, key in enumerate(account_keys)
    ]
    warehouse = build_warehouse(responses=rows + rows[:40] + rows[:1] * 100)
    responses_df = warehouse.table("responses")
    monkeypatch.setattr(
        skew, "TASK_BYTES", skew.input_bytes(responses_df) // 24 + 1, raising=False
    )
    rollup_df = campaigns.conversion_rollup(responses_df)
    assert re.search(
        r"hashpartitioning\(billing_account_key#\w+, _piece#\w+, 24\)",
        physical_plan(rollup_df),
    )
    assert_results_equal(
        rollup_df, run_sql(warehouse.folder, sql.CAMPAIGN_CONVERSION_ROLLUP)
    )
