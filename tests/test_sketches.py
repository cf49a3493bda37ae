"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from campaignmart.plans.reports import queries, sketches
from campaignmart.plans.sql import LISTED_PRODUCTS, WITH_TERMS
from tests.support.results import run_sql, to_tuples


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(folder, sql):
    """Run a query and return the values of its last column, grouped by the other columns."""
    groups = defaultdict(list)
    for *key, value in to_tuples(run_sql(folder, WITH_TERMS + sql)):
        groups[tuple(key)].append(value)
    return groups


def test_campaign_reach_is_within_five_percent(spark, folder):
    columns = "campaign_id, week_end, billing_account_key"
    weekly_accounts = query_grouped_values(
        folder,
        f"FROM (SELECT DISTINCT {columns} FROM weekly) WHERE COLUMNS(*) IS NOT NULL",
    )
    estimates = sorted(to_tuples(queries.approx_campaign_reach(spark, folder)))
    assert [row[:2] for row in estimates] == sorted(weekly_accounts)
    cumulative_accounts = defaultdict(set)
    for campaign, week, week_reach, total_reach in estimates:
        cumulative_accounts[campaign].update(weekly_accounts[campaign, week])
        assert week_reach == pytest.approx(
            len(weekly_accounts[campaign, week]), rel=0.05, abs=2
        )
        assert total_reach == pytest.approx(
            len(cumulative_accounts[campaign]), rel=0.05, abs=2
        )


def test_stored_sketches_estimate_reach_for_week_range(awkward, store):
    sketches.store_reach_sketches(store, awkward.table("responses"))
    reach_df = sketches.estimate_reach_between(
        store.read(sketches.REACH_SKETCHES_TABLE), date(2019, 1, 20), date(2019, 2, 3)
    )
    expected_sql = """SELECT campaign_id, count(DISTINCT billing_account_key) FROM weekly
               WHERE week_end BETWEEN '2019-01-20' AND '2019-02-03' AND campaign_id IS NOT NULL GROUP BY ALL"""
    assert sorted(to_tuples(reach_df)) == sorted(
        to_tuples(run_sql(awkward.folder, WITH_TERMS + expected_sql))
    )


def test_audience_overlap_error_is_within_five_percent_of_union_size(spark, folder):
    from_clause = f"FROM responses WHERE product_name IN {LISTED_PRODUCTS} AND billing_account_key IS NOT NULL"
    accounts_by_product = query_grouped_values(
        folder, f"SELECT DISTINCT product_name, billing_account_key {from_clause}"
    )
    audiences = {product: set(keys) for (product,), keys in accounts_by_product.items()}
    estimates = sorted(to_tuples(queries.approx_audience_overlap(spark, folder)))
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for first, second, approx_union, approx_intersection in estimates:
        exact_union = len(audiences[first] | audiences[second])
        exact_intersection = len(audiences[first] & audiences[second])
        assert (approx_union, approx_intersection) == pytest.approx(
            (exact_union, exact_intersection), abs=max(2, 0.05 * exact_union)
        )


def test_audience_overlap_is_accurate_at_high_cardinality(spark):
    audiences = [("TV", spark.range(300_000)), ("Sport", spark.range(200_000, 400_000))]
    tv_df, sport_df = (
        ids_df.toDF("billing_account_key").withColumn("product_name", F.lit(name))
        for name, ids_df in audiences
    )
    ((_, _, approx_union, approx_intersection),) = to_tuples(
        sketches.estimate_audience_overlap(tv_df.union(sport_df))
    )
    assert (approx_union, approx_intersection) == pytest.approx(
        (400_000, 100_000), abs=20_000
    )


def test_arrival_lag_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    lag_expr = (
        "(epoch_us(received_dt) - epoch_us(execution_launch_dt)) / 1000000 AS lag"
    )
    lags = query_grouped_values(
        folder,
        f"SELECT marketing_channel, {lag_expr} FROM responses WHERE lag IS NOT NULL ORDER BY lag",
    )
    estimates = to_tuples(queries.approx_arrival_lag(spark, folder))
    assert {row[:1]: row[1] for row in estimates} == {
        channel: len(values) for channel, values in lags.items()
    }
    for channel, row_count, *quantiles in estimates:
        for probability, quantile in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            lower_rank = bisect_left(lags[channel,], quantile)
            upper_rank = bisect_right(lags[channel,], quantile)
            assert (
                lower_rank < upper_rank
                and lower_rank / row_count <= probability + 0.005
                and upper_rank / row_count >= probability - 0.005
            )


def test_find_heavy_hitters_includes_account_exactly_at_threshold(spark):
    account_expr = "CASE id % 1000 WHEN 0 THEN -1 WHEN 1 THEN if(id > 1, -2, id) ELSE id END AS billing_account_key"
    responses_df = spark.range(0, 200_000, numPartitions=7).selectExpr(account_expr)
    assert to_tuples(sketches.find_heavy_hitters(responses_df, one_in=1000)) == [
        (-1, 200, 200_000)
    ]
