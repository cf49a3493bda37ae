"""Tests that samples are exactly sized, unbiased and deterministic for a given seed."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from campaignmart.functions.randomness import random_position
from campaignmart.operators import raking, sampling
from campaignmart.plans.sampling import queries, steps
from campaignmart.plans.sql import LISTED_PRODUCTS, WITH_TERMS
from campaignmart.sources.literals import create_literal_df
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import to_multiset, column, run_sql, to_tuples
from tests.support.settings import large_table_paths
from tests.support.tables import make_response, rule, write_warehouse


@pytest.fixture(scope="module")
def reordered_dir(tmp_path_factory):
    """Write the edge-case warehouse with reversed row order and a different file split."""
    tables = {name: rows[::-1] for name, rows in generate_edge_case_tables().items()}
    return write_warehouse(tmp_path_factory.mktemp("reordered"), tables, files=2)


@pytest.mark.parametrize(
    "deviations",
    [sampling.BAND_DEVIATIONS, 0.05],
    ids=["usual band", "band that misses"],
)
def test_band_search_samples_same_rows_as_full_ranking(spark, monkeypatch, deviations):
    df = spark.range(40_000).selectExpr("nullif(id % 5, 4) AS stratum", "id")
    quotas = {0: 1, 1: 3000, 2: 9000, 3: 0, None: 7999}
    schema = "stratum bigint, quota bigint, eligible_rows bigint"
    plan_df = create_literal_df(
        spark, [(stratum, quota, 8000) for stratum, quota in quotas.items()], schema
    )
    ranked_sample = to_multiset(
        sampling.quota_sample(df, plan_df, ["stratum"], ["id"], seed=1)
    )
    assert Counter(stratum for stratum, _ in ranked_sample) == {
        0: 1,
        1: 3000,
        2: 8000,
        None: 7999,
    }

    monkeypatch.setattr(sampling, "BAND_DEVIATIONS", deviations)
    with large_table_paths(spark):
        assert (
            to_multiset(
                sampling.quota_sample(
                    df.repartition(3), plan_df, ["stratum"], ["id"], seed=1
                )
            )
            == ranked_sample
        )


def test_duplicate_responses_are_sampled_as_separate_rows(spark, build_warehouse):
    num_weeks = 600
    responses = [
        make_response(
            2 * week + (index > 0),
            execution_launch_dt=datetime(2005, 1, 3) + timedelta(weeks=week),
        )
        for week in range(num_weeks)
        for index in range(10)
    ]
    warehouse = build_warehouse(responses=responses, sampling_rules=[rule(1, "10")])
    sampled_ids = column(queries.sample_weights(spark, warehouse.folder), "response_id")
    non_duplicate_count = sum(response_id % 2 == 0 for response_id in sampled_ids)
    assert len(sampled_ids) == num_weeks
    assert abs(non_duplicate_count - num_weeks * 0.1) < 4 * math.sqrt(
        num_weeks * 0.1 * 0.9
    )


def test_quota_sample_fills_quotas_from_eligible_rows(
    spark, awkward_dir, reordered_dir
):
    sample = to_multiset(steps.quota_sample(spark, awkward_dir))
    eligible_sql = "SELECT week_end, rule_key, response_id, billing_account_key FROM matches WHERE NOT excluded"
    sizes_sql = "SELECT week_end, rule_key, least(quota, row_count - excluded_rows) AS n FROM planned WHERE n > 0"
    assert sample <= to_multiset(run_sql(awkward_dir, WITH_TERMS + eligible_sql))
    assert Counter(row[:2] for row in sample.elements()) == {
        (week, rule_key): size
        for week, rule_key, size in to_tuples(
            run_sql(awkward_dir, WITH_TERMS + sizes_sql)
        )
    }
    with large_table_paths(spark):
        assert to_multiset(steps.quota_sample(spark, reordered_dir)) == sample
    assert to_multiset(steps.quota_sample(spark, awkward_dir, seed=43)) != sample


def test_sample_weights_sum_to_stratum_size(spark, awkward_dir):
    sample_df = queries.sample_weights(spark, awkward_dir)
    totals_df = sample_df.groupBy("week_end", "rule_key").agg(
        F.count("*"), F.round(F.sum("weight"), 6)
    )
    expected_sql = "SELECT week_end, rule_key, least(quota, row_count), row_count FROM planned WHERE quota > 0"
    assert to_multiset(totals_df) == to_multiset(
        run_sql(awkward_dir, WITH_TERMS + expected_sql)
    )
    assert min(column(sample_df, "weight")) >= 1


def test_matched_controls(spark, awkward_dir, reordered_dir):
    result = to_tuples(queries.matched_controls(spark, awkward_dir))
    columns = "campaign_id, marketing_channel, week_end, conversion, response_id, billing_account_key"
    contacts = to_tuples(
        run_sql(awkward_dir, f"{WITH_TERMS} SELECT {columns} FROM contacts")
    )
    converters = {row for row in contacts if None not in row and row[3] == "Y"}
    converter_keys = {(*row[:3], row[5]) for row in converters}
    candidates = {
        row
        for row in contacts
        if None not in row
        and row[3] == "N"
        and (*row[:3], row[5]) not in converter_keys
    }

    controls = set(result) - converters
    assert len(result) == len(converters) + len(controls) and controls <= candidates
    control_quotas = Counter(row[:3] for row in [*converters, *converters])
    assert Counter(row[:3] for row in controls) == control_quotas & Counter(
        row[:3] for row in candidates
    )
    with large_table_paths(spark):
        assert to_multiset(queries.matched_controls(spark, reordered_dir)) == Counter(
            result
        )


def test_random_positions_are_uniform_with_half_probability_at_endpoints(
    spark, large_dir
):
    counts = Counter(column(queries.random_position(spark, large_dir), "position"))
    assert set(counts) == set(range(102))
    for position, count in counts.items():
        expected = counts.total() / 101 / (2 if position in (0, 101) else 1)
        assert abs(count - expected) <= 5 * math.sqrt(expected) + 3


def test_random_positions_are_uncorrelated_across_adjacent_keys_and_seeds(spark):
    base_position = random_position("id", 42, 101)
    other_positions = [
        random_position(F.col("id") + 1, 42, 101),
        random_position("id", 43, 101),
    ]
    correlations = (
        spark.range(100_000)
        .agg(*(F.corr(base_position, other) for other in other_positions))
        .first()
    )
    assert all(abs(correlation) < 0.015 for correlation in correlations)


@pytest.mark.parametrize(
    "cells_per_task", [raking.MAX_CELLS_PER_TASK, 0], ids=["task", "joins"]
)
def test_raking_matches_row_by_row_reference(
    spark, awkward_dir, monkeypatch, cells_per_task
):
    num_iterations = 20
    sql = "SELECT product_name, marketing_channel, x_attr_1, x_attr_2, excluded FROM contacts"
    contacts = to_tuples(
        run_sql(
            awkward_dir, f"{WITH_TERMS} {sql} WHERE product_name IN {LISTED_PRODUCTS}"
        )
    )
    eligible_rows = [row[:4] for row in contacts if not row[4]]
    weights = dict.fromkeys(eligible_rows, 1.0)
    for margin in [1, 2, 3] * num_iterations:
        target_totals = Counter((row[0], row[margin]) for row in contacts)
        weighted_totals = defaultdict(float)
        for row in eligible_rows:
            weighted_totals[row[0], row[margin]] += weights[row]
        for row in weights:
            weights[row] *= (
                target_totals[row[0], row[margin]]
                / weighted_totals[row[0], row[margin]]
            )

    monkeypatch.setattr(raking, "MAX_CELLS_PER_TASK", cells_per_task)
    result = to_tuples(
        queries.exclusion_raking_weights(spark, awkward_dir, num_iterations)
    )
    assert {row[:4]: row[4] for row in result} == Counter(eligible_rows)
    assert {row[:4]: row[5] for row in result} == pytest.approx(weights, rel=1e-9)
