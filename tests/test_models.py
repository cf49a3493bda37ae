"""Tests for the models on holdout data and with little or no training data."""

import random
from collections import Counter
from datetime import date
from functools import cache
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaignmart.domain import SALES_PRODUCTS
from campaignmart.errors import ConvergenceWarning
from campaignmart.functions.promotions import TIERS
from campaignmart.models import allocation, churn, conversion, queries
from campaignmart.models.segments import SEGMENT_FEATURES
from campaignmart.plans.cycle import run_cycle
from campaignmart.plans.sql import WITH_TERMS
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.warehouse import Warehouse
from tests.support.results import to_multiset, column, physical_plan, run_sql, to_tuples
from tests.support.tables import RUN_TIME, make_response, rule

pytestmark = pytest.mark.filterwarnings("error::campaignmart.errors.ConvergenceWarning")

HOLDOUT_CLAUSE = "FROM contacts WHERE execution_launch_dt >= '2019-02-11'"
SAMPLED_HOLDOUT_CLAUSE = f"{HOLDOUT_CLAUSE} AND product_name = 'SIMO' AND marketing_channel IN ('EMAIL', 'CALL', 'SMS')"
LIVE_FILTER = "mob_gsm_service_status = 'L'"

# SQL for the population each model must score, selecting the leading columns of the model's output.
POPULATION_SQL_BY_QUERY = {
    queries.conversion_propensity: f"SELECT response_id, conversion {HOLDOUT_CLAUSE}",
    queries.sample_trained_propensity: f"SELECT response_id, conversion {SAMPLED_HOLDOUT_CLAUSE}",
    queries.next_best_product: "SELECT bill_accnt_key, unnest([1, 2, 3]) AS product_rank FROM account_features",
    queries.churn_propensity: f"""SELECT bill_accnt_key FROM feature_archive
                                  WHERE {LIVE_FILTER} AND snapshot_date = '2019-01-27'""",
    queries.tier_imputation: f"""SELECT snapshot_date, billing_account_key, campaign_id, x_attr_13
                                 FROM weekly_snapshots WHERE {LIVE_FILTER} AND snapshot_date >= '2018-12-01'""",
    queries.account_segments: "SELECT bill_accnt_key FROM account_features",
    queries.offer_allocation: "SELECT bill_accnt_key FROM account_features",
}


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("warehouse", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query", POPULATION_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_models_return_non_null_predictions_for_every_row(
    spark, request, query, warehouse
):
    folder = request.getfixturevalue(warehouse)
    result = query(spark, folder).toArrow()
    population = run_sql(folder, WITH_TERMS + POPULATION_SQL_BY_QUERY[query])
    assert to_multiset(result.select(population.column_names)) == to_multiset(
        population
    )
    predictions = result.drop_columns(population.column_names).to_pandas()
    assert predictions.notna().all(axis=None)
    assert "score" not in predictions or predictions.score.between(0, 1).all()


def test_models_fall_back_to_defaults_without_training_data(spark, build_warehouse):
    live_account = {"mob_gsm_service_status": "L", "snapshot_date": date(2019, 1, 27)}
    folder = build_warehouse(
        account_features=[{"bill_accnt_key": 1}, {"bill_accnt_key": 2}],
        feature_archive=[live_account | {"bill_accnt_key": 1}],
        weekly_snapshots=[live_account | {"source_table": "T"}],
    ).folder
    assert to_tuples(queries.churn_propensity(spark, folder)) == [(1, 0.5)]
    assert column(queries.tier_imputation(spark, folder), "predicted_tier") == [None]
    assert column(queries.account_segments(spark, folder), "distance") == [0, 0]
    assert column(queries.offer_allocation(spark, folder), "bill_accnt_key") == [1, 2]
    ranked_df = queries.next_best_product(spark, folder).select(
        "product_rank", "product_name"
    )
    assert to_multiset(ranked_df) == dict.fromkeys(
        enumerate(sorted(SALES_PRODUCTS)[:3], 1), 2
    )


@pytest.mark.parametrize(
    "query", [queries.conversion_propensity, queries.sample_trained_propensity]
)
def test_conversion_scores_meet_holdout_auc_threshold_and_are_calibrated(
    spark, large_dir, query
):
    scored = to_pandas(query(spark, large_dir).where("conversion IN ('Y', 'N')"))
    converted = scored.conversion == "Y"
    assert area_under_roc(converted, scored.score) > 0.73
    assert scored.score.mean() == pytest.approx(converted.mean(), rel=0.1)


def test_sample_weights_correct_for_oversampling_across_overlapping_strata(
    build_warehouse, store
):
    warehouse = build_warehouse(
        responses=[
            make_response(n, conversion="Y" if n < 40 else "N") for n in range(400)
        ],
        sampling_rules=[
            rule(1, "100", conversion="Y"),
            rule(2, "1", conversion="N"),
            rule(3, "50", conversion="Y"),
        ],
    )
    responses_df, features_df, rules_df = warehouse.tables(
        "responses", "account_features", "sampling_rules"
    )
    model = conversion.fit_conversion_on_sample(
        store, responses_df, features_df, rules_df, seed=1
    )
    assert Counter(column(store.read(conversion.TRAINING_SAMPLE), "conversion")) == {
        "Y": 60,
        "N": 40,
    }
    scores = column(
        model.score(conversion.enriched_contacts(responses_df, features_df)), "score"
    )
    assert scores == pytest.approx([0.1] * 400, abs=1e-3)


def test_top_ranked_products_show_conversion_lift_on_holdout(spark, large_dir):
    ranked = to_pandas(queries.next_best_product(spark, large_dir)).sort_values(
        "product_rank"
    )
    by_account = ranked.groupby("bill_accnt_key")
    assert (by_account.product_name.nunique() == 3).all() and (
        by_account.score.diff().dropna() <= 0
    ).all()
    outcomes_sql = f"""SELECT billing_account_key AS bill_accnt_key, product_name AS offered, conversion = 'Y' AS converted
                   {HOLDOUT_CLAUSE} AND conversion IN ('Y', 'N') AND product_name IN {SALES_PRODUCTS}"""
    holdout = (
        run_sql(large_dir, WITH_TERMS + outcomes_sql)
        .to_pandas()
        .merge(ranked[ranked.product_rank == 1])
    )
    assert (
        holdout.converted[holdout.offered == holdout.product_name].mean()
        > 1.6 * holdout.converted.mean()
    )


def test_churn_scores_meet_holdout_auc_threshold(spark, large_dir):
    outcomes_sql = """SELECT bill_accnt_key, mob_gsm_service_status IS NOT DISTINCT FROM 'C' AS churned
                  FROM feature_archive WHERE snapshot_date = '2019-02-24'"""
    scored = to_pandas(queries.churn_propensity(spark, large_dir)).merge(
        run_sql(large_dir, outcomes_sql).to_pandas()
    )
    assert area_under_roc(scored.churned, scored.score) > 0.66


def test_churn_scores_do_not_leak_future_data(spark, sample_dir):
    archive_df = Warehouse(spark, sample_dir).table("feature_archive")
    as_of = date(2019, 1, 27)
    status = F.when(F.col("snapshot_date") > as_of, "C").otherwise(
        F.col("mob_gsm_service_status")
    )
    altered_df = archive_df.withColumn("mob_gsm_service_status", status)
    scores = dict(to_tuples(churn.score_churn(archive_df, as_of)))
    assert dict(to_tuples(churn.score_churn(altered_df, as_of))) == pytest.approx(
        scores
    )


def test_tier_imputation_outperforms_majority_class_baseline(spark, large_dir):
    labelled = to_pandas(
        queries.tier_imputation(spark, large_dir).where(F.col("x_attr_13").isin(*TIERS))
    )
    accuracy = (labelled.predicted_tier == labelled.x_attr_13).mean()
    assert accuracy > labelled.x_attr_13.value_counts(normalize=True).max() + 0.25


def test_segments_have_low_inertia_and_correct_centroid_distances(spark, large_dir):
    accounts = run_sql(large_dir, "FROM account_features").to_pandas()
    accounts = accounts.merge(to_pandas(queries.account_segments(spark, large_dir)))
    points = accounts[list(SEGMENT_FEATURES)].astype(float)
    points = points.fillna(points.mean())
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(accounts.cluster_id).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(accounts)), accounts.cluster_id - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert np.allclose(assigned_distances, accounts.distance)
    assert (assigned_distances == distances.min(axis=1)).mean() > 0.98
    assert (assigned_distances**2).sum() < 0.4 * (points.to_numpy() ** 2).sum()


def test_contact_plan_respects_capacity_and_consent(spark, sample_dir):
    plan = to_pandas(queries.offer_allocation(spark, sample_dir))
    for channel, account_count in plan.marketing_channel.value_counts().items():
        assert account_count <= allocation.CHANNEL_SHARES[channel] * len(plan)
    latest_consent_sql = """SELECT DISTINCT ON (1) billing_account_key, call_consent_outcome_cd FROM consent_responses
                ORDER BY call_dt DESC NULLS LAST, call_id DESC"""
    consent_by_account = dict(to_tuples(run_sql(sample_dir, latest_consent_sql)))
    assert set(
        plan.bill_accnt_key[plan.marketing_channel == "CALL"].map(consent_by_account)
    ) == {"OC080"}
    known_offers = set(
        to_tuples(
            run_sql(
                sample_dir, "SELECT DISTINCT product_name, offer_name FROM responses"
            )
        )
    )
    assert set(zip(plan.product_name, plan.offer_name, strict=True)) <= known_offers


@pytest.mark.parametrize("email_capacity", [60, 20])
def test_channel_assignment_is_near_optimal(spark, email_capacity):
    rng = random.Random(7)
    capacities = {"CALL": 8, "SMS": 15, "EMAIL": email_capacity}
    rows = [
        (n, rng.random() if n % 3 else None, rng.random() * 0.8, rng.random() * 0.5)
        for n in range(60)
    ]

    @cache
    def compute_optimum(account_index, remaining_capacity):
        if account_index == len(rows):
            return 0
        candidate_totals = (
            value
            + compute_optimum(
                account_index + 1,
                (
                    *remaining_capacity[:i],
                    remaining_capacity[i] - 1,
                    *remaining_capacity[i + 1 :],
                ),
            )
            for i, value in enumerate(rows[account_index][1:])
            if value is not None and remaining_capacity[i]
        )
        return max(
            [compute_optimum(account_index + 1, remaining_capacity), *candidate_totals]
        )

    propensities_df = create_literal_df(
        spark, rows, "bill_accnt_key bigint, CALL double, SMS double, EMAIL double"
    )
    plan = to_pandas(allocation.assign_channels(propensities_df, capacities))
    assert Counter(plan.marketing_channel.dropna()) <= Counter(capacities)
    assert (
        0.99
        < plan.expected_conversion.sum()
        / compute_optimum(0, tuple(capacities.values()))
        < 1 + 1e-9
    )


def test_banded_price_updates_rank_all_gains_once_and_match_full_ranking(
    spark, monkeypatch
):
    monkeypatch.setattr(allocation, "MIN_BANDED_ACCOUNTS", 0)
    rng = random.Random(3)
    rows = [
        (n, rng.random() if n % 3 else None, rng.random(), round(rng.random(), 1))
        for n in range(300)
    ]
    propensities_df = create_literal_df(
        spark, rows, "bill_accnt_key bigint, CALL double, SMS double, EMAIL double"
    )
    capacities = {"CALL": 30, "SMS": 70, "EMAIL": 90}
    with patch.object(
        allocation, "_marginal_gains", wraps=allocation._marginal_gains
    ) as full_ranking_spy:
        plan = to_multiset(allocation.assign_channels(propensities_df, capacities))
        assert full_ranking_spy.call_count == 1
        with patch.object(allocation, "_marginal_gains_within", lambda *_: {}):
            assert (
                to_multiset(allocation.assign_channels(propensities_df, capacities))
                == plan
            )
        assert full_ranking_spy.call_count > 5


def test_allocation_fills_booked_capacity_without_exceeding_it(spark, awkward_dir):
    booked_capacity_sql = """SELECT marketing_channel, CAST(sum(contact_limit) AS BIGINT) FROM channel_capacities
                WHERE week_end = '2019-03-03' AND contact_limit > 0 GROUP BY ALL"""
    capacities = Counter(dict(to_tuples(run_sql(awkward_dir, booked_capacity_sql))))
    used_capacity = Counter(
        to_pandas(
            queries.booked_offer_allocation(spark, awkward_dir)
        ).marketing_channel.dropna()
    )
    assert (
        used_capacity <= capacities
        and used_capacity["EMAIL"] == capacities["EMAIL"] > 0
    )


def test_unconverged_fits_warn_and_channel_assignment_avoids_shuffle(spark, awkward):
    with pytest.warns(ConvergenceWarning, match="2 iterations"):
        conversion.fit_conversion(
            *awkward.tables("responses", "account_features"), max_iterations=2
        )
    propensities_df = spark.range(100).selectExpr(
        "id AS bill_accnt_key", "id / 100 AS CALL", "0.1D AS EMAIL"
    )
    with pytest.warns(ConvergenceWarning, match="prices"):
        assignments_df = allocation.assign_channels(
            propensities_df, {"CALL": 5, "EMAIL": 100}, max_updates=1
        )
    assert column(
        assignments_df.where("marketing_channel = 'CALL'"), "bill_accnt_key"
    ) == list(range(95, 100))
    assert "Exchange" not in physical_plan(
        assignments_df
    ) and "Scan parquet" not in physical_plan(assignments_df)


def test_model_scoring_works_after_weekly_jobs_in_same_session(awkward, store):
    run_cycle(awkward, store, ["SIMO"], RUN_TIME)
    assert column(queries.conversion_propensity(awkward.spark, awkward.folder), "score")
