"""Campaign effectiveness reports: conversion attribution and the effect of retention campaigns on churn."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT, CEASED, FEATURE_ACCOUNT, LIVE
from campaignmart.functions.measures import holds, is_converted, is_listed_product
from campaignmart.operators.joins import lookup
from campaignmart.operators.layout import unpivot, union_all
from campaignmart.operators.partitions import collect_pruning_values
from campaignmart.operators.temporal import asof_join, epoch_seconds, trailing_sum
from campaignmart.sources.scratch import materialize

# Maps each retention campaign to the status column of the service it targets.
CHURN_SERVICES = {
    "BB_CHURN": "bb_product_status",
    "SIM_CHURN": "mob_gsm_service_status",
    "HANDSET_CHURN": "mob_gsm_service_status",
}

# Features used for exact matching of contacted accounts to controls.
MATCHING_FEATURES = ("segment", "contract_months_left", "complaints_90d")

_ATTRIBUTION_COLUMNS = ("product_name", "campaign_id", "marketing_channel")


def attribute_conversions(responses: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute conversions per campaign and channel using direct, first-touch and linear attribution.

    A conversion's touches are the contacts for the same account and product in the ``lookback`` window ending at its
    launch. To avoid a range self-join, a forward rolling sum counts the touches and a reverse one allocates the credit.
    """
    valid = responses.filter(is_listed_product()).dropna(
        subset=[ACCOUNT, "execution_launch_dt"]
    )
    contacts = valid.select(
        "response_id",
        ACCOUNT,
        "execution_launch_dt",
        *_ATTRIBUTION_COLUMNS,
        "conversion",
    ).distinct()
    time = F.col("time")
    converted = F.col("converted")
    timelines = contacts.select(
        F.concat_ws("/", ACCOUNT, "product_name").alias("timeline"),
        epoch_seconds("execution_launch_dt").alias("time"),
        "response_id",
        *_ATTRIBUTION_COLUMNS,
        holds(is_converted()).alias("converted"),
    )
    with_touch_counts = materialize(
        trailing_sum(
            materialize(timelines), "timeline", time, lookback, F.lit(1), "touches"
        )
    )
    credit_per_touch = F.when(converted, (1 / F.col("touches")).cast("decimal(28,24)"))
    linear_credits = trailing_sum(
        with_touch_counts, "timeline", -time, lookback, credit_per_touch, "share"
    )

    # Reverse the sort order so the as-of join finds the first contact at or after the start of the lookback window.
    reverse_sort_keys = {"time_back": -time, "id_back": F.bitwise_not("response_id")}
    touches = with_touch_counts.withColumns(reverse_sort_keys).select(
        "timeline", *reverse_sort_keys, *_ATTRIBUTION_COLUMNS
    )
    negated_window_start = F.lit(lookback).cast("decimal(20,6)") - time
    first_touches = asof_join(
        with_touch_counts.filter(converted).select("timeline", "time"),
        touches,
        "timeline",
        negated_window_start,
        [*reverse_sort_keys],
    )

    return (
        union_all([linear_credits, first_touches])
        .groupBy(*_ATTRIBUTION_COLUMNS)
        .agg(
            F.count("converted").alias("contacts"),
            F.count_if(converted).alias("own_conversions"),
            F.count("time_back").alias("first_touch_conversions"),
            F.sum("share").cast("double").alias("shared_conversions"),
        )
    )


def estimate_churn_effect(
    responses: DataFrame,
    archive: DataFrame,
    contact_days: int = 7,
    outcome_days: int = 28,
    matching_features: Sequence[str] = MATCHING_FEATURES,
) -> DataFrame:
    """Compare observed and expected churn of contacted live accounts, per retention campaign and weekly snapshot.

    Expected churn is estimated from uncontacted accounts with the same ``matching_features``. Contacted accounts with
    no matching control are counted but excluded from the comparison.
    """
    join_keys = [FEATURE_ACCOUNT, "snapshot_date"]
    status_cols = sorted(set(CHURN_SERVICES.values()))
    follow_up = archive.select(
        FEATURE_ACCOUNT,
        F.date_sub("snapshot_date", outcome_days).alias("snapshot_date"),
        *(
            F.col(status).eqNullSafe(CEASED).alias(f"{status}_ceased")
            for status in status_cols
        ),
    )
    cohort = archive.select(*join_keys, *status_cols, *matching_features).join(
        follow_up, join_keys
    )
    exposures = _get_campaigns_after_snapshot(responses, archive, contact_days)
    outcomes = {
        product: F.when(F.col(status) == LIVE, F.col(f"{status}_ceased"))
        for product, status in CHURN_SERVICES.items()
    }
    id_cols = ["snapshot_date", *matching_features, "campaigns"]
    accounts = unpivot(
        lookup(cohort, exposures, join_keys, hot={}),
        id_cols,
        outcomes,
        "product_name",
        "has_ceased",
    )

    is_contacted = holds(F.array_contains("campaigns", F.col("product_name")))
    has_churned = F.col("has_ceased")
    strata = (
        accounts.filter(has_churned.isNotNull())
        .groupBy("product_name", "snapshot_date", *matching_features)
        .agg(
            F.count_if(is_contacted).alias("reached"),
            F.count_if(is_contacted & has_churned).alias("reached_ceased"),
            F.count_if(~is_contacted).alias("others"),
            F.count_if(~is_contacted & has_churned).alias("others_ceased"),
        )
    )
    metric_exprs = {
        "compared": "reached",
        "controls": "others",
        "ceased": "reached_ceased",
        "expected_ceased": "reached * (others_ceased / others)",
    }
    totals = strata.groupBy("product_name", "snapshot_date").agg(
        F.sum("reached").alias("contacted"),
        *(
            F.expr(f"sum(if(reached > 0 AND others > 0, {expr}, 0))").alias(name)
            for name, expr in metric_exprs.items()
        ),
    )
    return totals.filter(F.col("contacted") > 0)


def _get_campaigns_after_snapshot(
    responses: DataFrame, archive: DataFrame, days: int
) -> DataFrame:
    """Collect the retention ``campaigns`` that contacted each account within ``days`` after each weekly snapshot."""
    launch_date = F.to_date("execution_launch_dt")
    contacts = responses.filter(F.col("product_name").isin(*CHURN_SERVICES)).select(
        F.col(ACCOUNT).alias(FEATURE_ACCOUNT),
        F.explode(
            F.sequence(F.date_sub(launch_date, days), F.date_sub(launch_date, 1))
        ).alias("snapshot_date"),
        "product_name",
    )
    if (snapshot_dates := collect_pruning_values(archive, "snapshot_date")) is not None:
        contacts = contacts.filter(F.col("snapshot_date").isin(snapshot_dates))
    return contacts.groupBy(FEATURE_ACCOUNT, "snapshot_date").agg(
        F.collect_set("product_name").alias("campaigns")
    )
