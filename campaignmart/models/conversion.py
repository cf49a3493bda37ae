"""Conversion propensity models and per-account product ranking."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT, FEATURE_ACCOUNT, SALES_PRODUCTS
from campaignmart.functions.measures import is_converted, has_known_outcome
from campaignmart.models.inputs import contact_inputs, product_inputs
from campaignmart.models.logistic import PropensityModel, fit_propensity
from campaignmart.operators.joins import lookup
from campaignmart.plans.enrichment.features import with_features
from campaignmart.plans.sampling.draw import sample_all_weeks
from campaignmart.plans.sampling.strata import (
    RULE_CONDITION_COLUMNS,
    STRATUM_KEY,
    match_rules,
)
from campaignmart.sources.scratch import materialize
from campaignmart.sources.sinks import create_table_as
from campaignmart.sources.store import Store

TRAINING_SAMPLE = "training_sample"

_CONTACT_COLUMNS = (
    "response_id",
    ACCOUNT,
    "product_name",
    "offer_name",
    "marketing_channel",
    "conversion",
)


def launched_before(cut_off: date) -> Column:
    """Return whether a response was launched before ``cut_off``, or null if it has no launch time."""
    return F.to_date("execution_launch_dt") < F.lit(cut_off)


def enriched_contacts(responses: DataFrame, features: DataFrame) -> DataFrame:
    """Select the response columns the models may use, deduplicate, and join the account features."""
    return with_features(
        materialize(responses.select(*_CONTACT_COLUMNS).distinct()), features
    )


def fit_conversion(
    responses: DataFrame, features: DataFrame, **fit_kwargs
) -> PropensityModel:
    """Fit a conversion model on product, channel, offer and account features, using responses with a known outcome.

    ``fit_kwargs`` (``tolerance`` and ``max_iterations``) are passed to :func:`fit_propensity`.
    """
    train_df = enriched_contacts(responses.filter(has_known_outcome()), features)
    return fit_propensity(train_df, contact_inputs(), is_converted(), **fit_kwargs)


def fit_conversion_on_sample(
    store: Store, responses: DataFrame, features: DataFrame, rules: DataFrame, seed: int
) -> PropensityModel:
    """Write the weekly quota samples to ``training_sample`` and fit a conversion model on those rows only.

    The quotas oversample conversions, and a row in overlapping strata can be sampled once per stratum. To correct for
    this, each sampled row is weighted by the inverse of its expected number of draws across all its strata.
    """
    population = responses.select(*_CONTACT_COLUMNS, "x_attr_1", "execution_launch_dt")
    draws, plan = sample_all_weeks(population, rules, seed)
    sample = create_table_as(
        store,
        TRAINING_SAMPLE,
        draws.select(*STRATUM_KEY, *population.columns),
        replace=True,
    )

    cell_key = ["week_end", "product_name", *RULE_CONDITION_COLUMNS]
    sampling_rates = plan.select(
        *STRATUM_KEY,
        (F.least("quota", "row_count") / F.col("row_count")).alias("share")
    )
    cell_strata = lookup(
        match_rules(sample.select(*cell_key).distinct(), rules),
        sampling_rates,
        STRATUM_KEY,
    )
    expected_draws = materialize(
        cell_strata.groupBy(*cell_key).agg(F.sum("share").alias("expected_draws"))
    )
    train_df = lookup(
        with_features(sample.filter(has_known_outcome()), features),
        expected_draws,
        cell_key,
        null_safe=True,
    )
    return fit_propensity(
        train_df, contact_inputs(), is_converted(), weight=1 / F.col("expected_draws")
    )


def rank_products(responses: DataFrame, features: DataFrame, top_k: int) -> DataFrame:
    """Fit a model on the responses and return each account's ``top_k`` sales products by conversion probability."""
    sales = responses.filter(
        has_known_outcome() & F.col("product_name").isin(*SALES_PRODUCTS)
    )
    model = fit_propensity(
        enriched_contacts(sales, features), product_inputs(), is_converted()
    )
    scored = model.score(
        features.withColumn("product_name", F.explode(F.lit(list(SALES_PRODUCTS))))
    )
    rank = F.row_number().over(
        Window.partitionBy(FEATURE_ACCOUNT).orderBy(F.desc("score"), "product_name")
    )
    ranked = scored.select(
        FEATURE_ACCOUNT, rank.alias("product_rank"), "product_name", "score"
    )
    return ranked.filter(F.col("product_rank") <= top_k)
