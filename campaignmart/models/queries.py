"""Entry points that train and apply each model on a warehouse directory."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT, DEFAULT_PRODUCT, DEFAULT_SEED
from campaignmart.functions.promotions import is_live
from campaignmart.models import allocation, churn, conversion, segments, tiers
from campaignmart.models.conversion import enriched_contacts, launched_before
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse

# Responses launched before this date are used for training; those on or after it are scored.
DEFAULT_CUT_OFF = date(2019, 2, 11)

# Channels fully covered by the sampling rules.
SAMPLED_CHANNELS = ("EMAIL", "CALL", "SMS")


def conversion_propensity(
    spark: SparkSession, data_dir: str, cut_off: date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Train a conversion model on contacts before ``cut_off`` and score those on or after it."""
    responses, features = Warehouse(spark, data_dir).tables(
        "responses", "account_features"
    )
    model = conversion.fit_conversion(
        responses.filter(launched_before(cut_off)), features
    )
    scoring_df = enriched_contacts(
        responses.filter(~launched_before(cut_off)), features
    )
    return model.score(scoring_df).select("response_id", "conversion", "score")


def sample_trained_propensity(
    spark: SparkSession,
    data_dir: str,
    product: str = DEFAULT_PRODUCT,
    cut_off: date = DEFAULT_CUT_OFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score one product's contacts from ``cut_off`` onwards with a model trained only on its earlier quota samples."""
    responses, features, rules = Warehouse(spark, data_dir).tables(
        "responses", "account_features", "sampling_rules"
    )
    responses = responses.filter(F.col("product_name") == product)
    train_df = responses.filter(launched_before(cut_off))
    model = conversion.fit_conversion_on_sample(
        Store.fresh(spark), train_df, features, rules, seed
    )
    scoring_df = responses.filter(
        ~launched_before(cut_off) & F.col("marketing_channel").isin(*SAMPLED_CHANNELS)
    )
    return model.score(enriched_contacts(scoring_df, features)).select(
        "response_id", "conversion", "score"
    )


def next_best_product(
    spark: SparkSession, data_dir: str, cut_off: date = DEFAULT_CUT_OFF, top: int = 3
) -> DataFrame:
    """Return each account's ``top`` sales products by conversion probability."""
    responses, features = Warehouse(spark, data_dir).tables(
        "responses", "account_features"
    )
    return conversion.rank_products(
        responses.filter(launched_before(cut_off)), features, top
    )


def churn_propensity(
    spark: SparkSession, data_dir: str, as_of: date = date(2019, 1, 27)
) -> DataFrame:
    """Predict the four-week churn probability of active mobile accounts in the ``as_of`` weekly snapshot."""
    return churn.score_churn(Warehouse(spark, data_dir).table("feature_archive"), as_of)


def tier_imputation(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2018, 12, 1),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict the tier of each active snapshot row from ``cut_off`` onwards, training on tiers recorded before it."""
    active_df = (
        Warehouse(spark, data_dir)
        .table("weekly_snapshots")
        .filter(is_live("mob_gsm_service_status"))
    )
    is_training = F.col("snapshot_date") < cut_off
    predictions = tiers.impute_tiers(
        active_df.filter(is_training), active_df.filter(~is_training), seed
    )
    return predictions.select(
        "snapshot_date", ACCOUNT, "campaign_id", "x_attr_13", "predicted_tier"
    )


def account_segments(
    spark: SparkSession, data_dir: str, clusters: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster accounts by spend, usage, tenure and complaints."""
    return segments.cluster_accounts(
        Warehouse(spark, data_dir).table("account_features"), clusters, seed
    )


def offer_allocation(
    spark: SparkSession,
    data_dir: str,
    shares: Mapping[str, float] = allocation.CHANNEL_SHARES,
) -> DataFrame:
    """Plan one contact per account, maximizing expected conversions subject to capacity and consent."""
    warehouse = Warehouse(spark, data_dir)
    return _build_contact_plan(
        warehouse,
        allocation.capacities_from_shares(warehouse.table("account_features"), shares),
    )


def booked_offer_allocation(
    spark: SparkSession, data_dir: str, week_end: date = date(2019, 3, 3)
) -> DataFrame:
    """Plan a week's contacts within its booked capacity. Accounts with the lowest gain are left unassigned."""
    warehouse = Warehouse(spark, data_dir)
    return _build_contact_plan(
        warehouse,
        allocation.booked_capacities(warehouse.table("channel_capacities"), week_end),
    )


def _build_contact_plan(
    warehouse: Warehouse, capacities: Mapping[str, int]
) -> DataFrame:
    return allocation.plan_contacts(
        *warehouse.tables("responses", "account_features", "consent_responses"),
        capacities
    )
