"""Sampling jobs and reports that run against a warehouse directory."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.domain import (
    ACCOUNT,
    DEFAULT_PRODUCT,
    DEFAULT_SEED,
    FEATURE_ACCOUNT,
    LISTED_PRODUCTS,
)
from campaignmart.functions import randomness
from campaignmart.functions.measures import is_listed_product
from campaignmart.operators import ordering
from campaignmart.plans.sampling import draw, strata, weekly
from campaignmart.plans.sampling.strata import RULE_CONDITION_COLUMNS, STRATUM_KEY
from campaignmart.plans.weeks import ONE_WEEK, get_initial_cursor
from campaignmart.sources import schemas
from campaignmart.sources.scratch import materialize
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse

DEFAULT_RUN_TIME = datetime(2019, 2, 4, 6)

# Converters and non-converters by channel, SIM-only customers, and prospects without fibre or a mobile tier.
DEFAULT_CONDITIONS = {
    1: "marketing_channel = 'EMAIL' AND conversion = 'Y'",
    2: "marketing_channel = 'EMAIL' AND conversion = 'N'",
    3: "marketing_channel = 'CALL' AND conversion = 'Y'",
    4: "marketing_channel = 'CALL' AND conversion = 'N'",
    5: "x_attr_13 LIKE 'SIMO%'",
    6: "x_attr_5 NOT LIKE '%Fibre%' AND x_attr_13 IS NULL",
}


def weekly_sample(
    spark: SparkSession,
    data_dir: str,
    product: str = DEFAULT_PRODUCT,
    seed: int = DEFAULT_SEED,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the weekly sampling for a product and return its stored sample."""
    store = Store.fresh(spark)
    weekly.sample_week(Warehouse(spark, data_dir), store, [product], run_time, seed)
    return store.read(weekly.SAMPLE_TABLE)


def weekly_sample_catchup(
    spark: SparkSession, data_dir: str, runs: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample consecutive weeks for all products with rules, and return each row's ``barred`` and ``drawn`` flags."""
    warehouse = Warehouse(spark, data_dir)
    store = Store.fresh(spark)
    start = get_initial_cursor(warehouse)
    products = weekly.get_products_with_rules(warehouse)
    weekly.catch_up(
        warehouse, store, products, start + runs * ONE_WEEK, DEFAULT_RUN_TIME, seed
    )
    run_no = (F.datediff("cursor_date", F.lit(start)) / ONE_WEEK.days + 1).cast("int")
    draw_log = store.read_or_empty(weekly.DRAW_LOG_TABLE, schemas.DRAW_LOG)
    return draw_log.select(run_no.alias("run_no"), "*").drop("cursor_date", "x_attr_5")


def sample_reconcile(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample the cursor week for all products, and check each stratum's stored rows against its quota."""
    store = _sample_all_products(Warehouse(spark, data_dir), seed, log_draws=False)
    return draw.reconcile_sample(
        store.read(weekly.PLAN_TABLE), store.read(weekly.SAMPLE_TABLE)
    )


def sample_balance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample the cursor week for all products, and report how exclusions and sampling shift stratum distributions."""
    warehouse = Warehouse(spark, data_dir)
    store = _sample_all_products(warehouse, seed, log_draws=True)
    return draw.compute_sample_balance(
        store.read(weekly.DRAW_LOG_TABLE), warehouse.table("account_features")
    )


def stratum_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, rank and quota of each stratum for every week."""
    responses, rules = Warehouse(spark, data_dir).tables("responses", "sampling_rules")
    counts = strata.count_strata(strata.with_launch_week(responses), rules)
    return strata.plan_strata(counts).select(*strata.PLAN_COLUMNS)


def stratum_plan_last_rate_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each intended quota with the legacy quota, where a product's last rates override the earlier ones."""
    rules = Warehouse(spark, data_dir).table("sampling_rules")
    return strata.with_legacy_quota(
        stratum_plan(spark, data_dir).drop("size_rank"), rules
    )


def assign_strata(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[int, str] = DEFAULT_CONDITIONS,
    product: str = DEFAULT_PRODUCT,
) -> DataFrame:
    """Tag a product's responses with every matching rule, for rules given as SQL conditions."""
    responses = (
        Warehouse(spark, data_dir)
        .table("responses")
        .filter(F.col("product_name") == product)
    )
    with strata.naming_failed_rule(responses, conditions):
        return materialize(
            strata.match_rule_conditions(responses, conditions).select(
                "rule_key", "response_id", ACCOUNT
            )
        )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses that match no rule, a single rule, or each combination of overlapping rules."""
    return strata.compute_rule_coverage(
        *Warehouse(spark, data_dir).tables("responses", "sampling_rules")
    )


def cap_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest responses in each stratum, up to its quota."""
    earliest = draw.take_earliest(
        *Warehouse(spark, data_dir).tables("responses", "sampling_rules")
    )
    return earliest.select(*STRATUM_KEY, "position", "response_id")


def pick_positions(spark: SparkSession, data_dir: str, step: int = 101) -> DataFrame:
    """Take a systematic sample of each listed product: its first response and every ``step``-th after it."""
    responses = Warehouse(spark, data_dir).table("responses")
    output_cols = ["response_id", ACCOUNT, "execution_launch_dt"]
    positions = spark.range(1, responses.count() + 1, step).toDF("position")
    listed_responses = responses.filter(is_listed_product()).select(
        "product_name", *output_cols
    )
    order_by = [F.asc_nulls_last("execution_launch_dt"), "response_id"]
    sample = ordering.filter_by_positions(
        listed_responses, ["product_name"], order_by, positions
    )
    return sample.select("product_name", "position", *output_cols)


def random_position(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, scale: int = 101
) -> DataFrame:
    """Assign each account to a bucket from 0 to ``scale``, deterministically for a given seed."""
    position = randomness.random_position(FEATURE_ACCOUNT, seed, scale).alias(
        "position"
    )
    return (
        Warehouse(spark, data_dir)
        .table("account_features")
        .select(FEATURE_ACCOUNT, position)
    )


def matched_controls(
    spark: SparkSession,
    data_dir: str,
    controls_per_converter: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a case-control set of all converters plus random non-converters from the same campaign week."""
    return draw.match_controls(
        Warehouse(spark, data_dir).table("responses"), controls_per_converter, seed
    )


def sample_weights(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw quota samples for all weeks, with weights that sum to each stratum's population size."""
    responses, rules = Warehouse(spark, data_dir).tables("responses", "sampling_rules")
    projected = responses.select(
        "response_id", "product_name", "execution_launch_dt", *RULE_CONDITION_COLUMNS
    )
    sample, plan = draw.sample_all_weeks(projected, rules, seed)
    return draw.with_weights(sample, plan).select(*STRATUM_KEY, "response_id", "weight")


def exclusion_raking_weights(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Reweight the non-excluded responses to match the population's channel, segment and region distributions."""
    return draw.compute_raking_weights(
        *Warehouse(spark, data_dir).tables("responses", "exclusions"), iterations
    )


def _sample_all_products(warehouse: Warehouse, seed: int, log_draws: bool) -> Store:
    store = Store.fresh(warehouse.spark)
    products = sorted({*LISTED_PRODUCTS, *weekly.get_products_with_rules(warehouse)})
    weekly.sample_week(
        warehouse, store, products, DEFAULT_RUN_TIME, seed, log_draws=log_draws
    )
    return store
