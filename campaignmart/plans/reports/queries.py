"""Entry points that run each report against a warehouse directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.operators import ordering
from campaignmart.plans.reports import accounts, campaigns, effects, quality, sketches
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse


def campaign_conversion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contacts, accounts and conversions by product, campaign and channel, with all subtotals."""
    return campaigns.conversion_rollup(_load_responses(spark, data_dir))


def top_offers(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return the offers with the most conversions for each product and customer segment."""
    return campaigns.get_top_offers(
        *Warehouse(spark, data_dir).tables("responses", "account_features"), top_n
    )


def campaign_wave_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each campaign's waves in launch order."""
    return campaigns.list_campaign_waves(_load_responses(spark, data_dir))


def conversion_attribution(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(hours=336)
) -> DataFrame:
    """Attribute conversions using direct, first-touch and linear models."""
    return effects.attribute_conversions(_load_responses(spark, data_dir), lookback)


def churn_campaign_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn between accounts contacted by retention campaigns and matched controls."""
    return effects.estimate_churn_effect(
        *Warehouse(spark, data_dir).tables("responses", "feature_archive")
    )


def account_contact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's contact history in one row, including its latest contact."""
    return accounts.summarize_contacts(_load_responses(spark, data_dir))


def contact_fatigue(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = timedelta(hours=168),
    max_bucket: int = 10,
) -> DataFrame:
    """Report conversion rates by how often the account was contacted in the preceding ``lookback`` window."""
    return accounts.compute_contact_fatigue(
        _load_responses(spark, data_dir), lookback, max_bucket
    )


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to responses by launch time, both globally and within each account."""
    return accounts.rank_by_launch_time(_load_responses(spark, data_dir))


def row_range(
    spark: SparkSession, data_dir: str, low: int = 700, high: int = 1400
) -> DataFrame:
    """Paginate responses by descending launch time, returning rows where ``low < position <= high``."""
    output_cols = ["response_id", "product_name", "campaign_id", "execution_launch_dt"]
    order_by = [F.desc_nulls_last("execution_launch_dt"), F.desc("response_id")]
    page = ordering.filter_row_range(
        _load_responses(spark, data_dir).select(*output_cols), low, high, order_by
    )
    return page.select("position", *output_cols)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and key sums for each large table, for reconciling a load against its source."""
    return quality.compute_control_totals(Warehouse(spark, data_dir))


def attribute_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the contract end date and offered allowance from each response's attribute slots."""
    return quality.parse_attributes(_load_responses(spark, data_dir))


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 25 free-form attribute slots for each listed product."""
    return quality.profile_attribute_slots(_load_responses(spark, data_dir))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per campaign and week, and estimate weekly and cumulative reach from them."""
    reach_sketches = sketches.store_reach_sketches(
        Store.fresh(spark), _load_responses(spark, data_dir)
    )
    return sketches.estimate_cumulative_reach(reach_sketches)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of listed products."""
    return sketches.estimate_audience_overlap(_load_responses(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 response arrival lag per channel."""
    return sketches.estimate_arrival_lag(_load_responses(spark, data_dir))


def heavy_accounts(spark: SparkSession, data_dir: str, one_in: int = 1000) -> DataFrame:
    """Find heavy-hitter accounts, such as resellers, with a disproportionate share of the responses."""
    return sketches.find_heavy_hitters(_load_responses(spark, data_dir), one_in)


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("responses")
