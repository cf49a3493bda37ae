"""Profiling queries and a reload of the response table, used to validate a load before the weekly jobs run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT
from campaignmart.functions.dates import parse_short_date
from campaignmart.functions.measures import (
    has_merge_key,
    has_known_outcome,
    is_listed_product,
    launch_week_end,
)
from campaignmart.operators import ordering
from campaignmart.plans.responses.table import RESPONSES_TABLE
from campaignmart.sources import sinks
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse

# Aliases for the generic attribute columns that have an agreed meaning.
SLOT_MEANINGS = {
    "x_attr_1": "customer_segment",
    "x_attr_2": "region",
    "x_attr_3": "contract_end",
    "x_attr_4": "offered_allowance",
    "x_attr_5": "previous_broadband_group",
    "x_attr_13": "previous_mobile_tier",
    "x_attr_25": "agent_note",
}


def all_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the response table with its declared schema, as the jobs do."""
    return Warehouse(spark, data_dir).table(RESPONSES_TABLE)


def named_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses with descriptive aliases for the known attribute columns."""
    attribute_cols = (F.col(name).alias(alias) for name, alias in SLOT_MEANINGS.items())
    return all_responses(spark, data_dir).select(
        "response_id", ACCOUNT, "product_name", *attribute_cols
    )


def readiness_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all response rows and those that meet each precondition of the weekly jobs."""
    return all_responses(spark, data_dir).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_listed_product()).alias("listed_rows"),
        F.count("execution_launch_dt").alias("launched_rows"),
        F.count_if(has_merge_key()).alias("keyed_rows"),
        F.count_if(has_known_outcome()).alias("decided_rows"),
    )


def weekly_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum response ID and received time per launch week."""
    by_week = all_responses(spark, data_dir).groupBy(launch_week_end())
    return by_week.agg(
        F.min("response_id").alias("min_response_id"),
        F.max("response_id").alias("max_response_id"),
        F.min("received_dt").alias("first_received"),
        F.max("received_dt").alias("last_received"),
    )


def campaign_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's launch weeks as a comma-separated list in date order."""
    active_weeks = (
        all_responses(spark, data_dir)
        .select("campaign_id", launch_week_end())
        .dropna()
        .distinct()
    )
    weeks = F.expr(
        "listagg(CAST(week_end AS STRING), ',') WITHIN GROUP (ORDER BY week_end)"
    )
    return active_weeks.groupBy("campaign_id").agg(weeks.alias("weeks"))


def contract_ends_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count response rows by contract end month, grouping missing or invalid dates under null."""
    month = F.trunc(parse_short_date(F.trim("x_attr_3")), "month").alias(
        "contract_end_month"
    )
    return (
        all_responses(spark, data_dir)
        .groupBy(month)
        .agg(F.count("*").alias("row_count"))
    )


def last_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received response as a data freshness check."""
    latest = ordering.get_latest_row(
        all_responses(spark, data_dir), "received_dt", [F.desc("response_id")]
    )
    return latest.select(
        "response_id", "product_name", "execution_launch_dt", "received_dt"
    )


def largest_campaigns(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the top campaigns by response row count."""
    counts = (
        all_responses(spark, data_dir)
        .groupBy("campaign_id")
        .agg(F.count("*").alias("row_count"))
    )
    return ordering.filter_row_range(
        counts, 0, top, [F.desc("row_count"), F.asc_nulls_last("campaign_id")]
    )


def reload_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the stored responses to remove duplicates from replayed loads, and return the result."""
    store = Store.fresh(spark)
    sinks.copy_if_absent(store, Warehouse(spark, data_dir), RESPONSES_TABLE)
    return sinks.truncate_reload(
        store, RESPONSES_TABLE, store.read(RESPONSES_TABLE).distinct()
    )
