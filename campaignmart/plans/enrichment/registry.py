"""Look up feature snapshots in the registry of weekly tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.errors import DataError
from campaignmart.functions.dates import (
    format_date_token,
    timestamp_ntz_literal,
    extract_date_token,
)
from campaignmart.functions.measures import launch_week_end
from campaignmart.operators.joins import lookup
from campaignmart.operators.ordering import get_latest_per_key
from campaignmart.plans.weeks import CampaignWeek
from campaignmart.sources.scratch import materialize


def get_registered_snapshots(registry: DataFrame) -> DataFrame:
    """Return the latest entry per date ``token``, with the token's entry count as ``registry_rows``."""
    entries = _entries(registry).withColumn("token", extract_date_token("table_name"))
    return get_latest_per_key(
        entries, ["token"], ["create_dt", "table_name"], registry_rows=F.count("*")
    )


def attach_snapshot(
    responses: DataFrame, registry: DataFrame, week: CampaignWeek
) -> DataFrame:
    """Tag one week's responses with that week's snapshot. Raise ``DataError`` if none is registered."""
    entry = (
        get_registered_snapshots(registry)
        .filter(F.col("token") == format_date_token(F.lit(week.last_day)))
        .first()
    )
    if entry is None:
        raise DataError(
            f"No feature snapshot is registered for the week ending {week.last_day}"
        )
    return responses.withColumns(
        {
            "table_name": F.lit(entry.table_name),
            "create_dt": timestamp_ntz_literal(entry.create_dt),
        }
    )


def attach_weekly_snapshots(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Tag each response with its ``week_end`` and that week's snapshot, or nulls if none is registered."""
    with_token = responses.select("*", launch_week_end()).withColumn(
        "token", format_date_token("week_end")
    )
    return lookup(with_token, get_registered_snapshots(registry), ["token"]).drop(
        "token", "registry_rows"
    )


def attach_lagged_snapshot(
    responses: DataFrame, registry: DataFrame, product: str, lag_days: int = 7
) -> DataFrame:
    """Tag a product's responses with entries created ``lag_days`` before the latest entry as of the last launch.

    The lagged date is computed once for the whole table. Each response yields one row per entry on that date.
    """
    last_launch = responses.agg(F.max("execution_launch_dt")).scalar()
    latest_created_dt = (
        registry.filter(F.col("created_dt") <= last_launch)
        .agg(F.max("created_dt"))
        .scalar()
    )
    lagged_entries = _entries(registry).filter(
        F.to_date("create_dt") == F.date_sub(F.to_date(latest_created_dt), lag_days)
    )
    snapshot_lookup = materialize(
        lagged_entries.withColumn("product_name", F.lit(product))
    )
    return lookup(
        responses.filter(F.col("product_name") == product),
        snapshot_lookup,
        ["product_name"],
        "inner",
    )


def check_registry(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Report each launch week's snapshot status (``OK``, ``MISSING`` or ``AMBIGUOUS``) and selected snapshot."""
    weeks = (
        responses.filter(F.col("execution_launch_dt").isNotNull())
        .groupBy(launch_week_end())
        .agg(F.count("*").alias("response_rows"))
        .withColumn("token", format_date_token("week_end"))
    )
    entry_count = F.coalesce("registry_rows", F.lit(0))
    return weeks.join(get_registered_snapshots(registry), "token", "left").select(
        "week_end",
        "token",
        "response_rows",
        entry_count.alias("registry_rows"),
        F.when(entry_count == 0, "MISSING")
        .when(entry_count == 1, "OK")
        .otherwise("AMBIGUOUS")
        .alias("status"),
        "table_name",
        "create_dt",
    )


def _entries(registry: DataFrame) -> DataFrame:
    return registry.select(
        F.col("weekly_tab_name").alias("table_name"),
        F.col("created_dt").alias("create_dt"),
    )
