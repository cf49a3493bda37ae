"""Individual enrichment steps, exposed as standalone queries for inspection and debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT, LISTED_PRODUCTS, MERGE_KEY
from campaignmart.functions import dates
from campaignmart.functions.measures import launch_week_end, sums
from campaignmart.operators.joins import lookup
from campaignmart.plans import weeks
from campaignmart.plans.enrichment import backfill, features, merge_back, registry
from campaignmart.sources.scratch import materialize
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse


def daily_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count response rows per launch date."""
    launch_day = F.to_date("execution_launch_dt").alias("calendar_date")
    return (
        Warehouse(spark, data_dir)
        .table("responses")
        .groupBy(launch_day)
        .agg(F.count("*").alias("row_count"))
    )


def launch_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each launch date's row count and the week that a cursor on that date would select, if any."""
    windows = weeks.build_calendar_windows(
        Warehouse(spark, data_dir).table("calendar_days")
    )
    return lookup(daily_launches(spark, data_dir), windows, ["calendar_date"])


def due_and_first_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count response rows by due date and the first run date on which they were available (both Mondays)."""
    due_date = F.date_add(launch_week_end(), 1).alias("due_date")
    first_run_date = dates.first_run_date("received_dt").alias("first_run_date")
    return (
        Warehouse(spark, data_dir)
        .table("responses")
        .groupBy(due_date, first_run_date)
        .agg(F.count("*").alias("row_count"))
    )


def launch_week_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each launch week's row count and the date token required in its snapshot table name."""
    by_week = daily_launches(spark, data_dir).groupBy(
        dates.week_end("calendar_date").alias("week_end")
    )
    return by_week.agg(*sums("row_count")).withColumn(
        "token", dates.format_date_token("week_end")
    )


def source_table_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the date suffix of each source table in ``weekly_snapshots`` matches its rows' snapshot date."""
    token = F.substring(
        F.upper(F.trim("source_table")),
        -len(dates.TOKEN_FORMAT),
        len(dates.TOKEN_FORMAT),
    )
    by_table = (
        Warehouse(spark, data_dir)
        .table("weekly_snapshots")
        .groupBy("source_table", "snapshot_date")
    )
    return by_table.agg(F.count("*").alias("row_count")).withColumns(
        {
            "token": token,
            "is_consistent": token == dates.format_date_token("snapshot_date"),
        }
    )


def cursor_week_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor week's responses for listed products."""
    warehouse = Warehouse(spark, data_dir)
    return weeks.filter_weekly_responses(
        warehouse.table("responses"), LISTED_PRODUCTS, weeks.get_initial_week(warehouse)
    )


def responses_with_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every response row with the feature snapshot registered for its launch week, if any."""
    tagged = registry.attach_weekly_snapshots(
        *Warehouse(spark, data_dir).tables("responses", "snapshot_registry")
    )
    return tagged.select("response_id", "week_end", "table_name", "create_dt")


def carried_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the account feature columns used for enrichment."""
    return features.select_features(
        *Warehouse(spark, data_dir).tables("account_features", "feature_archive")
    )


def responses_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the selected account features to every response row, across all weeks and products."""
    responses = (
        Warehouse(spark, data_dir)
        .table("responses")
        .select("response_id", "product_name", ACCOUNT)
    )
    return features.with_features(responses, carried_features(spark, data_dir))


def broadband_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response row's stored broadband group alongside the one derived by enrichment."""
    enriched = features.with_features(
        *Warehouse(spark, data_dir).tables("responses", "account_features")
    )
    return enriched.select(
        "response_id", "x_attr_5", merge_back.broadband_group().alias("broadband_group")
    )


def all_weeks_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the responses after merging back the broadband groups for all weeks at once."""
    responses, account_features = Warehouse(spark, data_dir).tables(
        "responses", "account_features"
    )
    source = materialize(
        merge_back.build_merge_source(
            features.with_features(responses, account_features)
        )
    )
    return merge_back.apply_merge(
        responses.select("response_id", *MERGE_KEY, "x_attr_5"), source
    )


def archived_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cursor week to the snapshot archive and return its archived rows."""
    warehouse = Warehouse(spark, data_dir)
    store = Store.fresh(spark)
    week = weeks.get_initial_week(warehouse)
    backfill.archive_week(warehouse, store, week)
    return store.read(backfill.ARCHIVE_TABLE).filter(
        F.col("snapshot_date") == week.last_day
    )
