"""Entry points that run the enrichment jobs and reports against a warehouse directory."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from campaignmart.domain import (
    ACCOUNT,
    DEFAULT_PRODUCT,
    FEATURE_ACCOUNT,
    SERVICE_COLUMNS,
)
from campaignmart.plans.enrichment import (
    backfill,
    features,
    merge_back,
    monitoring,
    registry,
    weekly,
)
from campaignmart.plans.responses.table import read_responses
from campaignmart.plans.weeks import get_initial_week
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse


def weekly_enrichment(
    spark: SparkSession, data_dir: str, product: str = DEFAULT_PRODUCT
) -> DataFrame:
    """Run the weekly enrichment for a product and return its stored snapshot."""
    store = Store.fresh(spark)
    weekly.enrich_week(Warehouse(spark, data_dir), store, [product], datetime.now())
    return store.read(weekly.SNAPSHOT_TABLE)


def attribute_merge_back(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Merge the cursor week's broadband groups into the responses, and return each row's merge outcome."""
    store = Store.fresh(spark)
    source = merge_back.merge_back_week(
        Warehouse(spark, data_dir), store, strict=strict
    )
    return merge_back.classify_merge_outcomes(read_responses(store), source)


def enrichment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all weeks for all listed products, and return row counts per partition."""
    store = Store.fresh(spark)
    backfill.backfill_enrichment(Warehouse(spark, data_dir), store)
    return backfill.backfill_report(store)


def late_response_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich, store and return the late-arriving responses that missed their weekly run."""
    store = Store.fresh(spark)
    backfill.catch_up_late_responses(Warehouse(spark, data_dir), store)
    return store.read(backfill.LATE_RESPONSES_TABLE).select(
        "response_id",
        "product_name",
        ACCOUNT,
        "week_end",
        "catchup_date",
        "weeks_late",
        "bb_product_status",
        "mob_gsm_service_status",
    )


def snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cursor week to the snapshot archive, and return totals for each archived week."""
    warehouse = Warehouse(spark, data_dir)
    store = Store.fresh(spark)
    backfill.archive_week(warehouse, store, get_initial_week(warehouse))
    return backfill.archive_totals(store.read(backfill.ARCHIVE_TABLE))


def point_in_time_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each response with the latest service and spend features archived before its launch date."""
    responses, archive = Warehouse(spark, data_dir).tables(
        "responses", "feature_archive"
    )
    feature_columns = [*SERVICE_COLUMNS, "monthly_spend"]
    enriched = features.with_features_at_launch(
        responses.select("response_id", ACCOUNT, "execution_launch_dt"),
        archive.select(FEATURE_ACCOUNT, "snapshot_date", *feature_columns),
    )
    return enriched.select(
        "response_id", ACCOUNT, "snapshot_date", "age_days", *feature_columns
    ).distinct()


def asof_snapshot(
    spark: SparkSession, data_dir: str, product: str = DEFAULT_PRODUCT
) -> DataFrame:
    """Tag a product's responses with the snapshot registered a week before the latest one as of the last launch."""
    responses, snapshot_registry = Warehouse(spark, data_dir).tables(
        "responses", "snapshot_registry"
    )
    tagged = registry.attach_lagged_snapshot(responses, snapshot_registry, product)
    return tagged.select(
        "response_id", ACCOUNT, "execution_launch_dt", "table_name", "create_dt"
    )


def snapshot_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which launch weeks have no registered feature snapshot, or more than one."""
    return registry.check_registry(
        *Warehouse(spark, data_dir).tables("responses", "snapshot_registry")
    )


def feature_column_profile(
    spark: SparkSession,
    data_dir: str,
    patterns: Mapping[str, str] = features.EXCLUDED_COLUMN_PATTERNS,
) -> DataFrame:
    """Profile each feature column, and report whether it is selected or why it is excluded."""
    return monitoring.profile_columns(
        Warehouse(spark, data_dir), Store.fresh(spark), patterns
    )


def feature_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often current features differ from the archived features for each past week's responses."""
    return monitoring.compute_staleness(
        *Warehouse(spark, data_dir).tables(
            "responses", "account_features", "feature_archive"
        )
    )


def feature_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each account's services from the weekly feature snapshots."""
    return monitoring.build_change_history(
        Warehouse(spark, data_dir).table("feature_archive")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature distribution drift relative to the earliest weekly snapshot."""
    return monitoring.compute_drift(Warehouse(spark, data_dir).table("feature_archive"))


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate merge keys and whether their rows conflict."""
    return monitoring.find_key_conflicts(Warehouse(spark, data_dir).table("responses"))
