"""Enrichment jobs outside the weekly run: backfills, late-arriving responses and snapshot archiving."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT, FEATURE_ACCOUNT, LISTED_PRODUCTS
from campaignmart.functions.dates import format_date_token, first_run_date, weeks_late
from campaignmart.functions.measures import holds, is_listed_product, launch_week_end
from campaignmart.functions.promotions import is_live
from campaignmart.functions.text import is_missing
from campaignmart.operators.joins import lookup
from campaignmart.operators.layout import union_all
from campaignmart.operators.partitions import (
    join_and_repartition_for_write,
    repartition_for_write,
)
from campaignmart.operators.skew import fits_broadcast
from campaignmart.plans.enrichment.features import select_features, with_features
from campaignmart.plans.enrichment.registry import attach_weekly_snapshots
from campaignmart.plans.weeks import CampaignWeek, filter_weekly_responses
from campaignmart.sources.sinks import (
    copy_if_absent,
    insert_select,
    quarantine_table_name,
)
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse

ENRICHED_WEEKS_TABLE = "enriched_weeks"
LATE_RESPONSES_TABLE = "late_responses"
ARCHIVE_TABLE = "weekly_snapshots"

ARCHIVE_PREFIX = "NEW_WEEK_SNAP"
NO_SNAPSHOT = "NO_SNAPSHOT"

_WEEK_AND_PRODUCT = ("week_end", "product_name")
_BUCKET_COLUMN = "_lot"


def backfill_enrichment(
    warehouse: Warehouse, store: Store, weeks: Sequence[date] | None = None
) -> None:
    """Rebuild ``enriched_weeks`` for the weeks ending on the given Sundays, or for all weeks by default.

    Responses with an unlisted product, no launch time or no registered snapshot are quarantined with the
    corresponding ``reason``. Nothing is merged back into the response table.
    """
    # The row index within a file is deterministic across scans and distinguishes even exact duplicates.
    responses = warehouse.table("responses").withColumn(
        _BUCKET_COLUMN, F.xxhash64("response_id", "_metadata.row_index")
    )
    if weeks is not None:
        # Date range predicates are pushed down to the Parquet scan; a filter on the derived week is not.
        range_filters = (
            F.to_date("execution_launch_dt").between(week - timedelta(days=6), week)
            for week in weeks
        )
        responses = responses.filter(
            reduce(or_, range_filters, F.lit(False)) & launch_week_end().isin(*weeks)
        )
    tagged = attach_weekly_snapshots(responses, warehouse.table("snapshot_registry"))
    reason = (
        F.when(~holds(is_listed_product()), "UNLISTED_PRODUCT")
        .when(F.col("week_end").isNull(), "NO_LAUNCH")
        .when(F.col("table_name").isNull(), NO_SNAPSHOT)
    )
    features = select_features(*warehouse.tables("account_features", "feature_archive"))
    valid = tagged.filter(reason.isNull())
    rejected = tagged.withColumn("reason", reason).dropna(subset="reason")
    if fits_broadcast(features):
        enriched = repartition_for_write(
            with_features(valid, features), _WEEK_AND_PRODUCT, like=valid
        )
    else:
        # Each task looks up an account only once, so the join has no hot keys.
        join_features = partial(with_features, features=features, hot={})
        enriched = join_and_repartition_for_write(
            valid, _WEEK_AND_PRODUCT, ACCOUNT, join_features, F.col(_BUCKET_COLUMN)
        )
    outputs = [
        (ENRICHED_WEEKS_TABLE, enriched.drop(_BUCKET_COLUMN), _WEEK_AND_PRODUCT),
        (
            quarantine_table_name(ENRICHED_WEEKS_TABLE),
            rejected.drop(_BUCKET_COLUMN).hint("rebalance", "week_end"),
            ["week_end"],
        ),
    ]
    with store.publish() as transaction:
        for table, df, partition_by in outputs:
            if weeks is None:
                transaction.replace(table, df, partition_by)
            else:
                transaction.replace_partitions(table, df, partition_by, weeks)


def backfill_report(store: Store) -> DataFrame:
    """Report backfill row counts and feature coverage per week and listed product."""
    skipped = store.read(quarantine_table_name(ENRICHED_WEEKS_TABLE)).filter(
        F.col("reason") == NO_SNAPSHOT
    )
    return (
        union_all([store.read(ENRICHED_WEEKS_TABLE), skipped])
        .groupBy(*_WEEK_AND_PRODUCT, "table_name")
        .agg(
            F.count("*").alias("response_rows"),
            F.count("table_name").alias("stored_rows"),
            F.count(FEATURE_ACCOUNT).alias("rows_with_features"),
            F.count_if(is_missing("x_attr_5") & is_live("bb_product_status")).alias(
                "fillable_rows"
            ),
        )
    )


def late_responses(responses: DataFrame) -> DataFrame:
    """Return responses for listed products that missed their weekly run, with their catch-up run date."""
    return responses.select(
        "*",
        launch_week_end(),
        first_run_date("received_dt").alias("catchup_date"),
        weeks_late("execution_launch_dt", "received_dt").alias("weeks_late"),
    ).filter(is_listed_product() & (F.col("weeks_late") > 0))


def catch_up_late_responses(warehouse: Warehouse, store: Store) -> None:
    """Enrich, deduplicate and append late-arriving responses that are not yet in ``late_responses``."""
    late = late_responses(warehouse.table("responses"))
    if store.has(LATE_RESPONSES_TABLE):
        late = lookup(
            late,
            store.read(LATE_RESPONSES_TABLE).select("response_id"),
            ["response_id"],
            "left_anti",
        )
    enriched = with_features(
        late, select_features(warehouse.table("account_features"))
    ).distinct()
    with store.publish() as transaction:
        transaction.append(
            LATE_RESPONSES_TABLE,
            enriched.hint("rebalance", *_WEEK_AND_PRODUCT),
            _WEEK_AND_PRODUCT,
        )


def archive_week(warehouse: Warehouse, store: Store, week: CampaignWeek) -> None:
    """Append a week's enriched responses to the stored ``weekly_snapshots``, unless the week is already archived."""
    copy_if_absent(store, warehouse, ARCHIVE_TABLE)
    snapshot_date = F.lit(week.last_day)
    if (
        not store.read(ARCHIVE_TABLE)
        .filter(F.col("snapshot_date") == snapshot_date)
        .isEmpty()
    ):
        return
    staged = filter_weekly_responses(
        warehouse.table("responses"), LISTED_PRODUCTS, week
    )
    source_table = F.concat(F.lit(ARCHIVE_PREFIX), format_date_token(snapshot_date))
    snapshot = staged.withColumns(
        {"snapshot_date": snapshot_date, "source_table": source_table}
    )
    insert_select(
        store,
        ARCHIVE_TABLE,
        with_features(snapshot, warehouse.table("account_features")),
    )


def archive_totals(snapshots: DataFrame) -> DataFrame:
    """Return the row count, live mobile service count and total spend for each archived week."""
    return snapshots.groupBy("snapshot_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_live("mob_gsm_service_status")).alias("live_mobile_rows"),
        F.sum("monthly_spend").alias("total_spend"),
    )
