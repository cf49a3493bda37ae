"""Data quality reports for enrichment inputs: feature profiles, staleness, drift and merge key conflicts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from campaignmart.domain import ACCOUNT, FEATURE_ACCOUNT, MERGE_KEY, SERVICE_COLUMNS
from campaignmart.functions.measures import has_merge_key, launch_week_end, sums
from campaignmart.functions.text import empty_to_null
from campaignmart.operators.layout import unpivot
from campaignmart.operators.partitions import collect_partition_values
from campaignmart.plans.enrichment.features import (
    EXCLUDED_COLUMN_PATTERNS,
    KEPT,
    classify_feature_columns,
)
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.sinks import create_table_as
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse

COLUMN_LISTS_TABLE = "feature_column_lists"

DRIFT_FEATURES = (
    "bb_product_status",
    "bb_promotion_group_curr",
    "mob_gsm_service_status",
    "segment",
    "contract_months_left",
    "complaints_90d",
)


def profile_columns(
    warehouse: Warehouse,
    store: Store,
    patterns: Mapping[str, str] = EXCLUDED_COLUMN_PATTERNS,
) -> DataFrame:
    """Store the list of selected feature columns, and return each column's status, null count and distinct count."""
    features, archive = warehouse.tables("account_features", "feature_archive")
    statuses = {
        name.lower(): status
        for name, status in classify_feature_columns(
            features, archive, patterns
        ).items()
    }
    selected_columns = ",".join(
        name for name, status in statuses.items() if status == KEPT
    )
    column_list = create_literal_df(
        store.spark,
        [("account_features", selected_columns)],
        "table_name string, column_list string",
    )
    create_table_as(store, COLUMN_LISTS_TABLE, column_list, replace=True)

    string_columns = {
        field.name.lower(): _to_normalized_string(field) for field in features.schema
    }
    counts = (
        unpivot(features, [], string_columns, "column_name", "value")
        .groupBy("column_name")
        .agg(
            F.count_if(F.isnull("value")).alias("null_rows"),
            F.count_distinct("value").alias("distinct_values"),
        )
    )
    status_df = create_literal_df(
        store.spark, statuses.items(), "column_name string, verdict string"
    )
    return status_df.join(counts, "column_name", "left").fillna(0)


def compute_staleness(
    responses: DataFrame, features: DataFrame, archive: DataFrame
) -> DataFrame:
    """Compute how often the current value differs from the archived value, per week and service feature.

    Responses are pre-aggregated by account and week to avoid skew in the join.
    """
    response_counts = (
        responses.dropna(subset=[ACCOUNT, "execution_launch_dt"])
        .groupBy(F.col(ACCOUNT).alias(FEATURE_ACCOUNT), launch_week_end())
        .agg(F.count_distinct("response_id").alias("compared"))
    )
    services = F.struct(*SERVICE_COLUMNS)
    archived = archive.select(
        FEATURE_ACCOUNT,
        F.col("snapshot_date").alias("week_end"),
        services.alias("archived"),
    )
    current = features.select(FEATURE_ACCOUNT, services.alias("current"))
    match_flags = (
        F.col("archived")[name].eqNullSafe(F.col("current")[name]).alias(name)
        for name in SERVICE_COLUMNS
    )
    comparison = archived.join(current, FEATURE_ACCOUNT).select(
        FEATURE_ACCOUNT, "week_end", *match_flags
    )
    joined = response_counts.join(comparison, [FEATURE_ACCOUNT, "week_end"])
    mismatch_counts = {
        name: F.when(F.col(name), 0).otherwise(F.col("compared"))
        for name in SERVICE_COLUMNS
    }
    return (
        unpivot(
            joined, ["week_end", "compared"], mismatch_counts, "feature", "differing"
        )
        .groupBy("week_end", "feature")
        .agg(*sums("compared", "differing"))
        .withColumn("differing_share", F.col("differing") / F.col("compared"))
    )


def build_change_history(
    archive: DataFrame, columns: Sequence[str] = SERVICE_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history per account. ``valid_to`` is the next period's start, or null for the latest.

    An account has at most one row per weekly snapshot, and all three steps share one shuffle on the account key.
    """
    account_window = Window.partitionBy(FEATURE_ACCOUNT).orderBy("snapshot_date")
    values = F.struct(*columns)
    period_start = F.when(
        ~values.eqNullSafe(F.lag(values).over(account_window)), F.col("snapshot_date")
    )
    periods = (
        archive.withColumn("start", period_start)
        .withColumn("valid_from", F.max("start").over(account_window))
        .groupBy(FEATURE_ACCOUNT, "valid_from", *columns)
        .agg(F.count("*").alias("snapshots"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(FEATURE_ACCOUNT).orderBy("valid_from")
    )
    return periods.select(
        FEATURE_ACCOUNT, "valid_from", valid_to.alias("valid_to"), *columns, "snapshots"
    )


def compute_drift(
    archive: DataFrame, features: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and weekly snapshot, against the earliest snapshot.

    Each distinct value on either date is a bin. Add-one smoothing is applied on both dates so that no proportion
    is 0. With smoothed counts a and b, the index sum((p - q) * ln(p / q)) equals
    sum(a * ln(a / b)) / sum(a) - sum(b * ln(a / b)) / sum(b), which avoids a second pass for the totals.
    """
    baseline_date, *later_dates = sorted(
        collect_partition_values(archive, "snapshot_date")
    ) or [None]
    string_columns = {
        name: _to_normalized_string(archive.schema[name]) for name in features
    }
    counts = unpivot(archive, ["snapshot_date"], string_columns, "feature", "value")
    counts = counts.groupBy("snapshot_date", "feature", "value").count()

    is_baseline = F.col("snapshot_date") == F.lit(baseline_date)
    comparison_dates = F.when(
        is_baseline, F.lit(later_dates).cast("array<date>")
    ).otherwise(F.array("snapshot_date"))
    bins = (
        counts.withColumn("compared_on", F.explode(comparison_dates))
        .groupBy("compared_on", "feature", "value")
        .agg(
            F.sum(F.when(is_baseline, 0).otherwise(F.col("count"))).alias("rows"),
            F.sum(F.when(is_baseline, F.col("count")).otherwise(0)).alias("base_rows"),
        )
    )
    a, b = F.col("rows") + 1, F.col("base_rows") + 1
    psi = F.sum(a * F.ln(a / b)) / F.sum(a) - F.sum(b * F.ln(a / b)) / F.sum(b)
    return bins.groupBy(F.col("compared_on").alias("snapshot_date"), "feature").agg(
        F.count("*").alias("bins"), F.greatest(psi, F.lit(0.0)).alias("psi")
    )


def find_key_conflicts(responses: DataFrame) -> DataFrame:
    """Classify duplicate merge keys as ``COPIES`` of one response, or as ``AGREEING`` or ``CONFLICTING`` versions."""
    value_counts = (
        responses.filter(has_merge_key())
        .groupBy(*MERGE_KEY, empty_to_null("x_attr_5").alias("x_attr_5"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("response_id").alias("versions"),
        )
    )
    key_counts = value_counts.groupBy(*MERGE_KEY).agg(
        *sums("row_count", "versions"), F.count("*").alias("attr_values")
    )
    kind = F.when(F.col("versions") == 1, "COPIES").when(
        F.col("attr_values") == 1, "AGREEING"
    )
    return key_counts.filter(F.col("row_count") > 1).withColumn(
        "kind", kind.otherwise("CONFLICTING")
    )


def _to_normalized_string(field: StructField) -> Column:
    """Cast a column to string so that equal values give equal strings. Adding zero normalizes -0.0 to 0.0."""
    value = F.col(f"`{field.name}`")
    return (
        value + 0.0 if isinstance(field.dataType, DoubleType | FloatType) else value
    ).cast("string")
