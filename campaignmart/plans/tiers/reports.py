"""Reports on allowances and tiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT, FEATURE_ACCOUNT
from campaignmart.functions.measures import contact_counts, has_known_outcome
from campaignmart.functions.promotions import (
    allowance_gb,
    allowance_kind,
    is_live,
    lacks_tier,
    repaired_tier,
)
from campaignmart.operators.joins import lookup
from campaignmart.operators.partitions import collect_partition_values
from campaignmart.plans.tiers.repair import with_promotion
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.scratch import materialize

ABSENT = "ABSENT"


def summarize_allowances(promotions: DataFrame, features: DataFrame) -> DataFrame:
    """Return each promotion's parsed allowance and its number of live mobile accounts."""
    account_counts = (
        features.filter(is_live("mob_gsm_service_status"))
        .groupBy(F.col("mob_promotion_key").alias("edw_product_key"))
        .count()
    )
    return promotions.join(account_counts, "edw_product_key", "left").select(
        "edw_product_key",
        "promotion_group_lvl4",
        allowance_kind("promotion_group_lvl4").alias("allowance_kind"),
        allowance_gb("promotion_group_lvl4").alias("allowance_gb"),
        F.coalesce("count", F.lit(0)).alias("live_accounts"),
    )


def summarize_rejects(rejected: DataFrame) -> DataFrame:
    """Count quarantined rows and distinct accounts per snapshot and unparseable promotion."""
    return rejected.groupBy(
        "snapshot_date", "mob_promotion_key", "promotion_group_lvl4"
    ).agg(
        F.count("*").alias("rejected_rows"), F.count_distinct(ACCOUNT).alias("accounts")
    )


def compute_repair_coverage(snapshots: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return the count and share of rows per snapshot and outcome (repaired, or the reason for skipping)."""
    outcome = (
        F.when(~lacks_tier("x_attr_13"), "KEPT")
        .when(~is_live("mob_gsm_service_status"), "NOT_LIVE")
        .when(F.col("has_promotion").isNull(), "NO_PROMOTION")
        .when(F.col("tier").isNull(), "NO_TIER")
        .otherwise("REPAIRED")
    )
    counts = (
        with_promotion(snapshots, promotions)
        .groupBy("snapshot_date", outcome.alias("outcome"))
        .agg(F.count("*").alias("row_count"))
    )
    snapshot_total = F.sum("row_count").over(Window.partitionBy("snapshot_date"))
    return counts.withColumn("share", F.col("row_count") / snapshot_total)


def compute_conversion_by_tier(
    snapshots: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Return the conversion rate per product and repaired tier, and its lift over the product's overall rate."""
    repaired = repaired_tier("x_attr_13", "mob_gsm_service_status", "tier")
    tier = F.when(lacks_tier(repaired), "UNKNOWN").otherwise(repaired)
    known_outcomes = with_promotion(snapshots.filter(has_known_outcome()), promotions)
    by_tier = materialize(
        known_outcomes.groupBy("product_name", tier.alias("tier")).agg(
            *contact_counts()
        )
    )
    by_product = by_tier.groupBy("product_name").agg(
        (F.sum("conversions") / F.sum("contacts")).alias("base")
    )
    return (
        lookup(by_tier, by_product, ["product_name"], null_safe=True)
        .withColumn("conversion_rate", F.col("conversions") / F.col("contacts"))
        .withColumn("lift", F.try_divide("conversion_rate", "base"))
        .drop("base")
    )


def derive_account_states(archive: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return each account's ``state`` per weekly snapshot: its tier, ``NOT_LIVE``, or ``OTHER`` if it has no tier."""
    state = F.when(~is_live("mob_gsm_service_status"), "NOT_LIVE").otherwise(
        F.coalesce("tier", F.lit("OTHER"))
    )
    return with_promotion(archive, promotions).select(
        FEATURE_ACCOUNT, "snapshot_date", state.alias("state")
    )


def count_state_transitions(archive: DataFrame, promotions: DataFrame) -> DataFrame:
    """Count accounts per state transition between consecutive weekly snapshots.

    Each archive row yields a transition into its state, plus a transition to ``ABSENT`` if the account is missing
    from the next snapshot. Each account's window partition holds at most one row per snapshot.
    """
    dates = sorted(collect_partition_values(archive, "snapshot_date"))
    adjacent_dates = create_literal_df(
        archive.sparkSession,
        zip([None, *dates], dates, [*dates[1:], None], strict=False),
        "previous_date date, snapshot_date date, next_date date",
    )
    account_window = Window.partitionBy(FEATURE_ACCOUNT).orderBy("snapshot_date")
    in_previous_snapshot = F.lag("snapshot_date").over(account_window) == F.col(
        "previous_date"
    )
    states = lookup(
        derive_account_states(archive, promotions), adjacent_dates, ["snapshot_date"]
    ).withColumns(
        {
            "state_before": F.when(
                in_previous_snapshot, F.lag("state").over(account_window)
            ).otherwise(ABSENT),
            "stays": F.lead("snapshot_date")
            .over(account_window)
            .eqNullSafe(F.col("next_date")),
        }
    )
    entry_transition = _transition_struct(
        "snapshot_date", "previous_date", F.col("state_before"), F.col("state")
    )
    exit_transition = F.when(
        ~F.col("stays"),
        _transition_struct("next_date", "snapshot_date", F.col("state"), F.lit(ABSENT)),
    )
    transitions = states.select(
        F.inline(F.array(entry_transition, exit_transition))
    ).filter(F.col("previous_date").isNotNull())
    return transitions.groupBy(*transitions.columns).agg(F.count("*").alias("accounts"))


def _transition_struct(
    date_col: str, previous_date_col: str, from_state: Column, to_state: Column
) -> Column:
    return F.struct(
        F.col(date_col).alias("snapshot_date"),
        F.col(previous_date_col).alias("previous_date"),
        from_state.alias("from_state"),
        to_state.alias("to_state"),
    )
