"""Quota sampling, plus the weights and matched controls that make samples comparable."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT, FEATURE_ACCOUNT, NOT_CONVERTED
from campaignmart.functions.measures import (
    is_converted,
    has_known_outcome,
    is_listed_product,
)
from campaignmart.operators.joins import flag_existing_keys, lookup
from campaignmart.operators.layout import unpivot
from campaignmart.operators.ordering import limit_per_group, add_row_number
from campaignmart.operators.raking import rake
from campaignmart.operators.sampling import flag_sampled_rows, quota_sample
from campaignmart.plans.sampling.strata import (
    STRATUM_KEY,
    with_launch_week,
    match_rules,
    plan_strata,
)
from campaignmart.sources.scratch import materialize

# Duplicates of a response count as separate rows. Numbering them gives each its own chance of being sampled.
ROW_KEY = ("response_id", "copy_no")

# Channel, customer segment and region.
RAKING_MARGINS = ("marketing_channel", "x_attr_1", "x_attr_2")


def number_duplicates(responses: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``copy_no``, a row number that distinguishes duplicates of the same response."""
    return add_row_number(
        responses, [*partition_cols, "response_id"], ["response_id"], "copy_no"
    )


def build_stratum_members(responses: DataFrame, rules: DataFrame) -> DataFrame:
    """Materialize one row per stratum and response row. Expects ``copy_no``, ``week_end`` and ``barred`` columns."""
    return materialize(match_rules(responses, rules))


def build_plan_from_members(members: DataFrame) -> DataFrame:
    """Build the sampling plan from stratum members. Excluded rows count towards the quota but not ``eligible_rows``."""
    counts = members.groupBy(*STRATUM_KEY, "product_name", "rate").agg(
        F.count("*").alias("row_count"),
        F.count_if(~F.col("barred")).alias("eligible_rows"),
    )
    # There is only one row per rule and week, so a single task can compute all quotas without another shuffle.
    return plan_strata(counts.coalesce(1))


def flag_sampled_members(members: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Add ``drawn``, flagging each stratum's quota of eligible rows, or all of them if there are too few."""
    return flag_sampled_rows(
        members, plan, STRATUM_KEY, ROW_KEY, seed, eligible=~F.col("barred")
    )


def sample_all_weeks(
    responses: DataFrame, rules: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Draw quota samples for every launch week without exclusions, and return the sample and its plan."""
    members = build_stratum_members(
        number_duplicates(with_launch_week(responses)).withColumn(
            "barred", F.lit(False)
        ),
        rules,
    )
    plan = materialize(build_plan_from_members(members))
    return quota_sample(members, plan, STRATUM_KEY, ROW_KEY, seed), plan


def take_earliest(responses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the earliest responses in each stratum, up to its quota, with their ``position``.

    Rows are counted per stratum and hour of the week, which gives both the quota and the hour in which it is reached.
    """
    order_by = ["execution_launch_dt", "response_id"]
    members = match_rules(with_launch_week(responses), rules)
    stratum_cols = [*STRATUM_KEY, "product_name", "rate"]
    hour = 24 * F.weekday(order_by[0]) + F.hour(order_by[0])
    hourly_counts = members.groupBy(*stratum_cols, hour.alias("hour")).count()
    counts = hourly_counts.groupBy(*stratum_cols).agg(
        F.sum("count").alias("row_count"),
        F.sort_array(F.collect_list(F.struct("hour", "count"))).alias("hours"),
    )

    def accumulate_until_quota(acc: Column, bucket: Column) -> Column:
        next_acc = bucket.withField("count", acc["count"] + bucket["count"])
        return F.when(acc["count"] < F.col("quota"), next_acc).otherwise(acc)

    cutoff_hour = F.aggregate(
        "hours", F.expr("named_struct('hour', 0, 'count', 0L)"), accumulate_until_quota
    )["hour"]
    limits = plan_strata(counts.coalesce(1)).select(
        *STRATUM_KEY, "quota", cutoff_hour.alias("last_needed")
    )
    return limit_per_group(
        members.select(*STRATUM_KEY, *order_by),
        STRATUM_KEY,
        materialize(limits),
        order_by,
        coarse_order=hour,
    )


def with_weights(sample: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``weight``, the number of stratum rows that each sampled row represents."""
    weight = F.try_divide(F.col("row_count"), F.least("quota", "eligible_rows"))
    return lookup(
        sample, plan.select(*STRATUM_KEY, weight.alias("weight")), STRATUM_KEY
    )


def reconcile_sample(plan: DataFrame, sample: DataFrame) -> DataFrame:
    """Reconcile one week's sample with its plan, reporting excluded rows, sampled rows and the shortfall."""
    sampled_count = F.coalesce("count", F.lit(0))
    return plan.join(sample.groupBy("rule_key").count(), "rule_key", "left").select(
        "rule_key",
        "product_name",
        "row_count",
        "quota",
        (F.col("row_count") - F.col("eligible_rows")).alias("excluded_rows"),
        sampled_count.alias("drawn"),
        (F.col("quota") - sampled_count).alias("shortfall"),
    )


def compute_sample_balance(draw_log: DataFrame, features: DataFrame) -> DataFrame:
    """Compute each rule's segment, region and tenure distributions over all, eligible and sampled rows."""
    feature_exprs = {
        "segment": F.col("segment"),
        "region_name": F.col("region_name"),
        "tenure_years": F.floor(F.col("tenure_months") / 12).cast("string"),
    }
    account_features = features.select(
        F.col(FEATURE_ACCOUNT).alias(ACCOUNT), "segment", "region_name", "tenure_months"
    )
    enriched = lookup(
        draw_log.select("rule_key", ACCOUNT, "barred", "drawn"),
        account_features,
        [ACCOUNT],
    )
    subsets = {
        "population": F.lit(True),
        "eligible": ~F.col("barred"),
        "sample": F.col("drawn"),
    }
    counts = (
        unpivot(
            enriched,
            ["rule_key", "barred", "drawn"],
            feature_exprs,
            "feature",
            "feature_value",
        )
        .groupBy("rule_key", "feature", "feature_value")
        .agg(
            *(
                F.count_if(condition).alias(f"{name}_rows")
                for name, condition in subsets.items()
            )
        )
    )
    window = Window.partitionBy("rule_key", "feature")
    shares = {
        f"{name}_share": F.try_divide(
            f"{name}_rows", F.sum(f"{name}_rows").over(window)
        )
        for name in subsets
    }
    return counts.withColumns(shares).withColumn(
        "exclusion_ratio", F.expr("eligible_share / population_share")
    )


def match_controls(
    responses: DataFrame, controls_per_converter: int, seed: int
) -> DataFrame:
    """Return all converters plus random non-converter controls matched on campaign, channel and week.

    An account that converted in a group is not eligible as a control for that group.
    """
    group_cols = ["campaign_id", "marketing_channel", "week_end"]
    contacts = with_launch_week(responses.filter(has_known_outcome()))
    contacts = contacts.select(
        *group_cols, "conversion", "response_id", ACCOUNT
    ).dropna()
    flagged = flag_existing_keys(
        contacts,
        contacts.filter(is_converted()),
        [*group_cols, ACCOUNT],
        "account_converted",
    )
    members = flagged.filter(is_converted() | ~F.col("account_converted")).select(
        *contacts.columns
    )
    members = materialize(members.distinct())

    is_candidate = F.col("conversion") == NOT_CONVERTED
    plan = members.groupBy(*group_cols).agg(
        (F.count_if(is_converted()) * controls_per_converter).alias("quota"),
        F.count_if(is_candidate).alias("eligible_rows"),
    )
    flagged_members = flag_sampled_rows(
        members,
        materialize(plan),
        group_cols,
        ["response_id"],
        seed,
        eligible=is_candidate,
    )
    return flagged_members.filter(is_converted() | F.col("drawn")).drop("drawn")


def compute_raking_weights(
    responses: DataFrame, exclusions: DataFrame, iterations: int
) -> DataFrame:
    """Compute raking weights that restore each listed product's response distribution after account exclusions."""
    cell_counts = (
        flag_existing_keys(
            responses.filter(is_listed_product()), exclusions, [ACCOUNT], "barred"
        )
        .select("response_id", "product_name", *RAKING_MARGINS, "barred")
        .distinct()
        .groupBy("product_name", *RAKING_MARGINS)
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(~F.col("barred")).alias("eligible_rows"),
        )
    )
    return rake(cell_counts, "product_name", RAKING_MARGINS, iterations).drop(
        "total_rows"
    )
