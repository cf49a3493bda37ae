"""Individual sampling stages, exposed as queries for inspecting the job's intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT, DEFAULT_PRODUCT, DEFAULT_SEED, LISTED_PRODUCTS
from campaignmart.functions import quotas
from campaignmart.functions.measures import sums
from campaignmart.operators import joins
from campaignmart.operators.mutations import update_where
from campaignmart.plans.sampling import draw, strata, weekly
from campaignmart.plans.sampling.queries import DEFAULT_RUN_TIME
from campaignmart.plans.sampling.strata import RULE_CONDITION_COLUMNS, STRATUM_KEY
from campaignmart.plans.weeks import ONE_WEEK
from campaignmart.sources.audit import read_audit
from campaignmart.sources.scratch import materialize
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse


def stratum_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and rule rate of each non-empty stratum, before exclusions."""
    responses, rules = Warehouse(spark, data_dir).tables("responses", "sampling_rules")
    return strata.count_strata(strata.with_launch_week(responses), rules)


def rank_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank strata by ascending size within each product and week."""
    return stratum_counts(spark, data_dir).withColumn("size_rank", strata.size_rank())


def partner_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stratum with the size of the one at ``rule_key - 1`` (0 if absent), to help find unpaired rules."""
    return stratum_counts(spark, data_dir).withColumn(
        "previous_rows", strata.paired_stratum_value("row_count")
    )


def percent_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a partial plan with quotas for the odd rules only, each a percentage of its stratum."""
    quota = F.when(
        quotas.is_percent_rule("rule_key"), quotas.percent_quota("row_count", "rate")
    )
    return stratum_counts(spark, data_dir).withColumn("quota", quota)


def completed_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the stratum plan by deriving each even rule's quota from its paired odd rule."""
    assignments = {
        "quota": quotas.ratio_quota(strata.paired_stratum_value("quota"), "rate")
    }
    return update_where(
        percent_quotas(spark, data_dir),
        ~quotas.is_percent_rule("rule_key"),
        assignments,
    )


def ratio_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each even rule's quota and its paired rule's quota, flagging quotas that exceed the stratum size."""
    plan = strata.plan_strata(stratum_counts(spark, data_dir)).withColumn(
        "partner_quota", strata.paired_stratum_value("quota")
    )
    oversized = (F.col("quota") > F.col("row_count")).alias("oversized")
    return plan.filter(~quotas.is_percent_rule("rule_key")).select(
        *STRATUM_KEY, "rate", "partner_quota", "quota", oversized
    )


def sampled_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stratum's effective sampling percentage, after its quota is rounded up and capped."""
    sample_size = F.least("quota", "row_count").cast("decimal(20,0)")
    percent = (
        F.round(sample_size * 100 / F.col("row_count"), 2)
        .cast("decimal(5,2)")
        .alias("sampled_percent")
    )
    return strata.plan_strata(stratum_counts(spark, data_dir)).select(
        *STRATUM_KEY, "row_count", "quota", percent
    )


def weekly_quota_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stratum row counts and quotas by product and week."""
    plan = strata.plan_strata(stratum_counts(spark, data_dir))
    return plan.groupBy("product_name", "week_end").agg(*sums("row_count", "quota"))


def unexcluded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out responses from accounts excluded by the previous run. Rows with a null account are kept."""
    responses, exclusions = Warehouse(spark, data_dir).tables("responses", "exclusions")
    return joins.exclude_existing_keys(
        responses.select("response_id", "product_name", ACCOUNT), exclusions, [ACCOUNT]
    )


def quota_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the rows that each week's run would sample if it started from the warehouse's exclusions."""
    responses, rules, exclusions = Warehouse(spark, data_dir).tables(
        "responses", "sampling_rules", "exclusions"
    )
    required_cols = [
        "response_id",
        ACCOUNT,
        "week_end",
        "product_name",
        *RULE_CONDITION_COLUMNS,
    ]
    numbered = draw.number_duplicates(
        strata.with_launch_week(responses).select(*required_cols)
    )
    members = draw.build_stratum_members(
        joins.flag_existing_keys(numbered, exclusions, [ACCOUNT], "barred"), rules
    )
    flagged_members = draw.flag_sampled_members(
        members, materialize(draw.build_plan_from_members(members)), seed
    )
    return flagged_members.filter("drawn").select(*STRATUM_KEY, "response_id", ACCOUNT)


def strata_in_sample_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of every stratum in the sample table's schema, equivalent to sampling with 100% quotas."""
    members = strata.match_rules(
        *Warehouse(spark, data_dir).tables("responses", "sampling_rules")
    )
    return weekly.conform_to_sample_schema(members, DEFAULT_RUN_TIME)


def rotated_exclusions(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample the cursor week for each listed product and return the updated exclusions."""
    store = Store.fresh(spark)
    weekly.sample_week(
        Warehouse(spark, data_dir), store, LISTED_PRODUCTS, DEFAULT_RUN_TIME, seed
    )
    return store.read(weekly.EXCLUSIONS_TABLE)


def consecutive_runs(
    spark: SparkSession, data_dir: str, product: str = DEFAULT_PRODUCT, runs: int = 3
) -> DataFrame:
    """Sample consecutive weeks for one product, advancing its cursor on each run, and return the audit log."""
    warehouse = Warehouse(spark, data_dir)
    store = Store.fresh(spark)
    for run in range(runs):
        weekly.sample_week(
            warehouse, store, [product], DEFAULT_RUN_TIME + run * ONE_WEEK
        )
    return read_audit(store).select(
        "run_time", "product_name", "status", "number_of_records", "message"
    )
