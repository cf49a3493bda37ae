"""Campaign and offer performance reports. Duplicate responses are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT, FEATURE_ACCOUNT
from campaignmart.functions.measures import (
    contact_counts,
    has_known_outcome,
    is_listed_product,
    sums,
)
from campaignmart.operators.skew import PIECE, SaltedPartitioner, salt_bucket_count
from campaignmart.plans.enrichment.features import with_features

ROLLUP_LEVELS = ("product_name", "campaign_id", "marketing_channel")


def conversion_rollup(responses: DataFrame) -> DataFrame:
    """Roll up contacts, exact reach and conversions at each ``depth`` of product, campaign and channel.

    Contacts are partitioned by account, so per-partition distinct account counts can be summed. Only the few salted
    hot accounts span multiple partitions and need a global distinct count.
    """
    projected = responses.select("response_id", *ROLLUP_LEVELS, ACCOUNT, "conversion")
    partitioner = SaltedPartitioner.of(projected, [ACCOUNT])
    group_cols = ["depth", *ROLLUP_LEVELS]
    per_account = (
        partitioner.distinct(projected, ["response_id"])
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(len(ROLLUP_LEVELS)))))
        .withColumns(
            {
                name: F.when(F.col("depth") > index, F.col(name))
                for index, name in enumerate(ROLLUP_LEVELS)
            }
        )
        .groupBy(*group_cols, ACCOUNT, PIECE)
        .agg(F.count_if(has_known_outcome()).alias("decided"), *contact_counts())
    )
    is_hot_key = salt_bucket_count(partitioner.hot, [ACCOUNT]) > 1
    account_count = F.count(F.when(~is_hot_key, F.col(ACCOUNT))) + F.count_distinct(
        F.when(is_hot_key, F.col(ACCOUNT))
    )
    totals = per_account.groupBy(*group_cols).agg(
        account_count.alias("accounts"), *sums("contacts", "decided", "conversions")
    )
    rate = F.try_divide("conversions", "decided").alias("conversion_rate")
    return totals.select(
        "depth", *ROLLUP_LEVELS, "contacts", "accounts", "decided", "conversions", rate
    )


def get_top_offers(responses: DataFrame, features: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` offers per listed product and segment, ranked by most conversions, then fewest contacts."""
    offer_responses = responses.filter(
        is_listed_product() & F.col("offer_name").isNotNull()
    )
    partition_cols = ["product_name", "segment"]
    offers = (
        with_features(offer_responses, features.select(FEATURE_ACCOUNT, "segment"))
        .select("response_id", *partition_cols, "offer_name", "conversion")
        .distinct()
        .groupBy(*partition_cols, "offer_name")
        .agg(*contact_counts())
    )
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("conversions"), "contacts", "offer_name"
    )
    ranked = offers.withColumn("offer_rank", F.row_number().over(rank_window)).filter(
        F.col("offer_rank") <= top_n
    )
    return ranked.select(
        *partition_cols, "offer_rank", "offer_name", "contacts", "conversions"
    )


def list_campaign_waves(responses: DataFrame) -> DataFrame:
    """Return each campaign's waves as a comma-separated list ordered by start time."""
    waves = (
        responses.filter((F.col("campaign_id") != "") & (F.col("wave_id") != ""))
        .groupBy("campaign_id", "wave_id")
        .agg(
            F.min("execution_launch_dt").alias("started"),
            F.max("execution_launch_dt").alias("ended"),
        )
    )
    return waves.groupBy("campaign_id").agg(
        F.count("*").alias("waves"),
        F.expr(
            "listagg(wave_id, ',') WITHIN GROUP (ORDER BY started NULLS LAST, wave_id)"
        ).alias("wave_list"),
        F.min("started").alias("first_launch"),
        F.max("ended").alias("last_launch"),
    )
