"""Reports that shuffle fixed-size sketches instead of raw rows."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT, LISTED_PRODUCTS
from campaignmart.functions.dates import seconds_between
from campaignmart.functions.measures import is_listed_product, launch_week_end
from campaignmart.operators.skew import coalesce_scan
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.sinks import create_table_as
from campaignmart.sources.store import Store

REACH_SKETCHES_TABLE = "campaign_reach_sketches"

# Each sketch has 2 ** 14 buckets, giving a standard error of about 0.8%.
SKETCH_BITS = 14

# Arrival lag quantiles to report. The relative rank error is at most 1 / QUANTILE_ACCURACY.
LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
QUANTILE_ACCURACY = 2_000

# Hash buckets per potential heavy hitter. At most 1 in 16 infrequent accounts reaches the exact counting pass.
COUNTERS_PER_HEAVY_ACCOUNT = 16


def store_reach_sketches(store: Store, responses: DataFrame) -> DataFrame:
    """Store and return a HyperLogLog ``sketch`` of the accounts reached per campaign and week."""
    sketches = (
        coalesce_scan(
            responses.dropna(subset=["campaign_id", ACCOUNT, "execution_launch_dt"])
        )
        .groupBy("campaign_id", launch_week_end())
        .agg(F.hll_sketch_agg(ACCOUNT, SKETCH_BITS).alias("sketch"))
    )
    return create_table_as(store, REACH_SKETCHES_TABLE, sketches, replace=True)


def estimate_cumulative_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each campaign's weekly and cumulative reach."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("campaign_id").orderBy("week_end")
    )
    return sketches.select(
        "campaign_id",
        "week_end",
        F.hll_sketch_estimate("sketch").alias("week_reach"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_reach"),
    )


def estimate_reach_between(
    sketches: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Estimate each campaign's ``reach`` over a range of weeks without rescanning the responses."""
    sketches_in_range = sketches.filter(
        F.col("week_end").between(first_week, last_week)
    )
    return sketches_in_range.groupBy("campaign_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach")
    )


def estimate_audience_overlap(responses: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the contacted accounts for each pair of listed products.

    The 78 pairs are fixed, and all are computed from one theta sketch per listed product.
    """
    audience_sketches = (
        coalesce_scan(
            responses.filter(is_listed_product() & F.col(ACCOUNT).isNotNull())
        )
        .groupBy("product_name")
        .agg(F.theta_sketch_agg(ACCOUNT, SKETCH_BITS).alias("sketch"))
    )
    product_pairs = create_literal_df(
        responses.sparkSession,
        [
            (product, *pair)
            for pair in combinations(sorted(LISTED_PRODUCTS), 2)
            for product in pair
        ],
        "product_name string, product_a string, product_b string",
    )
    union_size = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection_agg("sketch")), union_size
    )
    return (
        audience_sketches.join(F.broadcast(product_pairs), "product_name")
        .groupBy("product_a", "product_b")
        .agg(
            union_size.alias("either_accounts"),
            intersection_size.alias("shared_accounts"),
            F.count("*").alias("audiences"),
        )
        .filter(F.col("audiences") == 2)
        .drop("audiences")
    )


def estimate_arrival_lag(responses: DataFrame) -> DataFrame:
    """Estimate per-channel quantiles of the lag between a response's launch and its arrival, in seconds."""
    lag = seconds_between("execution_launch_dt", "received_dt").cast("double")
    quantiles = F.percentile_approx(
        lag, list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        coalesce_scan(responses.filter(F.col("execution_launch_dt").isNotNull()))
        .groupBy("marketing_channel")
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)),
        )
    )


def find_heavy_hitters(responses: DataFrame, one_in: int) -> DataFrame:
    """Return row counts for accounts that make up at least ``1 / one_in`` of the rows with a non-null account.

    The first pass counts rows per account hash bucket. A heavy hitter's bucket always meets the threshold, so the
    second pass counts only accounts in such buckets (Fang et al., "Computing Iceberg Queries Efficiently", VLDB 1998).
    The fixed bucket count bounds the size of the unpartitioned window and the broadcast.
    """
    bucket = F.pmod(
        F.xxhash64(ACCOUNT), F.lit(COUNTERS_PER_HEAVY_ACCOUNT * one_in)
    ).alias("bucket")
    accounts = responses.filter(F.col(ACCOUNT).isNotNull()).select(ACCOUNT, bucket)
    row_count = F.count("*").alias("estimated_rows")
    meets_threshold = F.col("estimated_rows") * one_in >= F.col("total_rows")

    total_rows = F.sum("estimated_rows").over(Window.partitionBy())
    candidate_buckets = (
        accounts.groupBy("bucket")
        .agg(row_count)
        .withColumn("total_rows", total_rows)
        .filter(meets_threshold)
    )
    candidates = accounts.join(
        F.broadcast(candidate_buckets.select("bucket", "total_rows")), "bucket"
    )
    heavy_hitters = (
        candidates.groupBy(ACCOUNT, "total_rows").agg(row_count).filter(meets_threshold)
    )
    return heavy_hitters.select(ACCOUNT, "estimated_rows", "total_rows")
