"""Streaming jobs for response enrichment, stratum plans, stratified samples and weekly totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campaignmart.domain import ACCOUNT, DEFAULT_SEED, FEATURE_ACCOUNT
from campaignmart.functions.dates import weeks_late
from campaignmart.functions.measures import (
    contact_counts,
    holds,
    is_listed_product,
    launch_week_end,
    sums,
)
from campaignmart.operators.joins import exclude_existing_keys, lookup
from campaignmart.operators.sampling import ticket
from campaignmart.operators.skew import SaltedPartitioner
from campaignmart.plans.enrichment.features import select_features, with_features
from campaignmart.plans.enrichment.merge_back import broadband_group
from campaignmart.plans.sampling import strata
from campaignmart.plans.sampling.strata import RULE_CONDITION_COLUMNS, STRATUM_KEY
from campaignmart.sources.incremental import (
    deduplicate_incremental,
    drop_previously_seen,
)
from campaignmart.sources.sinks import quarantine_table_name
from campaignmart.sources.store import Transaction, Store
from campaignmart.sources.warehouse import Warehouse
from campaignmart.streaming.runtime import (
    AVAILABLE_NOW,
    StreamOptions,
    publish_batches,
    read_table_stream,
)

ENRICHED_TABLE = "live_enriched_responses"
PLAN_TABLE = "live_stratum_plan"
SAMPLE_TABLE = "live_stratum_sample"
TOTALS_TABLE = "live_weekly_conversion"


def start_enrichment(
    warehouse: Warehouse, store: Store, pace: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Append deduplicated responses, enriched with account features and broadband group, partitioned by product.

    Responses with an unlisted product or no launch time are quarantined. Within-batch deduplication and the feature
    join share a single shuffle by account.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_responses = drop_previously_seen(
            txn, f"{ENRICHED_TABLE}_seen", batch_df, "response_id", "received_dt"
        )
        is_valid = holds(is_listed_product()) & F.col("execution_launch_dt").isNotNull()
        valid_df = new_responses.filter(is_valid)
        features = select_features(warehouse.table("account_features"))
        partitioner = SaltedPartitioner.of(valid_df, [ACCOUNT], features)
        enriched_df = with_features(
            partitioner.distinct(valid_df, ["response_id"]),
            features,
            spread=partitioner,
        )
        derived_cols = {
            "week_end": launch_week_end(),
            "has_features": F.col(FEATURE_ACCOUNT).isNotNull(),
            "x_attr_5": broadband_group(),
        }
        txn.append(
            ENRICHED_TABLE, enriched_df.withColumns(derived_cols), ["product_name"]
        )
        txn.append(
            quarantine_table_name(ENRICHED_TABLE),
            new_responses.filter(~is_valid).distinct(),
        )

    return publish_batches(
        read_table_stream(warehouse, "responses", pace),
        store,
        ENRICHED_TABLE,
        process_batch,
        pace,
    )


def start_stratum_counts(
    warehouse: Warehouse, store: Store, pace: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Add each micro-batch to the running stratum counts by launch week, and recompute the quotas."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_counts = strata.count_strata(batch_df, warehouse.table("sampling_rules"))
        existing_counts = store.read_or_empty(PLAN_TABLE, batch_counts.schema).select(
            *batch_counts.columns
        )
        counts = (
            existing_counts.union(batch_counts)
            .groupBy(*STRATUM_KEY, "product_name", "rate")
            .agg(*sums("row_count"))
        )
        txn.replace(PLAN_TABLE, strata.plan_strata(counts))

    responses = strata.with_launch_week(read_table_stream(warehouse, "responses", pace))
    return publish_batches(
        responses.select("week_end", "product_name", *RULE_CONDITION_COLUMNS),
        store,
        PLAN_TABLE,
        process_batch,
        pace,
    )


def start_stratum_sample(
    warehouse: Warehouse,
    store: Store,
    pace: StreamOptions = AVAILABLE_NOW,
    size: int = 100,
    seed: int = DEFAULT_SEED,
) -> StreamingQuery:
    """Maintain the ``size`` responses with the lowest random sort keys per stratum, omitting excluded accounts.

    The sort key depends only on the response and its stratum, so the sample is the only state needed. Once a
    stratum is full, responses at or above its largest sort key are filtered out before any shuffle.
    """
    sort_key = ticket(seed, STRATUM_KEY, ["response_id"])
    rank = F.row_number().over(Window.partitionBy(*STRATUM_KEY).orderBy(sort_key))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        eligible_df = exclude_existing_keys(
            batch_df, warehouse.table("exclusions"), [ACCOUNT]
        )
        stratified_df = strata.match_rules(
            eligible_df, warehouse.table("sampling_rules")
        ).select(*STRATUM_KEY, "response_id")
        existing_sample = store.read_or_empty(
            SAMPLE_TABLE, stratified_df.withColumn("place", rank).schema
        )
        thresholds = existing_sample.filter(F.col("place") == size).select(
            *STRATUM_KEY, sort_key.alias("last_ticket")
        )
        candidates = lookup(
            stratified_df,
            thresholds,
            STRATUM_KEY,
            "left_anti",
            where=sort_key >= F.col("last_ticket"),
        )
        ranked_df = (
            existing_sample.drop("place")
            .union(candidates)
            .distinct()
            .withColumn("place", rank)
        )
        txn.replace(SAMPLE_TABLE, ranked_df.filter(F.col("place") <= size))

    responses = strata.with_launch_week(read_table_stream(warehouse, "responses", pace))
    stream_df = responses.select(
        "response_id", ACCOUNT, "week_end", "product_name", *RULE_CONDITION_COLUMNS
    )
    return publish_batches(stream_df, store, SAMPLE_TABLE, process_batch, pace)


def start_weekly_conversion(
    warehouse: Warehouse, store: Store, pace: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain deduplicated counts of contacts, conversions and late contacts by week, product and channel."""
    group_cols = ["week_end", "product_name", "marketing_channel"]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_responses = deduplicate_incremental(
            txn, f"{TOTALS_TABLE}_seen", batch_df, "response_id", "received_dt"
        )
        batch_totals = new_responses.groupBy(*group_cols).agg(
            *contact_counts(), F.count_if("is_late").alias("late_contacts")
        )
        combined_df = store.read_or_empty(TOTALS_TABLE, batch_totals.schema).union(
            batch_totals
        )
        txn.replace(
            TOTALS_TABLE,
            combined_df.groupBy(*group_cols).agg(
                *sums("contacts", "conversions", "late_contacts")
            ),
        )

    is_late = (weeks_late("execution_launch_dt", "received_dt") > 0).alias("is_late")
    responses = strata.with_launch_week(read_table_stream(warehouse, "responses", pace))
    stream_df = responses.select(
        "response_id", "received_dt", *group_cols, "conversion", is_late
    )
    return publish_batches(stream_df, store, TOTALS_TABLE, process_batch, pace)
