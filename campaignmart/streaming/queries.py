"""Queries that run each streaming job over all available data in a warehouse directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from campaignmart.domain import ACCOUNT
from campaignmart.plans.sampling.strata import STRATUM_KEY
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse
from campaignmart.streaming import consent, responses, snapshots


def stream_tier_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weekly snapshots through the tier repair and return the stored rows."""
    return _run_stream_and_read(
        spark, data_dir, snapshots.start_tier_repair, snapshots.REPAIRED
    )


def stream_response_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses through enrichment, and return each with its service statuses and broadband group."""
    return _run_stream_and_read(
        spark, data_dir, responses.start_enrichment, responses.ENRICHED_TABLE
    ).select(
        "response_id",
        "week_end",
        "product_name",
        ACCOUNT,
        "has_features",
        "bb_product_status",
        "mob_gsm_service_status",
        "segment",
        "x_attr_5",
    )


def stream_stratum_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses into the running stratum plan, and return its row counts and quotas."""
    plan = _run_stream_and_read(
        spark, data_dir, responses.start_stratum_counts, responses.PLAN_TABLE
    )
    return plan.select(*STRATUM_KEY, "product_name", "row_count", "quota")


def stream_stratum_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses into a random sample of 100 per stratum, and return it."""
    return _run_stream_and_read(
        spark, data_dir, responses.start_stratum_sample, responses.SAMPLE_TABLE
    ).drop("place")


def stream_weekly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses into weekly totals by product and channel, and return them."""
    return _run_stream_and_read(
        spark, data_dir, responses.start_weekly_conversion, responses.TOTALS_TABLE
    )


def stream_consent_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the consent calls into the feed, and return the populated columns of each feed record."""
    feed = _run_stream_and_read(
        spark, data_dir, consent.start_consent_feed, consent.FEED_TABLE
    )
    return feed.select(
        "call_id",
        "activity",
        "contact_key",
        "address_key",
        "telephone_number",
        "spare_1",
        "spare_2",
    )


def stream_consent_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the consent calls into the consent state table, and return the latest outcome per contact."""
    store = Store.fresh(spark)
    consent.start_consent_state(Warehouse(spark, data_dir), store).awaitTermination()
    return consent.STATE_TABLE.read(store).select(
        "contact_key",
        "call_id",
        "call_dt",
        "call_consent_outcome_cd",
        "call_consent_validate_flg",
        "telephone_no",
    )


def stream_call_consent_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the response and consent call streams, and return the pairs matched within three days."""
    return _run_stream_and_read(
        spark, data_dir, consent.start_call_matching, consent.PAIRS_TABLE
    )


def _run_stream_and_read(
    spark: SparkSession,
    data_dir: str,
    start_stream: Callable[[Warehouse, Store], StreamingQuery],
    table: str,
) -> DataFrame:
    store = Store.fresh(spark)
    start_stream(Warehouse(spark, data_dir), store).awaitTermination()
    return store.read(table)
