"""Standalone queries for inspecting each stage of the consent feed job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.operators import layout
from campaignmart.plans.consent import delivery, history
from campaignmart.plans.consent.extract import extract_feed, has_consent
from campaignmart.plans.consent.feed import run_consent_feed
from campaignmart.plans.consent.queries import DEFAULT_RUN_TIME
from campaignmart.sources.audit import read_audit
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse


def consenting_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls with a consent outcome, which are the input to the feed."""
    return Warehouse(spark, data_dir).table("consent_responses").filter(has_consent())


def pending_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consenting calls in the 33-column feed schema, without storing or exporting them."""
    return extract_feed(
        Warehouse(spark, data_dir).table("consent_responses"), DEFAULT_RUN_TIME
    )


def all_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact details from all historical loads and the pending load, whose load date is null."""
    all_loads_df = layout.union_all(
        [
            Warehouse(spark, data_dir).table("feed_history"),
            pending_feed(spark, data_dir),
        ]
    )
    return all_loads_df.select(
        "load_date", "created_date", "contact_key", "address_key", "telephone_number"
    )


def contact_load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last load timestamps for each contact, including the pending load."""
    by_contact = all_loads(spark, data_dir).groupBy("contact_key")
    return by_contact.agg(
        F.min("created_date").alias("first_loaded"),
        F.max("created_date").alias("last_loaded"),
    )


def history_with_pending_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after writing the pending load and before applying retention."""
    store = Store.fresh(spark)
    history.copy_history_if_absent(Warehouse(spark, data_dir), store)
    history.write_load(store, pending_feed(spark, data_dir), DEFAULT_RUN_TIME.date())
    return store.read(history.HISTORY_TABLE)


def history_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the historical loads oldest first and flag any that retention would drop, as a dry run."""
    return history.rank_loads(Warehouse(spark, data_dir).table("feed_history"))


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every history row as an unquoted line, including rows that an export would reject."""
    return (
        Warehouse(spark, data_dir)
        .table("feed_history")
        .select("load_date", delivery.format_unquoted_line().alias("line"))
    )


def exported_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pending load and read it back to show what the partner will receive."""
    store = Store.fresh(spark)
    delivery.export_feed(
        pending_feed(spark, data_dir), f"{store.root}/exports", DEFAULT_RUN_TIME
    )
    return delivery.restore_feed_files(store, f"{store.root}/exports")


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of a successful feed run, without timestamps or messages."""
    store = Store.fresh(spark)
    run_consent_feed(
        Warehouse(spark, data_dir), store, DEFAULT_RUN_TIME, f"{store.root}/exports"
    )
    return read_audit(store).select(
        "step_no", "step", "table_name", "status", "number_of_records", "history_rows"
    )
