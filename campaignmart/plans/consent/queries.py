"""Entry points that run the consent jobs and reports against a warehouse directory."""

from contextlib import suppress
from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.plans.consent import delivery, history, reports
from campaignmart.plans.consent.extract import extract_feed
from campaignmart.plans.consent.feed import FEED_TABLE, run_consent_feed
from campaignmart.plans.consent.reconcile import reconcile_deliveries
from campaignmart.plans.weeks import ONE_WEEK
from campaignmart.sources.audit import AuditedRun, read_audit
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse

DEFAULT_RUN_TIME = datetime(2019, 2, 25, 6)


def consent_feed(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    export_folder: str | None = None,
) -> DataFrame:
    """Run the consent feed job and return the stored feed."""
    store = Store.fresh(spark)
    run_consent_feed(
        Warehouse(spark, data_dir),
        store,
        run_time,
        export_folder or f"{store.root}/exports",
    )
    return store.read(FEED_TABLE)


def consent_feed_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Simulate a failure on an invalid export folder, retry, and return the audit log of both attempts."""
    warehouse = Warehouse(spark, data_dir)
    store = Store.fresh(spark)
    invalid_folder = f"{store.root}/not-a-folder"
    store.files.create_text(invalid_folder, "")
    with suppress(NotADirectoryError):
        run_consent_feed(warehouse, store, run_time, invalid_folder)
    run_consent_feed(warehouse, store, run_time, f"{store.root}/exports")
    return read_audit(store).select(
        "attempt",
        "step_no",
        "step",
        "status",
        "number_of_records",
        "history_rows",
        "start_date",
        "end_date",
        "message",
    )


def feed_export_unquoted(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    single_file: bool = False,
) -> DataFrame:
    """Export the feed without quoting and return every line with an ``exported`` flag."""
    store = Store.fresh(spark)
    feed_df = extract_feed(
        Warehouse(spark, data_dir).table("consent_responses"), run_time
    )
    delivery.export_feed_unquoted(
        store, feed_df, f"{store.root}/exports", run_time, single_file
    )
    return feed_df.select(
        delivery.format_unquoted_line().alias("line"),
        delivery.is_safe_unquoted().alias("exported"),
    )


def scheduled_partner_feed(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2019, 1, 28, 6),
    runs: int = 5,
    **options,
) -> DataFrame:
    """Deliver a weekly unquoted file to a new partner and summarize each run. Runs share state only via the store."""
    warehouse = Warehouse(spark, data_dir)
    store = Store.fresh(spark)
    history.init_empty_history(store)
    options = {"single_file": True, "unquoted": True, "as_of_run_time": True} | options

    def run_and_summarize(run_time: datetime) -> tuple:
        result = run_consent_feed(
            warehouse,
            Store(spark, store.root),
            run_time,
            f"{store.root}/exports",
            **options,
        )
        counts = (
            result.extracted_rows,
            result.extracted_rows - result.held_back_rows,
            result.held_back_rows,
        )
        return (
            run_time.date(),
            *counts,
            store.files.size(result.export),
            *astuple(result.pruning),
        )

    return create_literal_df(
        spark,
        [run_and_summarize(first_run + week * ONE_WEEK) for week in range(runs)],
        "load_date date, extracted_rows bigint, delivered_records bigint, held_back_rows bigint, file_bytes bigint, "
        "dropped_load date, dropped_rows bigint, history_rows bigint",
    )


def feed_delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each load whether the records delivered to the partner exactly match the history."""
    lines_df, history_df = Warehouse(spark, data_dir).tables(
        "delivered_lines", "feed_history"
    )
    return reconcile_deliveries(Store.fresh(spark), lines_df, history_df)


def partition_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retention policy to a copy of the history and return each load's row counts before and after."""
    warehouse = Warehouse(spark, data_dir)
    store = Store.fresh(spark)
    history.copy_history_if_absent(warehouse, store)
    history.prune_history(store, AuditedRun(store, "feed_retention", datetime.now()))
    before_df = history.rank_loads(warehouse.table(history.HISTORY_TABLE))
    after_df = (
        store.read(history.HISTORY_TABLE)
        .groupBy("load_date")
        .agg(F.count("*").alias("rows_after"))
    )
    return before_df.join(after_df, "load_date", "left").fillna(0, "rows_after")


def feed_history_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete contacts who withdrew consent from the history and return deletion counts per load."""
    return history.erase_withdrawn(Warehouse(spark, data_dir), Store.fresh(spark))


def feed_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contacts that the next feed would add, remove or change."""
    return reports.compute_feed_delta(
        *Warehouse(spark, data_dir).tables("consent_responses", "feed_history")
    )


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List consenting calls with a missing key, a missing or invalid phone number or flag, or a duplicate contact."""
    return reports.find_invalid_calls(
        Warehouse(spark, data_dir).table("consent_responses")
    )


def consent_at_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each marketing call was covered by the account's consent when it was made."""
    return reports.consent_at_launch(
        *Warehouse(spark, data_dir).tables("responses", "consent_responses")
    )


def contact_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contacts into households by shared addresses and phone numbers."""
    return reports.assign_households(
        Warehouse(spark, data_dir).table("consent_responses")
    )
