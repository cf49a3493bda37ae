"""Ingestion of response extracts from delimited files."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.functions.measures import has_merge_key, is_listed_product
from campaignmart.operators.joins import flag_existing_keys
from campaignmart.sources.audit import AuditedRun
from campaignmart.sources.delimited import RAW_RECORD, materialize_delimited
from campaignmart.sources.schemas import RESPONSES
from campaignmart.sources.sinks import quarantine_table_name
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse

STAGING_TABLE = "staged_responses"
OK = "OK"


def with_validation_status(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Validate records for the weekly jobs, adding a ``status`` column with ``OK`` or the first failure reason."""
    with_date = records.withColumn("calendar_date", F.to_date("execution_launch_dt"))
    status = (
        F.when(F.col(RAW_RECORD).isNotNull(), "UNREADABLE")
        .when(~has_merge_key(), "NO_KEY")
        .when(~is_listed_product(), "BAD_PRODUCT")
        .when(F.col("execution_launch_dt").isNull(), "NO_LAUNCH")
        .when(~F.col("on_calendar"), "OFF_CALENDAR")
        .otherwise(OK)
    )
    with_calendar_flag = flag_existing_keys(
        with_date, calendar, ["calendar_date"], "on_calendar"
    )
    return with_calendar_flag.select(*records.columns, status.alias("status"))


def ingest_response_files(
    warehouse: Warehouse, store: Store, paths: Sequence[str], run_time: datetime
) -> None:
    """Overwrite ``staged_responses`` with the files' valid records and its quarantine table with the invalid ones."""
    with AuditedRun(store, "response_file_ingest", run_time).step(
        "ingest", STAGING_TABLE
    ) as audit:
        is_valid = F.col("status") == OK
        with store.publish() as transaction:
            records = with_validation_status(
                materialize_delimited(transaction, paths, RESPONSES),
                warehouse.table("calendar_days"),
            )
            transaction.replace(
                STAGING_TABLE, records.filter(is_valid).select(*RESPONSES.names)
            )
            transaction.replace(
                quarantine_table_name(STAGING_TABLE), records.filter(~is_valid)
            )
        staged_count = store.read(STAGING_TABLE).count()
        quarantined_count = store.read(quarantine_table_name(STAGING_TABLE)).count()
        audit.number_of_records, audit.message = (
            staged_count,
            f"Staged {staged_count} records and quarantined {quarantined_count}",
        )
