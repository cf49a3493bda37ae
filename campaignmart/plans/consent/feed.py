"""The consent feed job: extract the feed, write it to the history, export it and apply retention."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import functions as F

from campaignmart.domain import CONSENT_GIVEN
from campaignmart.functions.dates import timestamp_ntz_literal
from campaignmart.plans.consent.delivery import (
    EXPORT_PREFIX,
    EXPORT_REJECTS_TABLE,
    export_feed,
    export_feed_unquoted,
)
from campaignmart.plans.consent.extract import ACTIVITY, extract_feed
from campaignmart.plans.consent.history import (
    HISTORY_TABLE,
    KEEP_BASELINE,
    PruneResult,
    RetentionPolicy,
    copy_history_if_absent,
    prune_history,
    write_load,
)
from campaignmart.sources.audit import AuditedRun
from campaignmart.sources.sinks import create_table_as
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse

FEED_TABLE = "consent_feed"


@dataclass(frozen=True)
class FeedRunResult:
    """The export path, row counts and pruning result of one feed run."""

    export: str
    extracted_rows: int
    held_back_rows: int
    pruning: PruneResult


def run_consent_feed(
    warehouse: Warehouse,
    store: Store,
    run_time: datetime,
    export_folder: str,
    single_file: bool = False,
    retention: RetentionPolicy = KEEP_BASELINE,
    *,
    outcome_code: str = CONSENT_GIVEN,
    activity: str = ACTIVITY,
    prefix: str = EXPORT_PREFIX,
    unquoted: bool = False,
    as_of_run_time: bool = False,
) -> FeedRunResult:
    """Deliver a full extract of the calls with ``outcome_code``, auditing each of the four steps.

    With ``unquoted``, rows that would corrupt the file are excluded from the export but kept in the history. With
    ``as_of_run_time``, calls made at or after the run time are excluded, so a missed run can be backfilled.

    A failed step is audited and its error re-raised. Retrying with the same ``run_time`` is idempotent: the first
    three steps overwrite their previous output, and the last does not drop a second load.
    """
    run = AuditedRun(store, FEED_TABLE, run_time)

    with run.step("extract", FEED_TABLE) as audit:
        copy_history_if_absent(warehouse, store)
        audit.history_rows = history_count = store.read(HISTORY_TABLE).count()
        calls_df = warehouse.table("consent_responses")
        if as_of_run_time:
            calls_df = calls_df.filter(
                F.isnull("call_dt")
                | (F.col("call_dt") < timestamp_ntz_literal(run_time))
            )
        extract_df = extract_feed(
            calls_df, run_time, outcome_code=outcome_code, activity=activity
        )
        feed_df = create_table_as(store, FEED_TABLE, extract_df, replace=True)
        audit.number_of_records = feed_count = feed_df.count()

    with run.step("history", HISTORY_TABLE) as audit:
        audit.history_rows = history_count
        write_load(store, feed_df, run_time.date())
        audit.number_of_records = feed_count
        audit.history_rows = history_count = store.read(HISTORY_TABLE).count()

    with run.step("export", FEED_TABLE) as audit:
        audit.history_rows = history_count
        if unquoted:
            export_path = export_feed_unquoted(
                store, feed_df, export_folder, run_time, single_file, prefix
            )
            rejected_count = store.read(EXPORT_REJECTS_TABLE, [run_time.date()]).count()
        else:
            export_path, rejected_count = (
                export_feed(feed_df, export_folder, run_time, single_file, prefix),
                0,
            )
        audit.number_of_records = feed_count - rejected_count
        audit.message = f"Exported to {export_path}, holding back {rejected_count} rows"

    return FeedRunResult(
        export_path, feed_count, rejected_count, prune_history(store, run, retention)
    )
