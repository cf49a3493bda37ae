"""Maintain the feed history table, partitioned by load date, including retention and erasure."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignmart.functions.text import is_missing
from campaignmart.operators.joins import lookup
from campaignmart.operators.partitions import collect_partition_values
from campaignmart.plans.consent.extract import CALL_ORDER, has_consent, get_latest_calls
from campaignmart.sources.audit import AuditedRun
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.schemas import FEED_HISTORY
from campaignmart.sources.scratch import materialize
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse

HISTORY_TABLE = "feed_history"

_PARTITION_COLUMNS = ("load_date",)


@dataclass(frozen=True)
class RetentionPolicy:
    """When ``max_loads`` is exceeded, a run drops the load at ``dropped_position``, where 1 is the oldest."""

    max_loads: int
    dropped_position: int


# The first load is the baseline and is always retained.
KEEP_BASELINE = RetentionPolicy(max_loads=3, dropped_position=2)


@dataclass(frozen=True)
class PruneResult:
    """The date of the dropped load, if any, and the dropped and remaining row counts."""

    dropped_load: date | None
    dropped_rows: int
    history_rows: int


def copy_history_if_absent(warehouse: Warehouse, store: Store) -> None:
    """Start the stored history as a copy of the warehouse's, partitioned by load."""
    if not store.has(HISTORY_TABLE):
        with store.publish() as publication:
            publication.replace(
                HISTORY_TABLE, warehouse.table(HISTORY_TABLE), _PARTITION_COLUMNS
            )


def init_empty_history(store: Store) -> None:
    """Create an empty history table if none exists, e.g. for a new partner."""
    if not store.has(HISTORY_TABLE):
        with store.publish() as publication:
            publication.replace(
                HISTORY_TABLE,
                create_literal_df(store.spark, [], FEED_HISTORY),
                _PARTITION_COLUMNS,
            )


def write_load(store: Store, feed_df: DataFrame, load_date: date) -> None:
    """Write the feed to the history, overwriting any existing partition for ``load_date``."""
    load_df = feed_df.withColumn("load_date", F.lit(load_date))
    with store.publish() as publication:
        publication.replace_partitions(
            HISTORY_TABLE, load_df, _PARTITION_COLUMNS, [load_date]
        )


def rank_loads(
    history_df: DataFrame, retention: RetentionPolicy = KEEP_BASELINE
) -> DataFrame:
    """Return one row per load, ranked oldest first, with its row count and whether retention would drop it."""
    date_window = Window.orderBy("load_date")
    position = F.row_number().over(date_window)
    load_count = F.count("*").over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    should_drop = (F.col("position") == retention.dropped_position) & (
        F.col("max_position") > retention.max_loads
    )
    return (
        history_df.groupBy("load_date")
        .agg(F.count("*").alias("row_count"))
        .select(
            "load_date",
            position.alias("position"),
            load_count.cast("int").alias("max_position"),
            "row_count",
        )
        .withColumn("dropped", should_drop)
    )


def prune_history(
    store: Store, run: AuditedRun, retention: RetentionPolicy = KEEP_BASELINE
) -> PruneResult:
    """Apply the retention policy as an audited step. A run drops at most one load, even across retries.

    The partition is removed from the table immediately. Its files are deleted only if the same run wrote them.
    Otherwise they are retired, and the audit row lists the folders that remain on disk.
    """
    marker_key = f"{HISTORY_TABLE}/pruned/{run.run_time.isoformat()}"
    with run.step("prune", HISTORY_TABLE) as audit:
        loads = rank_loads(store.read(HISTORY_TABLE), retention).collect()
        expired_load = (
            None
            if store.mark(marker_key)
            else next((load for load in loads if load.dropped), None)
        )
        audit.number_of_records, audit.message = 0, "No partition was dropped"
        if expired_load:
            with store.publish() as publication:
                publication.drop_partitions(HISTORY_TABLE, [expired_load.load_date])
                publication.mark(marker_key, expired_load.load_date.isoformat())
            retired_paths = ", ".join(publication.left_on_disk)
            file_status = (
                f"only retired, and are still on disk at {retired_paths}"
                if retired_paths
                else "deleted"
            )
            audit.number_of_records = expired_load.row_count
            audit.message = f"Dropped partition load_date={expired_load.load_date}. Its files were {file_status}"
        elif previously_dropped_date := store.mark(marker_key):
            audit.message += (
                f"; an earlier attempt dropped load_date={previously_dropped_date}"
            )
        audit.history_rows = (
            sum(load.row_count for load in loads) - audit.number_of_records
        )
    return PruneResult(
        expired_load and expired_load.load_date,
        audit.number_of_records,
        audit.history_rows,
    )


def get_withdrawn_contacts(calls_df: DataFrame) -> DataFrame:
    """Return the contacts whose latest call has a non-missing outcome other than consent."""
    latest_df = get_latest_calls(
        calls_df.select("contact_key", *CALL_ORDER, "call_consent_outcome_cd"),
        "contact_key",
    )
    return latest_df.filter(
        ~is_missing("call_consent_outcome_cd") & ~has_consent()
    ).select("contact_key")


def erase_withdrawn(warehouse: Warehouse, store: Store) -> DataFrame:
    """Delete contacts who withdrew consent from the history and return deletion counts per load.

    Only partitions containing such a contact are rewritten. Their old files are retired, not deleted: the data is
    physically erased only once the folders listed by ``Store.retired_folders`` have been reclaimed.
    """
    copy_history_if_absent(warehouse, store)
    history_df = store.read(HISTORY_TABLE)
    withdrawn_df = materialize(
        get_withdrawn_contacts(warehouse.table("consent_responses"))
    )
    report_df = materialize(
        lookup(
            history_df,
            withdrawn_df.withColumn("erased_contact", F.col("contact_key")),
            ["contact_key"],
        )
        .groupBy("load_date")
        .agg(
            F.count("*").alias("rows_before"),
            F.count("erased_contact").alias("rows_deleted"),
            F.count_if(F.isnull("erased_contact")).alias("rows_after"),
            F.count_distinct("erased_contact").alias("contacts_deleted"),
        )
    )
    if affected_dates := collect_partition_values(
        report_df.filter(F.col("rows_deleted") > 0), "load_date"
    ):
        retained_df = lookup(
            history_df.filter(F.col("load_date").isin(affected_dates)),
            withdrawn_df,
            ["contact_key"],
            "left_anti",
        )
        with store.publish() as publication:
            publication.replace_partitions(
                HISTORY_TABLE, retained_df, _PARTITION_COLUMNS, affected_dates
            )
    return report_df
