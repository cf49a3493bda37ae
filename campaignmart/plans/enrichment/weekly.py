"""The weekly enrichment job."""

from collections.abc import Sequence
from datetime import datetime

from campaignmart.plans.enrichment.features import select_features, with_features
from campaignmart.plans.enrichment.merge_back import (
    merge_into_responses,
    require_listed_products,
)
from campaignmart.plans.enrichment.registry import attach_snapshot
from campaignmart.plans.responses.table import RESPONSES_TABLE, read_responses
from campaignmart.plans.weeks import get_due_week, filter_weekly_responses
from campaignmart.sources.audit import (
    AuditedRun,
    run_with_exit_code,
    record_product_counts,
)
from campaignmart.sources.sinks import copy_if_absent
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse

JOB_NAME = "weekly_enrichment"
SNAPSHOT_TABLE = "enriched_snapshot"


def enrich_week(
    warehouse: Warehouse, store: Store, products: Sequence[str], run_time: datetime
) -> None:
    """Enrich the products' due week, and merge the broadband group back into the stored responses.

    The products' ``enriched_snapshot`` partitions and the merged responses are committed in one transaction. The
    cursor is not advanced. Success or failure is recorded in the audit log for each product.
    """
    with AuditedRun(store, JOB_NAME, run_time).product_step(
        "enrich", SNAPSHOT_TABLE, products
    ) as audit:
        require_listed_products(products)
        week = get_due_week(warehouse, store, products)
        copy_if_absent(store, warehouse, RESPONSES_TABLE)
        staged = filter_weekly_responses(
            read_responses(store, products), products, week
        )
        tagged = attach_snapshot(staged, warehouse.table("snapshot_registry"), week)
        enriched = with_features(
            tagged,
            select_features(*warehouse.tables("account_features", "feature_archive")),
        )
        with store.publish() as transaction:
            transaction.replace_partitions(
                SNAPSHOT_TABLE, enriched, ["product_name"], products
            )
            snapshot = transaction.written(SNAPSHOT_TABLE)
            merge_into_responses(transaction, snapshot, products)
            row_counts = snapshot.groupBy("product_name").count()
            record_product_counts(
                audit, row_counts, f"Enriched the week ending {week.last_day}"
            )
            for product in products:
                transaction.mark(f"{JOB_NAME}/{product}", week.cursor.isoformat())


def run_weekly_enrichment(
    warehouse: Warehouse, store: Store, product: str, run_time: datetime | None = None
) -> int:
    """Enrich one product and return an exit code for the scheduler: 0 on success, 1 on failure."""
    return run_with_exit_code(
        lambda: enrich_week(warehouse, store, [product], run_time or datetime.now())
    )
