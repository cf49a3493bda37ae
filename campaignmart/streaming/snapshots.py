"""Streaming tier repair for weekly snapshot files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from campaignmart.plans.tiers.repair import repair_tiers
from campaignmart.sources.store import Transaction, Store
from campaignmart.sources.warehouse import Warehouse
from campaignmart.streaming.runtime import (
    AVAILABLE_NOW,
    StreamOptions,
    publish_batches,
    read_table_stream,
)

REPAIRED = "live_repaired_tiers"


def start_tier_repair(
    warehouse: Warehouse, store: Store, pace: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Repair incoming snapshot rows and append them to ``live_repaired_tiers``, partitioned by snapshot date."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(
            REPAIRED,
            repair_tiers(batch_df, warehouse.table("promotions")),
            ["snapshot_date"],
        )

    return publish_batches(
        read_table_stream(warehouse, "weekly_snapshots", pace),
        store,
        REPAIRED,
        process_batch,
        pace,
    )
