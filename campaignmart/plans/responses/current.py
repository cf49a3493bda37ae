"""Current-state table with one row per contact: the latest record for each merge key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.domain import MERGE_KEY
from campaignmart.functions.measures import has_merge_key
from campaignmart.operators.joins import lookup
from campaignmart.operators.layout import union_all
from campaignmart.sources.incremental import LatestRecordTable, deduplicate_incremental
from campaignmart.sources.sinks import quarantine_table_name
from campaignmart.sources.store import Store

CURRENT_RESPONSES_TABLE = LatestRecordTable(
    "current_responses",
    MERGE_KEY,
    recency=("received_dt", "response_id"),
    sums=("versions",),
)


def upsert_responses(store: Store, batch_name: str, batch: DataFrame) -> None:
    """Upsert a batch into ``current_responses``, keeping the most recently received record for each key.

    ``versions`` counts the distinct responses per key. Rows with an incomplete key are quarantined. A batch whose
    name is already checkpointed is skipped without being read, and responses seen in earlier batches are ignored,
    so the upsert is idempotent and independent of batch order.
    """
    checkpoint_key = f"{CURRENT_RESPONSES_TABLE.name}/batch/{batch_name}"
    if store.mark(checkpoint_key):
        return
    with store.publish() as transaction:
        batch = transaction.cache(batch)
        identity_cols = [*MERGE_KEY, "received_dt"]
        response_keys = batch.select("response_id", *identity_cols)
        new_responses = deduplicate_incremental(
            transaction,
            f"{CURRENT_RESPONSES_TABLE.name}_seen",
            response_keys,
            "response_id",
            "received_dt",
            identity_cols,
        )

        new_invalid_ids = new_responses.filter(~has_merge_key()).select("response_id")
        invalid_records = lookup(
            batch.filter(~has_merge_key()),
            new_invalid_ids,
            ["response_id"],
            "left_semi",
        )
        transaction.append(
            quarantine_table_name(CURRENT_RESPONSES_TABLE.name), invalid_records
        )

        # Duplicates cannot change the latest row, so only the narrow rows used to count versions are deduplicated.
        updates = batch.withColumn("versions", F.lit(0).cast("long"))
        version_increments = new_responses.select(
            *MERGE_KEY, F.lit(1).alias("versions")
        )
        CURRENT_RESPONSES_TABLE.upsert(
            transaction,
            union_all([updates, version_increments]).filter(has_merge_key()),
        )
        transaction.mark(checkpoint_key, "merged")
