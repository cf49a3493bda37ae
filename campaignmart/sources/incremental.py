"""Incremental deduplication and upserts for batches that may contain duplicates and arrive out of order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.functions.dates import week_number
from campaignmart.operators.joins import lookup
from campaignmart.operators.ordering import get_latest_per_key
from campaignmart.operators.partitions import collect_pruning_values
from campaignmart.operators.skew import input_bytes
from campaignmart.sources.store import Transaction, Store

LEDGER_WEEK = "ledger_week"

LAYER, BASE, CHANGES = "layer", "base", "changes"

# Changes are compacted into the base at this fraction of its size, and with each other above this directory count.
FOLD_SHARE = 0.5
MAX_CHANGE_FOLDERS = 64


def deduplicate_incremental(
    txn: Transaction,
    ledger_table: str,
    batch_df: DataFrame,
    key: str,
    time_col: str,
    remember: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate a batch within itself and against earlier batches. Rows with the same ``key`` must be identical.

    Keys are retained indefinitely in ``ledger_table``, because no watermark can bound how late a duplicate arrives.
    Duplicates share the same ``time_col`` value, so the ledger is partitioned by its week and each batch reads only
    the matching partitions. ``remember`` lists additional columns to store in the ledger.
    """
    week = week_number(time_col).alias(LEDGER_WEEK)
    if txn.store.has(ledger_table):
        seen_df = txn.store.read(
            ledger_table, partitions=collect_pruning_values(batch_df, week)
        )
        deduplicated_df = (
            batch_df.dropDuplicates([key])
            .join(seen_df.select(key), key, "left_anti")
            .select(*batch_df.columns)
        )
    else:
        deduplicated_df = batch_df.distinct()
    ledger_has_all_columns = set(batch_df.columns) == {key, *remember}
    new_df = (
        deduplicated_df if ledger_has_all_columns else txn.materialize(deduplicated_df)
    )
    txn.append(
        ledger_table,
        new_df.select(key, *remember, week).hint("rebalance", LEDGER_WEEK),
        [LEDGER_WEEK],
    )
    return (
        txn.written(ledger_table).select(*batch_df.columns)
        if ledger_has_all_columns
        else new_df
    )


def drop_previously_seen(
    txn: Transaction, ledger_table: str, batch_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Drop rows seen in earlier batches, like :func:`deduplicate_incremental`, but keep duplicates within the batch.

    Intended for wide rows that a later step shuffles anyway. Only keys are compared with the ledger, so full rows
    are not shuffled unless there are too many replayed keys to broadcast.
    """
    new_keys_df = deduplicate_incremental(
        txn, ledger_table, batch_df.select(key, time_col), key, time_col
    )
    if not txn.store.has(ledger_table):
        return batch_df
    replayed_keys_df = txn.materialize(
        batch_df.select(key).distinct().subtract(new_keys_df.select(key))
    )
    return lookup(batch_df, replayed_keys_df, [key], "left_anti")


@dataclass(frozen=True)
class LatestRecordTable:
    """A merge-on-read table of the latest record per ``key`` by ``recency``, with ``sums`` columns summed per key.

    Each batch appends only its own latest records, which :meth:`read` merges with the base. The base is rewritten
    only when the changes reach half its size, so the amortized cost of a batch is proportional to its row count.
    """

    name: str
    key: Sequence[str]
    recency: Sequence[str]
    sums: Sequence[str] = ()

    def read(self, store: Store) -> DataFrame:
        """Return the latest record for each key."""
        df = store.read(self.name).drop(LAYER)
        return self._winners(df) if store.folder_count(self.name) > 1 else df

    def upsert(self, txn: Transaction, df: DataFrame) -> None:
        """Insert records with new keys and update those with existing keys."""
        store = txn.store
        layers_to_compact = []
        target_layer = BASE
        if store.has(self.name):
            base_bytes, change_bytes = (
                input_bytes(store.read(self.name, [layer])) for layer in (BASE, CHANGES)
            )
            if change_bytes >= FOLD_SHARE * base_bytes:
                layers_to_compact = [BASE, CHANGES]
            else:
                layers_to_compact = (
                    [CHANGES]
                    if store.folder_count(self.name) > MAX_CHANGE_FOLDERS
                    else []
                )
                target_layer = CHANGES
        if layers_to_compact:
            df = store.read(self.name, layers_to_compact).drop(LAYER).unionByName(df)
        txn.replace_partitions(
            self.name,
            self._winners(df).withColumn(LAYER, F.lit(target_layer)),
            [LAYER],
            layers_to_compact,
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            df, self.key, self.recency, **{name: F.sum(name) for name in self.sums}
        )
