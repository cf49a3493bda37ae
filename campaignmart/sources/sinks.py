"""Table load and compaction operations. Each one commits atomically."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.errors import DataError, TableExistsError
from campaignmart.functions.measures import holds
from campaignmart.operators.layout import conform_to_schema
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse

# A directory of this size already provides enough input for one task, so compacting it has no benefit.
LARGE_FOLDER_BYTES = 128 << 20


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for rows rejected from ``table``."""
    return f"{table}_quarantine"


def copy_if_absent(store: Store, warehouse: Warehouse, table: str) -> None:
    """Snapshot a warehouse table into the store if it is not there yet. Each file is shared until it changes."""
    if not store.has(table):
        with store.publish() as txn:
            txn.import_files(
                table, warehouse.path(table), warehouse.table(table).schema, link=True
            )


def create_table_as(
    store: Store, table: str, df: DataFrame, replace: bool = False
) -> DataFrame:
    """Write a DataFrame as a compressed table and return it. Overwriting an existing table requires ``replace``."""
    if store.has(table) and not replace:
        raise TableExistsError(f"{table} already exists in {store.root}")
    with store.publish() as txn:
        txn.replace(table, df)
    return store.read(table)


def truncate_reload(store: Store, table: str, df: DataFrame) -> DataFrame:
    """Overwrite all rows of an existing table, preserving its schema and partitioning."""
    conformed_df = conform_to_schema(df, store.read(table).schema)
    with store.publish() as txn:
        txn.replace(table, conformed_df, store.partition_columns(table))
    return store.read(table)


def insert_select(
    store: Store, table: str, df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Conform rows to the table's schema, append them, and return the appended rows.

    Columns are matched by name, or mapped by position to ``columns`` if given. Missing columns are set to null.
    """
    schema = store.read(table).schema
    if columns is not None:
        if unknown_columns := [name for name in columns if name not in schema.names]:
            raise DataError(f"{table} has no column {', '.join(unknown_columns)}")
        df = df.toDF(*columns)
    with store.publish() as txn:
        txn.append(table, conform_to_schema(df, schema), store.partition_columns(table))
    return txn.written(table)


def list_partitioned_write(
    store: Store,
    table: str,
    df: DataFrame,
    partition_col: str,
    allowed_values: Sequence[str],
    strict: bool = False,
) -> None:
    """Overwrite a list-partitioned table that has one partition per allowed value and no default partition.

    Rows with any other value, including null, are quarantined or, if ``strict`` is set, fail the load.
    """
    is_allowed = F.col(partition_col).isin(*allowed_values)
    rejected_df = df.filter(~holds(is_allowed))
    if strict and (rejected_row := rejected_df.select(partition_col).first()):
        raise DataError(
            f"{table} has no partition for {partition_col} {rejected_row[0]!r}"
        )
    with store.publish() as txn:
        txn.replace(table, df.filter(is_allowed), [partition_col])
        txn.replace(quarantine_table_name(table), rejected_df)


def compact(store: Store, table: str, partitions: Sequence[str] = ()) -> None:
    """Compact small files into larger ones, for a whole table or the given values of its first partition column."""
    df = store.read(table)
    partition_by = store.partition_columns(table)
    if partitions and not partition_by:
        raise DataError(f"{table} has no partitions")
    with store.publish() as txn:
        if partitions:
            selected_df = df.filter(
                F.col(partition_by[0]).cast("string").isin(*partitions)
            )
            txn.replace_partitions(
                table,
                selected_df.hint("rebalance", *partition_by),
                partition_by,
                partitions,
            )
        else:
            txn.replace(table, df.hint("rebalance", *partition_by), partition_by)


def compact_small_folders(store: Store, table: str) -> None:
    """Compact the small directories left by appends in each partition to reduce listing and file open overhead.

    A directory is skipped until the smaller ones together reach its size, which limits write amplification.
    """
    dirs_to_compact = []
    for sizes in store.folder_sizes(table):
        small_dirs = sorted(
            (path for path, size in sizes.items() if size < LARGE_FOLDER_BYTES),
            key=sizes.get,
        )
        while small_dirs and sizes[small_dirs[-1]] > sum(
            map(sizes.get, small_dirs[:-1])
        ):
            small_dirs.pop()
        dirs_to_compact += small_dirs
    if dirs_to_compact:
        with store.publish() as txn:
            txn.merge_folders(table, dirs_to_compact)
