"""File stream sources and exactly-once micro-batch commits."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from campaignmart.sources.files import FileSystemClient
from campaignmart.sources.schemas import DECLARED_SCHEMAS
from campaignmart.sources.sinks import compact_small_folders
from campaignmart.sources.store import Transaction, Store
from campaignmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and compaction settings for a stream.

    With an ``interval``, such as ``"5 minutes"``, the stream runs until it is stopped. Without one, it processes the
    available files and terminates. After every ``batches_per_merge`` batches, it compacts the small directories of the
    tables that it appends to.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    batches_per_merge: int = 32


AVAILABLE_NOW = StreamOptions()


def read_table_stream(
    warehouse: Warehouse, table: str, options: StreamOptions
) -> DataFrame:
    """Read a warehouse table's Parquet files as a stream, using its declared schema."""
    path = warehouse.path(table)
    if FileSystemClient(warehouse.spark, path).is_file(path):
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = warehouse.spark.readStream.schema(DECLARED_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", options.files_per_batch).parquet(path)


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start or resume the stream ``name``, running ``process_batch`` in one transaction per micro-batch.

    Spark may replay the last batch after a restart. The batch ID is committed with its changes, so an already
    committed batch is skipped.
    """
    progress_key = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.mark(progress_key) != batch_id:
            with store.publish() as txn:
                process_batch(txn, batch_df)
                txn.mark(progress_key, batch_id)
            if (batch_id + 1) % options.batches_per_merge == 0:
                for table in txn.appended_tables:
                    compact_small_folders(store, table)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    return writer.foreachBatch(commit_batch).trigger(**trigger).start()
