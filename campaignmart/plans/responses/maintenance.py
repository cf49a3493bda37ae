"""Updates, deletes and appends on the stored responses table. Each operation commits atomically."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.domain import LISTED_PRODUCTS, MERGE_KEY
from campaignmart.functions.measures import is_listed_product
from campaignmart.functions.text import ascii_upper
from campaignmart.operators.joins import exclude_existing_keys
from campaignmart.operators.mutations import delete_where, update_where
from campaignmart.plans.responses.table import (
    RESPONSES_TABLE,
    read_responses,
    rewrite_responses,
)
from campaignmart.sources import schemas
from campaignmart.sources.sinks import copy_if_absent
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse


def update_responses(
    store: Store, condition: Column, assignments: Mapping[str, Column]
) -> None:
    """Update the rows that match the condition. Only files containing matching rows are rewritten."""
    rewrite_responses(
        store, condition, lambda df: update_where(df, condition, assignments)
    )


def delete_responses(store: Store, condition: Column) -> None:
    """Delete the rows for which the condition is true. Only files containing matching rows are rewritten."""
    rewrite_responses(store, condition, lambda df: delete_where(df, condition))


def insert_new_responses(store: Store, incoming: DataFrame) -> DataFrame:
    """Append and return the incoming rows whose merge key is not already in the table.

    Incomplete keys never match an existing row, and duplicates within the batch are kept.
    """
    new_responses = (
        exclude_existing_keys(incoming, read_responses(store), MERGE_KEY)
        if store.has(RESPONSES_TABLE)
        else incoming
    )
    with store.publish() as transaction:
        transaction.append(RESPONSES_TABLE, new_responses)
    return transaction.written(RESPONSES_TABLE).select(*incoming.columns)


def load_landed_files(store: Store, landing_folder: str) -> int:
    """Append all rows, unchanged, from Parquet files in the landing folder that have not been loaded yet.

    The rows and the list of loaded files are committed atomically, so each file is loaded exactly once across restarts,
    regardless of row timestamps. Returns the number of files loaded.
    """
    with store.publish() as transaction:
        return transaction.import_files(
            RESPONSES_TABLE, landing_folder, schemas.RESPONSES
        )


def append_arrivals(
    warehouse: Warehouse, store: Store, landing_folder: str | None = None
) -> None:
    """Incrementally load new files into the stored table from ``landing_folder`` (default: the warehouse table)."""
    copy_if_absent(store, warehouse, RESPONSES_TABLE)
    load_landed_files(store, landing_folder or warehouse.path(RESPONSES_TABLE))


def correct_product_names(store: Store) -> None:
    """Normalize product names in the stored responses using :func:`corrected_product`."""
    update_responses(
        store, corrected_product().isNotNull(), {"product_name": corrected_product()}
    )


def corrected_product() -> Column:
    """Return the canonical product name if the value differs only by surrounding spaces or ASCII case, else null."""
    canonical_names = F.create_map(
        *(F.lit(text) for name in LISTED_PRODUCTS for text in (name.upper(), name))
    )
    return F.when(
        ~is_listed_product(),
        F.try_element_at(canonical_names, ascii_upper(F.trim("product_name"))),
    )
