"""The store's copy of the response table, which the jobs update and append to.

The table is copy-on-write: it initially shares the warehouse's files, and only files with changed rows are rewritten.
Responses are stored roughly in arrival order, so a week's changes affect few files and a week's scan skips most files.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.sources.store import FILE, Transaction, Store

RESPONSES_TABLE = "responses"


def read_responses(store: Store, products: Sequence[str] | None = None) -> DataFrame:
    """Read the stored responses, optionally filtered by product."""
    responses = store.read(RESPONSES_TABLE)
    return (
        responses
        if products is None
        else responses.filter(F.col("product_name").isin(*products))
    )


def rewrite_responses(
    store: Store, condition: Column, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``transform`` to all rows of the files that contain a match for ``condition``, and commit the result."""
    with store.publish() as txn:
        rewrite_files(
            txn, store.read_located(RESPONSES_TABLE).filter(condition), transform
        )


def rewrite_files(
    txn: Transaction,
    affected_rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite every ``stored_file`` in ``affected_rows`` using ``transform``. Only file names are collected."""
    if files := [file for (file,) in affected_rows.select(FILE).distinct().collect()]:
        txn.replace_files(
            RESPONSES_TABLE,
            transform(txn.store.read_files(RESPONSES_TABLE, files)),
            files,
        )
