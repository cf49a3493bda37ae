"""Merge the broadband promotion group, ``x_attr_5``, back into the response table.

The merge is update-only and matches on the five-column merge key, which is not unique. When distinct source
responses share a key, the update is ambiguous, so the target value is left unchanged and the key is reported.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.domain import LISTED_PRODUCTS, MERGE_KEY, WAVE_KEY
from campaignmart.errors import DataError
from campaignmart.functions.measures import has_merge_key
from campaignmart.functions.promotions import backfilled_group
from campaignmart.operators.joins import lookup
from campaignmart.operators.mutations import merge_update
from campaignmart.operators.skew import fits_broadcast
from campaignmart.plans.enrichment.features import with_features
from campaignmart.plans.responses.table import (
    RESPONSES_TABLE,
    read_responses,
    rewrite_files,
)
from campaignmart.plans.weeks import get_due_week, filter_weekly_responses
from campaignmart.sources.scratch import materialize
from campaignmart.sources.sinks import copy_if_absent
from campaignmart.sources.store import FILE, Transaction, Store
from campaignmart.sources.warehouse import Warehouse

AMBIGUOUS_KEYS_TABLE = "ambiguous_merge_keys"


def broadband_group() -> Column:
    """Return the expression that derives ``x_attr_5`` for an enriched response."""
    return backfilled_group("x_attr_5", "bb_product_status", "bb_promotion_group_curr")


def build_merge_source(enriched: DataFrame) -> DataFrame:
    """Return one ``x_attr_5`` per complete merge key, flagging keys with multiple responses as ``ambiguous``."""
    min_id = F.min("response_id")
    max_id = F.max("response_id")
    return (
        enriched.filter(has_merge_key())
        .groupBy(*MERGE_KEY)
        .agg(
            F.max(broadband_group()).alias("x_attr_5"),
            min_id.alias("first_response_id"),
            max_id.alias("last_response_id"),
            (min_id != max_id).alias("ambiguous"),
        )
    )


def apply_merge(responses: DataFrame, source: DataFrame) -> DataFrame:
    """Return the responses updated with the unambiguous source values."""
    return _merge_values(responses, _select_unambiguous_values(source))


def merge_into_responses(
    transaction: Transaction,
    enriched: DataFrame,
    products: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Stage the products' merged responses and ambiguous keys in a transaction, and return the merge source.

    With ``strict``, an ambiguous key raises ``DataError`` instead. Changes are detected by scanning only the key
    and ``x_attr_5``, and only the affected files are rewritten. Rerunning the same merge rewrites no response files.
    """
    source = materialize(build_merge_source(enriched))
    ambiguous_keys = source.filter("ambiguous").drop("ambiguous", "x_attr_5")
    if strict and (example := ambiguous_keys.first()):
        raise DataError(f"Several responses share the merge key {example.asDict()}")
    transaction.replace_partitions(
        AMBIGUOUS_KEYS_TABLE, ambiguous_keys, ["product_name"], products
    )

    target = transaction.store.read_located(RESPONSES_TABLE).filter(
        F.col("product_name").isin(*products)
    )
    current_values = target.select(*MERGE_KEY, F.col("x_attr_5").alias("present"), FILE)
    new_values = _select_unambiguous_values(source)
    has_changed = ~F.col("present").eqNullSafe(F.col("x_attr_5"))
    outdated = lookup(
        _split_by_waves(current_values, new_values)[0],
        new_values,
        MERGE_KEY,
        "inner",
        where=has_changed,
    )
    changes = transaction.materialize(outdated.drop("present"))
    rewrite_files(
        transaction,
        changes,
        partial(_merge_values, values=changes.drop(FILE).distinct()),
    )
    return source


def merge_back_week(
    warehouse: Warehouse,
    store: Store,
    products: Sequence[str] = LISTED_PRODUCTS,
    strict: bool = False,
) -> DataFrame:
    """Run the merge for the products' due week without writing a snapshot, and return the merge source."""
    require_listed_products(products)
    week = get_due_week(warehouse, store, products)
    copy_if_absent(store, warehouse, RESPONSES_TABLE)
    staged = filter_weekly_responses(read_responses(store, products), products, week)
    enriched = with_features(staged, warehouse.table("account_features"))
    with store.publish() as transaction:
        return merge_into_responses(transaction, enriched, products, strict)


def classify_merge_outcomes(responses: DataFrame, source: DataFrame) -> DataFrame:
    """Return each response's merge key, ``x_attr_5`` and outcome: ``MERGED``, ``AMBIGUOUS`` or ``UNMATCHED``."""
    is_ambiguous = F.col("ambiguous")
    outcome = (
        F.when(is_ambiguous, "AMBIGUOUS")
        .when(~is_ambiguous, "MERGED")
        .otherwise("UNMATCHED")
    )
    source_keys = source.select(*MERGE_KEY, "ambiguous")
    joined = _join_within_waves(
        responses, source_keys, partial(lookup, other=source_keys, on=MERGE_KEY)
    )
    return joined.select(
        "response_id", *MERGE_KEY, "x_attr_5", outcome.alias("outcome")
    )


def require_listed_products(products: Sequence[str]) -> None:
    """Raise ``DataError`` for unlisted products, which have no dedicated partition."""
    if unlisted := [product for product in products if product not in LISTED_PRODUCTS]:
        raise DataError(f"Not a listed product: {', '.join(map(repr, unlisted))}")


def _select_unambiguous_values(source: DataFrame) -> DataFrame:
    return source.filter(~F.col("ambiguous")).select(*MERGE_KEY, "x_attr_5")


def _merge_values(responses: DataFrame, values: DataFrame) -> DataFrame:
    return _join_within_waves(
        responses,
        values,
        partial(merge_update, source=values, key=MERGE_KEY, known_unique=True),
    )


def _join_within_waves(
    responses: DataFrame, source: DataFrame, join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``join_fn`` to the responses that may match the source, then union the result with the rest."""
    candidates, unmatched = _split_by_waves(responses, source)
    return (
        join_fn(candidates)
        if unmatched is None
        else join_fn(candidates).unionByName(unmatched, allowMissingColumns=True)
    )


def _split_by_waves(
    responses: DataFrame, source: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split responses into join candidates and rows that cannot match the source.

    A weekly source covers few of the table's campaign waves. When the source is too large to broadcast but its
    distinct wave keys are not, only responses in those waves need to be shuffled. Otherwise, skip the split and
    return ``(responses, None)``.
    """
    if not fits_broadcast(source):
        waves = materialize(source.select(*WAVE_KEY).distinct())
        if fits_broadcast(waves):
            return lookup(responses, waves, WAVE_KEY, "left_semi"), lookup(
                responses, waves, WAVE_KEY, "left_anti"
            )
    return responses, None
