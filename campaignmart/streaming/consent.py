"""Streaming jobs for the consent feed, per-contact consent state and marketing-to-consent call matching."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from campaignmart.domain import ACCOUNT
from campaignmart.functions.dates import week_number
from campaignmart.operators.layout import union_all
from campaignmart.operators.partitions import collect_pruning_values
from campaignmart.operators.temporal import forward_interval_join
from campaignmart.plans.consent.extract import CALL_ORDER, extract_feed, has_consent
from campaignmart.plans.weeks import ONE_WEEK
from campaignmart.sources import schemas
from campaignmart.sources.incremental import LatestRecordTable, deduplicate_incremental
from campaignmart.sources.store import Transaction, Store
from campaignmart.sources.warehouse import Warehouse
from campaignmart.streaming.runtime import (
    AVAILABLE_NOW,
    StreamOptions,
    publish_batches,
    read_table_stream,
)

FEED_TABLE = "live_consent_feed"
STATE_TABLE = LatestRecordTable("live_consent_state", ["contact_key"], CALL_ORDER)
PAIRS_TABLE = "live_call_consent_pairs"

_FEED_SCHEMA = StructType([schemas.CONSENT_RESPONSES["call_id"], *schemas.FEED])
_CONTACT_COLUMNS = ("response_id", "execution_launch_dt", ACCOUNT, "campaign_id")
_CALL_COLUMNS = ("call_id", "call_dt", ACCOUNT, "call_consent_outcome_cd")


def start_consent_feed(
    warehouse: Warehouse, store: Store, pace: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Append deduplicated calls that grant consent to ``live_consent_feed``, using the feed schema plus ``call_id``."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_calls = deduplicate_incremental(
            txn, f"{FEED_TABLE}_seen", batch_df, "call_id", "call_dt"
        )
        txn.append(FEED_TABLE, extract_feed(new_calls, datetime.now(), _FEED_SCHEMA))

    consented_calls = read_table_stream(warehouse, "consent_responses", pace).filter(
        has_consent()
    )
    return publish_batches(consented_calls, store, FEED_TABLE, process_batch, pace)


def start_consent_state(
    warehouse: Warehouse, store: Store, pace: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each contact's latest call into ``live_consent_state``. Late-arriving older calls are ignored."""
    calls = read_table_stream(warehouse, "consent_responses", pace).filter(
        F.col("contact_key").isNotNull()
    )
    return publish_batches(calls, store, STATE_TABLE.name, STATE_TABLE.upsert, pace)


def start_call_matching(
    warehouse: Warehouse,
    store: Store,
    pace: StreamOptions = AVAILABLE_NOW,
    within: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """Join marketing calls to consent calls on the same account up to ``within`` later, and append the pairs.

    Either call may arrive first; the pair is emitted in the micro-batch that delivers the second.
    """
    max_week_offset = math.ceil(within / ONE_WEEK)
    launch_week = week_number("execution_launch_dt")
    call_week = week_number("call_dt")

    def match_calls(contacts: DataFrame, calls: DataFrame) -> DataFrame:
        joined = forward_interval_join(
            contacts, calls, ACCOUNT, "execution_launch_dt", "call_dt", within
        )
        return joined.select(
            "response_id", "call_id", ACCOUNT, "campaign_id", "call_consent_outcome_cd"
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        contacts = _get_new_matchable_rows(
            txn, f"{PAIRS_TABLE}_contacts", batch_df, _CONTACT_COLUMNS
        )
        calls = _get_new_matchable_rows(
            txn, f"{PAIRS_TABLE}_calls", batch_df, _CALL_COLUMNS
        )
        pairs = [match_calls(contacts, calls)]
        if store.has(PAIRS_TABLE):
            call_partitions = collect_pruning_values(
                contacts,
                F.explode(F.sequence(launch_week, launch_week + max_week_offset)),
            )
            contact_partitions = collect_pruning_values(
                calls, F.explode(F.sequence(call_week - max_week_offset, call_week))
            )
            pairs.append(
                match_calls(
                    contacts,
                    store.read(f"{PAIRS_TABLE}_calls", partitions=call_partitions),
                )
            )
            pairs.append(
                match_calls(
                    store.read(
                        f"{PAIRS_TABLE}_contacts", partitions=contact_partitions
                    ),
                    calls,
                )
            )
        txn.append(PAIRS_TABLE, union_all(pairs))

    marketing_calls = read_table_stream(warehouse, "responses", pace).filter(
        F.col("marketing_channel") == "CALL"
    )
    consent_calls = read_table_stream(warehouse, "consent_responses", pace)
    all_calls = union_all(
        [
            marketing_calls.select(*_CONTACT_COLUMNS),
            consent_calls.select(*_CALL_COLUMNS),
        ]
    )
    return publish_batches(all_calls, store, PAIRS_TABLE, process_batch, pace)


def _get_new_matchable_rows(
    txn: Transaction, state_table: str, batch_df: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Return unseen, matchable rows for one side of the join. ``columns`` must start with its ID and timestamp."""
    id_col, time_col, *other_cols = columns
    matchable_df = batch_df.select(*columns).dropna(subset=[id_col, time_col, ACCOUNT])
    return deduplicate_incremental(
        txn,
        state_table,
        matchable_df,
        id_col,
        time_col,
        remember=[time_col, *other_cols],
    )
