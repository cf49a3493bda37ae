"""Tests that streaming output is unaffected by micro-batch boundaries or by restarts after a failure."""

from collections import Counter
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from campaignmart.plans.sql import LISTED_PRODUCTS, WITH_TERMS
from campaignmart.sources.sinks import quarantine_table_name
from campaignmart.sources.store import Store
from campaignmart.streaming import consent, queries, responses, snapshots, sql
from campaignmart.streaming.runtime import StreamOptions
from tests.support.results import (
    assert_results_equal,
    to_multiset,
    column,
    run_sql,
    count_shuffles_with_column,
    to_tuples,
)
from tests.support.settings import Stopped, recorded_writes, stop_before_publishing
from tests.support.tables import add_file, call, make_response

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


def run_with_replay(start_stream, warehouse, store):
    """Fail the stream after its first batch is published but before Spark commits it, then restart and run to completion."""
    original_commit = Store._commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise Stopped

    with patch.object(Store, "_commit", commit_and_fail), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_stream(warehouse, store, ONE_FILE_PER_BATCH).awaitTermination()
    start_stream(
        warehouse, Store(store.spark, store.root), ONE_FILE_PER_BATCH
    ).awaitTermination()


@pytest.mark.parametrize(
    ("start", "table", "statement"),
    [
        pytest.param(start, table, statement, id=table)
        for start, table, statement in [
            (snapshots.start_tier_repair, snapshots.REPAIRED, sql.STREAM_TIER_REPAIR),
            (
                responses.start_enrichment,
                responses.ENRICHED_TABLE,
                sql.STREAM_RESPONSE_ENRICHMENT,
            ),
            (
                responses.start_stratum_counts,
                responses.PLAN_TABLE,
                sql.STREAM_STRATUM_COUNTS,
            ),
            (
                responses.start_weekly_conversion,
                responses.TOTALS_TABLE,
                sql.STREAM_WEEKLY_CONVERSION,
            ),
            (consent.start_consent_feed, consent.FEED_TABLE, sql.STREAM_CONSENT_FEED),
            (
                consent.start_consent_state,
                consent.STATE_TABLE.name,
                sql.STREAM_CONSENT_STATE,
            ),
            (
                consent.start_call_matching,
                consent.PAIRS_TABLE,
                sql.STREAM_CALL_CONSENT_MATCH,
            ),
        ]
    ],
)
def test_output_is_exactly_once_with_small_batches_and_replay(
    awkward, store, start, table, statement
):
    run_with_replay(start, awkward, store)
    expected = run_sql(awkward.folder, statement)
    assert store.mark(f"stream/{table}") == 2
    actual_df = (
        consent.STATE_TABLE.read(store)
        if table == consent.STATE_TABLE.name
        else store.read(table)
    )
    assert_results_equal(actual_df.select(expected.column_names), expected)


def test_stratified_sample_is_independent_of_batch_boundaries(
    spark, sample_dir, awkward, store
):
    run_with_replay(responses.start_stratum_sample, awkward, store)
    assert_results_equal(
        store.read(responses.SAMPLE_TABLE).drop("place"),
        queries.stream_stratum_sample(spark, awkward.folder),
    )

    sample = to_multiset(queries.stream_stratum_sample(spark, sample_dir))
    eligible_sql = "SELECT DISTINCT week_end, rule_key, response_id FROM matches WHERE week_end IS NOT NULL AND NOT excluded"
    eligible_rows = to_multiset(run_sql(sample_dir, WITH_TERMS + eligible_sql))
    stratum_sizes = Counter(row[:2] for row in eligible_rows)
    assert sample <= eligible_rows and max(stratum_sizes.values()) > 100
    assert Counter(row[:2] for row in sample) == {
        stratum: min(size, 100) for stratum, size in stratum_sizes.items()
    }


def test_later_batches_evict_rows_from_full_sample(spark, awkward, store, tmp_path):
    single_batch_store = Store(spark, str(tmp_path / "at_once"))
    responses.start_stratum_sample(
        awkward, single_batch_store, size=3
    ).awaitTermination()
    responses.start_stratum_sample(
        awkward, store, ONE_FILE_PER_BATCH, size=3
    ).awaitTermination()
    assert_results_equal(
        store.read(responses.SAMPLE_TABLE),
        single_batch_store.read(responses.SAMPLE_TABLE),
    )


def test_retry_of_unpublished_batch_writes_quarantined_rows(awkward, store):
    with stop_before_publishing(responses.ENRICHED_TABLE), pytest.raises(
        StreamingQueryException
    ):
        responses.start_enrichment(awkward, store).awaitTermination()
    responses.start_enrichment(awkward, store).awaitTermination()
    is_valid = f"product_name IN {LISTED_PRODUCTS} AND execution_launch_dt IS NOT NULL"
    expected = run_sql(
        awkward.folder,
        f"SELECT DISTINCT * FROM responses WHERE ({is_valid}) IS NOT TRUE",
    )
    assert_results_equal(
        store.read(quarantine_table_name(responses.ENRICHED_TABLE)), expected
    )


def test_enrichment_shuffles_and_writes_full_response_rows_once(
    build_warehouse, store, as_if_large
):
    rows = [make_response(n, billing_account_key=n if n % 2 else 0) for n in range(100)]
    accounts = [{"bill_accnt_key": key, "segment": f"S{key}"} for key in range(50)]
    warehouse = build_warehouse(responses=rows + rows[:10], account_features=accounts)
    with recorded_writes() as writes:
        responses.start_enrichment(warehouse, store).awaitTermination()
    shuffles = {
        folder.split("/")[-2]: count_shuffles_with_column(plan, "offer_description")
        for folder, plan in writes.items()
    }
    assert +Counter(shuffles) == {
        responses.ENRICHED_TABLE: 1,
        quarantine_table_name(responses.ENRICHED_TABLE): 1,
    }
    expected = run_sql(warehouse.folder, sql.STREAM_RESPONSE_ENRICHMENT)
    assert_results_equal(
        store.read(responses.ENRICHED_TABLE).select(expected.column_names), expected
    )


def test_enrichment_deduplicates_within_and_across_batches(
    build_warehouse, store, as_if_large
):
    rows = [
        make_response(1),
        make_response(2, product_name="Unlisted"),
        make_response(3, billing_account_key=None),
    ]
    warehouse = build_warehouse(responses=rows * 2 + rows[:1] * 50)
    responses.start_enrichment(warehouse, store).awaitTermination()
    add_file(
        warehouse.folder,
        "responses",
        [*rows, make_response(4, billing_account_key=1)] * 2,
    )
    responses.start_enrichment(warehouse, store).awaitTermination()
    assert column(store.read(responses.ENRICHED_TABLE), "response_id") == [1, 3, 4]
    assert column(
        store.read(quarantine_table_name(responses.ENRICHED_TABLE)), "response_id"
    ) == [2]


def test_call_matching_joins_across_weeks_in_either_arrival_order(
    build_warehouse, store
):
    sunday = datetime(2019, 2, 3, 23)
    contacts = [
        make_response(n, marketing_channel="CALL", execution_launch_dt=sunday)
        for n in (1, 2)
    ]
    calls = [
        call(n, billing_account_key=n, call_dt=sunday + timedelta(hours=72))
        for n in (1, 2)
    ]
    warehouse = build_warehouse(responses=contacts[:1], consent_responses=calls[1:])
    consent.start_call_matching(warehouse, store).awaitTermination()
    assert store.read(consent.PAIRS_TABLE).isEmpty()
    add_file(warehouse.folder, "responses", contacts)
    add_file(warehouse.folder, "consent_responses", calls)
    consent.start_call_matching(warehouse, store).awaitTermination()
    assert sorted(
        to_tuples(store.read(consent.PAIRS_TABLE).select("response_id", "call_id"))
    ) == [(1, 1), (2, 2)]


def test_stream_with_trigger_interval_ingests_new_files(build_warehouse, store):
    warehouse = build_warehouse(consent_responses=[call(1)])
    query = consent.start_consent_feed(
        warehouse, store, StreamOptions(interval="200 milliseconds")
    )
    try:
        query.processAllAvailable()
        add_file(warehouse.folder, "consent_responses", [call(1), call(2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert column(store.read(consent.FEED_TABLE), "call_id") == [1, 2]
