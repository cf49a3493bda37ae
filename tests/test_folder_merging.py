"""Tests for compacting small folders in tables that receive frequent appends."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from campaignmart.sources import sinks
from campaignmart.streaming import consent
from campaignmart.streaming.runtime import StreamOptions
from tests.support.results import to_multiset, column
from tests.support.settings import stop_before_publishing
from tests.support.tables import add_file, call

FREQUENT_COMPACTION = StreamOptions(files_per_batch=1, batches_per_merge=3)


def append(store, row_count, *partition_exprs):
    df = store.spark.range(row_count, numPartitions=1).selectExpr("xxhash64(id) AS n")
    with store.publish() as publication:
        publication.append(
            "log",
            df.selectExpr("n", f"explode(array({', '.join(partition_exprs)})) AS part"),
            ["part"],
        )
    return set(publication.written("log").inputFiles())


def test_compaction_merges_small_folders_per_partition_and_skips_larger_folder(store):
    untouched_files = append(store, 5000, "'a'") | append(store, 1, "'alone'")
    for _ in range(3):
        append(store, 2, "'a'", "''", "NULL")
    rows_before = to_multiset(store.read("log"))
    sinks.compact_small_folders(store, "log")
    files_after = set(store.read("log").inputFiles())
    assert (
        to_multiset(store.read("log")) == rows_before
        and store.folder_count("log") == 5
        and untouched_files < files_after
    )
    sinks.compact_small_folders(store, "log")
    assert set(store.read("log").inputFiles()) == files_after


def test_compaction_skips_folders_above_size_threshold(store, monkeypatch):
    monkeypatch.setattr(sinks, "LARGE_FOLDER_BYTES", 1)
    for _ in range(3):
        append(store, 2, "'a'")
    sinks.compact_small_folders(store, "log")
    assert store.folder_count("log") == 3


def test_stream_compacts_feed_and_dedup_tables_and_recovers_from_interrupted_compaction(
    build_warehouse, store
):
    calls = [call(n, call_dt=datetime(2019, 2, 1)) for n in range(6)]
    warehouse = build_warehouse(consent_responses=calls[:1])
    for call_count in range(2, 7):
        add_file(warehouse.folder, "consent_responses", calls[:call_count])
    with stop_before_publishing(consent.FEED_TABLE, after=3), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        consent.start_consent_feed(
            warehouse, store, FREQUENT_COMPACTION
        ).awaitTermination()
    assert (
        store.folder_count(f"{consent.FEED_TABLE}_seen"),
        store.folder_count(consent.FEED_TABLE),
    ) == (1, 3)
    consent.start_consent_feed(warehouse, store, FREQUENT_COMPACTION).awaitTermination()
    assert (
        column(store.read(consent.FEED_TABLE), "call_id") == list(range(6))
        and store.folder_count(consent.FEED_TABLE) == 1
    )
