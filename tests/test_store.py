"""Tests that publishing is atomic and only deletes files written by the current run."""

import re
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from campaignmart.errors import ConcurrentWriteError, DataError, MissingTableError
from campaignmart.operators import partitions
from campaignmart.sources import incremental, sinks
from campaignmart.sources.audit import MAX_MESSAGE_LENGTH, AuditedRun, read_audit
from campaignmart.sources.files import FileSystemClient
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.scratch import (
    ScratchSpace,
    materialize,
    get_checkpoint_folder,
)
from campaignmart.sources.store import FILE, Store
from tests.support.results import (
    assert_results_equal,
    to_multiset,
    column,
    physical_plan,
    to_tuples,
)
from tests.support.tables import RUN_TIME


@pytest.fixture
def table(spark):
    return lambda *rows: create_literal_df(spark, rows, "part string, value int")


@pytest.fixture
def parted(store, table):
    """Return a store containing table ``t`` with partitions a, b and c."""
    with store.publish() as txn:
        txn.replace("t", table(("a", 1), ("b", 2), ("c", 3)), ["part"])
    return store


def list_data_files(store):
    return set(Path(store.root).rglob("*.parquet"))


def test_truncate_reload_can_read_from_target_table(spark, parted):
    sinks.truncate_reload(
        parted, "t", parted.read("t").withColumn("value", F.col("value") * 10.0)
    )
    reopened_store = Store(spark, parted.root)
    assert column(reopened_store.read("t"), "value") == [10, 20, 30]
    assert reopened_store.read("t").dtypes == [("part", "string"), ("value", "int")]
    assert reopened_store.partition_columns("t") == ["part"]


def test_failed_write_rolls_back_transaction_and_cleans_up_files(spark, parted, table):
    files_before = list_data_files(parted)
    with pytest.raises(SparkRuntimeException, match="broken"), parted.publish() as txn:
        txn.replace("t", table(("a", 9)))
        txn.replace(
            "u",
            spark.range(3).select(F.raise_error("broken").cast("int").alias("value")),
        )
        txn.mark("done", 1)
    assert column(parted.read("t"), "value") == [1, 2, 3]
    assert (parted.has("u"), parted.mark("done"), list_data_files(parted)) == (
        False,
        None,
        files_before,
    )


def test_replace_partitions_clears_listed_partitions_without_rows_and_preserves_others(
    parted, table
):
    untouched_file = (
        parted.read("t").filter("part = 'c'").select("_metadata.file_path").first()
    )
    with parted.publish() as txn:
        txn.replace_partitions("t", table(("a", 7)), ["part"], ["a", "b"])
    assert to_multiset(parted.read("t")) == {("a", 7): 1, ("c", 3): 1}
    assert (
        parted.read("t").filter("part = 'c'").select("_metadata.file_path").first()
        == untouched_file
    )
    assert [Path(folder).name for folder in parted.retired_folders("t")] == [
        "part=a",
        "part=b",
    ]


def test_arbitrary_string_partition_values_round_trip(store, table):
    values = [None, "", " ", "Family Sim", "007", "a/b=c", "50%", "x:*?[1]{2}", "néant"]
    df = table(*((value, 1) for value in values))
    for _ in range(2):
        with store.publish() as txn:
            txn.replace_partitions("t", df, ["part"], values)
    assert_results_equal(store.read("t"), df)


def test_partition_column_filter_prunes_partitions(parted):
    assert re.search(
        r"PartitionFilters: \[.*part",
        physical_plan(parted.read("t").filter("part = 'a'")),
    )


def test_empty_partitioned_table_preserves_schema(store, table):
    with pytest.raises(MissingTableError):
        store.read("t")
    sinks.list_partitioned_write(store, "t", table((None, 1), ("z", 2)), "part", ["a"])
    assert_results_equal(store.read("t"), table())
    assert column(store.read("t_quarantine"), "part") == [None, "z"]


@pytest.mark.parametrize("unlisted", [None, "z"])
def test_strict_list_partitioned_write_aborts_on_unlisted_value(
    parted, table, unlisted
):
    with pytest.raises(DataError, match=repr(unlisted)):
        sinks.list_partitioned_write(
            parted, "t", table(("a", 5), (unlisted, 6)), "part", ["a"], strict=True
        )
    assert column(parted.read("t"), "value") == [1, 2, 3]


def test_insert_select_resolves_columns_by_name_or_column_list(spark, parted):
    sinks.insert_select(
        parted,
        "t",
        create_literal_df(
            spark, [("4", "x", "d")], "value string, other string, part string"
        ),
    )
    sinks.insert_select(
        parted,
        "t",
        create_literal_df(spark, [(5,)], "anything bigint"),
        columns=["value"],
    )
    assert to_multiset(parted.read("t").filter("value > 3")) == {
        ("d", 4): 1,
        (None, 5): 1,
    }
    with pytest.raises(DataError, match="no column other"):
        sinks.insert_select(parted, "t", spark.range(1), columns=["other"])


def test_append_allows_new_columns_but_rejects_type_or_partitioning_changes(
    parted, table
):
    with parted.publish() as txn:
        txn.append("t", table(("a", 4)).withColumn("note", F.lit("new")), ["part"])
    assert column(parted.read("t"), "note") == [None, None, None, "new"]
    with pytest.raises(DataError, match="value:int"), parted.publish() as txn:
        txn.append("t", table().withColumn("value", F.lit("text")), ["part"])
    with pytest.raises(DataError, match="partitioned by"), parted.publish() as txn:
        txn.append("t", table())


def test_concurrent_writes_to_same_table_reject_later_commit(spark, parted, table):
    concurrent_store = Store(spark, parted.root)
    with parted.publish() as txn:
        txn.replace("u", table(("a", 1)))
        sinks.create_table_as(concurrent_store, "v", table(("a", 2)))
    assert concurrent_store.has("u") and parted.has("v")
    with pytest.raises(ConcurrentWriteError), parted.publish() as txn:
        txn.append("t", table(("a", 8)), ["part"])
        sinks.insert_select(concurrent_store, "t", table(("a", 9)))
    assert column(parted.read("t"), "value") == [1, 2, 3, 9]


def test_threads_sharing_a_store_do_not_lose_commits(spark, store):
    def publish_marker(i):
        with store.publish() as txn:
            txn.mark(f"mark {i}", i)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(publish_marker, range(24)))
    assert [Store(spark, store.root).mark(f"mark {i}") for i in range(24)] == list(
        range(24)
    )


def test_copied_store_is_independent_of_original(spark, parted, tmp_path):
    copied_store = Store(
        spark, f"file:{shutil.copytree(parted.root, tmp_path / 'a copy')}/"
    )
    assert column(copied_store.read("t"), "value") == [1, 2, 3]
    assert set(copied_store.read("t").inputFiles()).isdisjoint(
        parted.read("t").inputFiles()
    )
    assert copied_store.retired_folders("t") == []


def test_drop_partitions_deletes_only_files_from_same_run(spark, parted):
    next_run_store = Store(spark, parted.root)
    for store, value in ((parted, "a"), (next_run_store, "b")):
        with store.publish() as txn:
            txn.drop_partitions("t", [value])
    assert column(parted.read("t"), "part") == ["c"]
    assert {file.parent.name for file in list_data_files(parted)} == {
        "part=b",
        "part=c",
    }
    assert [Path(folder).name for folder in next_run_store.retired_folders("t")] == [
        "part=b"
    ]


def test_file_system_client_removes_only_owned_paths(spark, tmp_path):
    fs = FileSystemClient(spark, str(tmp_path))
    owned_folder = fs.new_folder(str(tmp_path), "own-")
    for folder in (owned_folder, f"{owned_folder}-lookalike"):
        Path(folder).mkdir()
    assert not any(
        map(
            fs.remove_if_own,
            [str(tmp_path), f"{owned_folder}-lookalike", f"{owned_folder}/.."],
        )
    )
    assert fs.remove_if_own(owned_folder)
    assert [str(path) for path in tmp_path.iterdir()] == [f"{owned_folder}-lookalike"]


def test_compaction_preserves_rows_and_reduces_file_count(parted, table):
    sinks.insert_select(parted, "t", table(("a", 4), ("a", 5), ("b", 6)))
    before_df = parted.read("t")
    sinks.compact(parted, "t", ["b"])
    assert all(
        "part=b" in file
        for file in set(before_df.inputFiles()) ^ set(parted.read("t").inputFiles())
    )
    sinks.compact(parted, "t")
    assert_results_equal(parted.read("t"), before_df)
    assert len(parted.read("t").inputFiles()) == 3 < len(before_df.inputFiles())


@pytest.mark.parametrize("prunable_weeks", [partitions.MAX_PARTITIONS, 1])
def test_deduplicates_across_batches_including_null_timestamps(
    spark, store, monkeypatch, prunable_weeks
):
    monkeypatch.setattr(partitions, "MAX_PARTITIONS", prunable_weeks)
    monday = datetime(2019, 1, 7)
    later = datetime(2019, 3, 1)
    batches = [
        [(1, monday), (1, monday), (2, None)],
        [(3, later)],
        [(1, monday), (2, None), (4, None), (5, monday)],
    ]
    new_ids_per_batch = []
    for rows in batches:
        with store.publish() as txn:
            batch_df = create_literal_df(spark, rows, "id bigint, at timestamp_ntz")
            new_ids_per_batch.append(
                column(
                    incremental.deduplicate_incremental(
                        txn, "seen", batch_df, "id", "at"
                    ),
                    "id",
                )
            )
    assert new_ids_per_batch == [[1, 2], [3], [4, 5]]


def test_upsert_writes_only_batch_rows_until_compaction_threshold(
    spark, store, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_CHANGE_FOLDERS", 2)
    latest_table = incremental.LatestRecordTable("t", ["key"], ["day"])
    latest_day_by_key = {}

    def upsert_and_count_written_rows(step, day):
        files_before = list_data_files(store)
        keys = range(0, 40_000, step)
        latest_day_by_key.update(
            {key: max(day, latest_day_by_key.get(key, 0)) for key in keys}
        )
        with store.publish() as txn:
            latest_table.upsert(
                txn,
                spark.range(0, 40_000, step).selectExpr("id AS key", f"{day} AS day"),
            )
        assert sorted(to_tuples(latest_table.read(store))) == sorted(
            latest_day_by_key.items()
        )
        return spark.read.parquet(
            *map(str, list_data_files(store) - files_before)
        ).count()

    batches = [(1, 5), (400, 6), (200, 1), (400, 7), (1, 2), (400, 8), (400, 9)]
    assert [upsert_and_count_written_rows(*batch) for batch in batches] == [
        40_000,
        100,
        200,
        200,
        40_000,
        40_000,
        100,
    ]


def test_read_scans_only_requested_partitions(parted):
    assert [
        Path(file).parent.name for file in parted.read("t", ["b", "z"]).inputFiles()
    ] == ["part=b"]
    assert parted.read("t", []).isEmpty()


def test_linked_files_support_special_characters_and_partition_folders(
    spark, store, table, tmp_path
):
    folder = str(tmp_path / "odd [name] {x} 50%")
    table(("a", 1), ("b", 2)).write.partitionBy("part").parquet(folder)
    with store.publish() as txn:
        assert txn.import_files("t", folder, table().schema, link=True) == 2
    files = column(store.read_located("t").filter("part = 'a'"), FILE)
    with store.publish() as txn:
        txn.replace_files(
            "t", store.read_files("t", files).withColumn("value", F.lit(7)), files
        )
    assert to_multiset(store.read("t")) == {("a", 7): 1, ("b", 2): 1}
    with pytest.raises(DataError, match="no longer holds"):
        store.read_files("t", files)


def test_failed_step_is_audited_with_truncated_message_and_reraises(store):
    for _ in range(2):
        with pytest.raises(RuntimeError), AuditedRun(store, "job", RUN_TIME).step(
            "load", "t"
        ) as audit:
            audit.number_of_records = 5
            raise RuntimeError("line\n" * 1000)
    rows = sorted(
        to_tuples(
            read_audit(store).select(
                "attempt", "status", "number_of_records", F.length("message")
            )
        )
    )
    assert rows == [(attempt, "FAILED", None, MAX_MESSAGE_LENGTH) for attempt in (1, 2)]


def test_scratch_tables_are_written_to_checkpoint_folder(spark):
    folder = get_checkpoint_folder(spark).removeprefix("file:")
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_table_is_deleted_when_transaction_ends(spark, store):
    with store.publish() as txn:
        scratch_df = txn.materialize(spark.range(3))
        txn.replace("t", scratch_df)
    assert column(store.read("t"), "id") == [0, 1, 2]
    assert not any(map(store.files.exists, scratch_df.inputFiles()))


def test_scratch_space_retains_only_latest_iteration(spark, store):
    initial_df = materialize(spark.range(3))
    with ScratchSpace(spark) as scratch:
        first_df = scratch.advance(initial_df, initial_df.selectExpr("id + 1 AS id"))
        second_df = scratch.advance(first_df, first_df.selectExpr("id + 1 AS id"))
        assert column(second_df, "id") == [2, 3, 4] and not any(
            map(store.files.exists, first_df.inputFiles())
        )
    assert initial_df.count() == 3 and not any(
        map(store.files.exists, second_df.inputFiles())
    )


def test_cluster_requires_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
