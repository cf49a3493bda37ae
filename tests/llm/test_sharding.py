"""Test the balance, locality and determinism of k-d tree sharding."""

import zlib
from collections import Counter

import pytest

from campaignmart.llm.queries import shard_assignments
from campaignmart.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.results import assert_results_equal, to_multiset

GRID = [(n, f"{n:04}", n % 32, n // 32) for n in range(1024)]


def to_pandas(assignments_df):
    assignments_pdf = assignments_df.toArrow().to_pandas()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments_pdf.groupby("shard").slot
    )
    return assignments_pdf


def shard_imbalance(assignments_pdf):
    shard_sizes = assignments_pdf.groupby("shard")["size"].sum()
    return (shard_sizes / shard_sizes.mean() - 1).abs().max()


def test_splits_grid_into_quadrants_of_target_size(spark):
    assignments_df = assign_shards(
        documents(spark, GRID, "x int, y int"), ["x", "y"], target_bytes=256 * 5
    )
    assert to_multiset(assignments_df.select("doc_id", "shard")) == {
        (doc_id, 2 * (x // 16) + y // 16): 1 for doc_id, _, x, y in GRID
    }


def test_deep_tree_distributes_rows_evenly_across_shards(spark):
    assignments_df = assign_shards(
        documents(spark, GRID, "x int, y int"), ["x", "y"], shards=512
    )
    assert to_multiset(assignments_df.select("shard")) == {
        (shard,): 2 for shard in range(512)
    }


@pytest.mark.parametrize("shards", [3, 8])
def test_splits_skewed_duplicate_group_and_colocates_small_groups(
    spark, as_if_large, shards
):
    rows = [
        (n, random_text(n // 2, n // 2 % 40), "hot" if n % 3 else f"s{n % 7}")
        for n in range(80, 2400)
    ]
    rows += [(n, random_text(1, 20), "hot") for n in range(3000, 4200)]
    assignments_pdf = to_pandas(
        assign_shards(
            documents(spark, rows, "source string"), ["source"], shards=shards
        )
    )
    assert (
        set(assignments_pdf.shard) == set(range(shards))
        and shard_imbalance(assignments_pdf) < 0.06
    )
    assert (
        assignments_pdf[assignments_pdf.doc_id < 3000]
        .groupby("text_crc32")
        .shard.nunique()
        .max()
        == 1
    )


def test_edge_case_rows_are_written_to_unique_slots_independent_of_input_order(
    spark, tmp_path
):
    x_values = [None, float("nan"), float("inf"), -1.5, 0.0]
    rows = [
        (n, text, x_values[n % 5], None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, random_text(1, 50_000)])
    ]
    rows += [rows[4], (None, "no id", 1.0, None)]
    docs, reversed_docs = (
        with_conflicting_columns(
            documents(spark, input_rows, "x double, y int"),
            "size",
            "keys",
            "position",
            "row",
            "slot",
        )
        for input_rows in (rows, rows[::-1])
    )
    assignments_df = assign_shards(docs, ["x", "y"], shards=4)
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    assert to_multiset(assignments_df.drop("shard", "slot")) == Counter(
        (doc_id, len(text_bytes) + 1, zlib.crc32(text_bytes))
        for doc_id, text_bytes in encoded_docs
    )
    assert to_pandas(assignments_df).shard.between(0, 3).all()
    assert_results_equal(
        assign_shards(reversed_docs, ["x", "y"], shards=4), assignments_df
    )

    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.select("doc_id", "shard", "slot")) == to_multiset(
        assignments_df.select("doc_id", "shard", "slot")
    )
    assert to_multiset(written_df.select("doc_id", "text", "size")) == to_multiset(
        docs.select("doc_id", "text", "size")
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, [], "x int"), ["x"], shards=8).isEmpty()


def test_sample_corpus_produces_eight_balanced_shards(spark, large_dir):
    assignments_pdf = to_pandas(shard_assignments(spark, large_dir))
    assert (
        set(assignments_pdf.shard) == set(range(8))
        and shard_imbalance(assignments_pdf) < 0.02
    )
    assert assignments_pdf.groupby(["text_crc32", "size"]).shard.nunique().max() == 1
