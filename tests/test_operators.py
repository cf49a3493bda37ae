"""Tests for the generic operators against plain Spark or Python references without skew handling."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignmart.errors import DataError
from campaignmart.operators import ordering
from campaignmart.operators.components import find_connected_components
from campaignmart.operators.joins import skew_join, lookup
from campaignmart.operators.layout import conform_to_schema, matches_like_pattern
from campaignmart.operators.mutations import delete_where, merge_update, update_where
from campaignmart.operators.partitions import repartition_for_write
from campaignmart.operators.skew import fits_broadcast, hot_keys
from campaignmart.operators.temporal import (
    asof_join,
    forward_interval_join,
    trailing_count,
)
from campaignmart.sources.literals import create_literal_df
from tests.support.results import (
    assert_results_equal,
    to_multiset,
    column,
    physical_plan,
    to_tuples,
)
from tests.support.settings import spark_settings

START = datetime(2019, 1, 1)


@pytest.fixture
def skewed(spark):
    """Return 900 rows with some null keys and values. Two thirds share a hot key, and half of those are duplicates."""
    return spark.range(0, 900, numPartitions=12).selectExpr(
        "CASE WHEN id % 3 < 2 THEN 0 WHEN id % 7 > 0 THEN id % 40 END AS key",
        "CASE WHEN id % 3 = 0 THEN 50 WHEN id % 11 > 0 THEN id * 37 % 101 END AS value",
    )


def largest_task_share(df):
    partition_sizes = column(df.groupBy(F.spark_partition_id()).count(), "count")
    return partition_sizes[-1] / sum(partition_sizes)


def timeline(seed, num_rows):
    rng = random.Random(seed)
    timestamps = [None, *(START + timedelta(hours=6 * step) for step in range(40))]
    return [
        (rng.choice([1, 1, 1, 2, 3, None]), rng.choice(timestamps), row_id)
        for row_id in range(num_rows)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_across_key_types(spark, skewed, either_size, how):
    lookup_df = create_literal_df(
        spark, [(0, "a"), (0, "b"), (2, "c"), (None, "d")], "key int, label string"
    )
    assert_results_equal(
        lookup(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_null_safe_lookup_matches_null_keys(spark, skewed, either_size):
    lookup_df = create_literal_df(spark, [(None, "none")], "key bigint, label string")
    assert (
        lookup(skewed, lookup_df, ["key"], "inner", null_safe=True).count()
        == skewed.filter("key IS NULL").count()
        > 0
    )


def test_lookup_distributes_hot_key_across_tasks(spark, skewed, as_if_large):
    lookup_df = spark.range(40).selectExpr("id AS key", "id AS label")
    assert len(hot_keys(skewed, ["key"])) == 1
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 0.66
    assert largest_task_share(lookup(skewed, lookup_df, ["key"])) < 0.33


def test_repartition_for_write_splits_only_skewed_partitions(skewed, as_if_large):
    repartitioned_df = repartition_for_write(skewed, ["key"])
    with_task_df = repartitioned_df.withColumn("task", F.spark_partition_id())
    tasks_per_key = dict(
        to_tuples(with_task_df.groupBy("key").agg(F.count_distinct("task")))
    )
    assert tasks_per_key.pop(0) > 3 and set(tasks_per_key.values()) == {1}
    assert_results_equal(repartitioned_df, skewed)


def test_lookup_rejects_ambiguous_column_names(skewed):
    with pytest.raises(DataError, match="VALUE"):
        lookup(skewed, skewed.toDF("key", "VALUE"), ["key"])


def test_fits_broadcast_rejects_filtered_projection_of_large_table(spark, awkward):
    filtered_df = (
        awkward.table("responses").filter("product_name = 'TV'").select("response_id")
    )
    assert fits_broadcast(filtered_df)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        assert not fits_broadcast(filtered_df)


def test_skew_join_handles_hot_key_on_both_sides(skewed, as_if_large):
    right_df = skewed.toDF("key", "limit")
    condition = F.col("value") == F.col("limit") + 1
    assert_results_equal(
        skew_join(skewed, right_df, ["key"], condition),
        skewed.join(right_df, "key").filter(condition),
    )


@pytest.mark.parametrize("groups", [["key"], []])
def test_add_row_number_matches_window_function(skewed, either_size, groups):
    order_by = [F.desc_nulls_first("value"), "key"]
    expected_df = skewed.withColumn(
        "position", F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    )
    assert to_multiset(
        ordering.add_row_number(skewed, groups, order_by)
    ) == to_multiset(expected_df)


def test_global_row_number_distributes_duplicate_rows_across_tasks(skewed, as_if_large):
    assert largest_task_share(ordering.add_row_number(skewed, [], ["value"])) < 0.3


def test_results_are_deterministic_under_task_retries_and_row_reordering(
    spark, skewed, as_if_large
):
    def fail_once_and_reorder(batches):
        for batch in batches:
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() == 3
            ):
                yield batch.slice(0, 10)
                raise OSError("executor lost")
            yield batch.take(random.sample(range(len(batch)), len(batch)))

    def add_row_number_and_label(df):
        labels_df = spark.range(40).selectExpr("id AS key", "id AS label")
        return lookup(
            ordering.add_row_number(df, ["key"], ["value"]), labels_df, ["key"]
        )

    assert_results_equal(
        add_row_number_and_label(
            skewed.mapInArrow(fail_once_and_reorder, skewed.schema)
        ),
        add_row_number_and_label(skewed),
    )


def test_filter_row_range_is_consistent_with_and_without_top_k(skewed, monkeypatch):
    top_k_df = ordering.filter_row_range(skewed, 880, 2000, ["value", "key"])
    assert "TakeOrderedAndProject" in physical_plan(
        ordering.filter_row_range(skewed, 0, 10, ["value"])
    )
    monkeypatch.setattr(ordering, "MAX_TOP_K", 10)
    assert_results_equal(
        ordering.filter_row_range(skewed, 880, 2000, ["value", "key"]), top_k_df
    )
    assert column(top_k_df, "position") == list(range(881, 901))


def test_limit_per_group_and_filter_by_positions(spark, skewed, either_size):
    limits_df = create_literal_df(
        spark, [(0, 5), (None, 2), (2, 0), (5, 1000)], "key bigint, quota bigint"
    )
    limited_df = ordering.limit_per_group(skewed, ["key"], limits_df, ["value"])
    assert Counter(column(limited_df, "key")) == {
        0: 5,
        None: 2,
        5: skewed.filter("key = 5").count(),
    }
    positions_df = create_literal_df(
        spark, [(0,), (500,), (500,), (None,), (5000,)], "position bigint"
    )
    assert to_tuples(
        ordering.filter_by_positions(skewed, ["key"], ["value"], positions_df).drop(
            "value"
        )
    ) == [(0, 500)]


@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_join_matches_brute_force_search(spark, either_size, inclusive):
    facts, states = timeline(1, 150), timeline(2, 60)

    def get_latest_state(key, fact_ts):
        candidates = [
            (ts, row_id)
            for state_key, ts, row_id in states
            if None not in (key, fact_ts, ts) and state_key == key
        ]
        return max(
            [
                (ts, row_id)
                for ts, row_id in candidates
                if ts < fact_ts or (inclusive and ts == fact_ts)
            ],
            default=(None, None),
        )

    joined_df = asof_join(
        create_literal_df(spark, facts, "key int, at timestamp_ntz, fact int"),
        create_literal_df(spark, states, "key int, since timestamp_ntz, state int"),
        "key",
        F.col("at"),
        ["since", "state"],
        inclusive,
    )
    assert to_multiset(joined_df) == Counter(
        (key, ts, row_id, *get_latest_state(key, ts)) for key, ts, row_id in facts
    )


def test_forward_interval_join_includes_both_bounds(spark, either_size):
    left_rows = timeline(3, 80)
    right_rows = timeline(4, 80)
    interval = timedelta(hours=18)
    joined_df = forward_interval_join(
        create_literal_df(spark, left_rows, "key int, start timestamp_ntz, a int"),
        create_literal_df(spark, right_rows, "key int, finish timestamp_ntz, b int"),
        "key",
        "start",
        "finish",
        interval,
    )
    assert to_multiset(joined_df.select("a", "b")) == Counter(
        (a, b)
        for left_key, start, a in left_rows
        for right_key, finish, b in right_rows
        if None not in (left_key, start, finish)
        and left_key == right_key
        and start <= finish <= start + interval
    )


def test_trailing_count_excludes_rows_with_same_timestamp(spark, either_size):
    rows = [row for row in timeline(5, 200) if None not in row]
    lookback = timedelta(hours=24)
    counts_df = trailing_count(
        create_literal_df(spark, rows, "key int, at timestamp_ntz, id int"),
        "key",
        "at",
        lookback,
        "n",
    )
    assert dict(to_tuples(counts_df.select("id", "n"))) == {
        row_id: sum(
            other_key == key and ts - lookback <= other_ts < ts
            for other_key, other_ts, _ in rows
        )
        for key, ts, row_id in rows
    }


def test_connected_components_handles_long_chain_and_high_degree_link(spark):
    chain = [*range(100, 250), *random.Random(6).sample(range(250, 400), 150)]
    edges = [
        (node, f"{index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(node, "crowd") for node in range(1000, 1500)] + [
        (1, None),
        (2, None),
        (3, "own"),
        (3, "own"),
    ]
    components_df = find_connected_components(
        create_literal_df(spark, edges, "node bigint, link string"), "node", "link"
    )
    expected = {(100, 300): 300, (1000, 500): 500, (1, 1): 1, (2, 1): 1, (3, 1): 1}
    assert to_multiset(components_df.select("group_key", "group_size")) == expected


def test_merge_writes_nulls_and_ignores_unmatched_rows(spark):
    schema = "key int, value string"
    target_df = create_literal_df(
        spark, [(1, "old"), (1, "old"), (2, "old"), (3, "old"), (None, "old")], schema
    )
    source_df = create_literal_df(
        spark,
        [(1, "new"), (2, None), (4, "a"), (4, "b"), (None, "a"), (None, "b")],
        schema,
    )
    assert to_multiset(merge_update(target_df, source_df, ["key"])) == {
        (1, "new"): 2,
        (2, None): 1,
        (3, "old"): 1,
        (None, "old"): 1,
    }
    with pytest.raises(DataError, match="Several source rows"):
        merge_update(source_df, target_df, ["key"])


def test_update_and_delete_skip_rows_where_condition_is_null(spark):
    df = create_literal_df(spark, [(1, 10), (2, 20), (None, 30)], "a int, b int")
    swapped_df = update_where(df, F.col("a") == 1, {"a": F.col("b"), "b": F.col("a")})
    assert to_tuples(swapped_df) == [(10, 1), (2, 20), (None, 30)]
    assert to_tuples(delete_where(df, F.col("a") == 1)) == [(2, 20), (None, 30)]
    with pytest.raises(DataError, match="no column c"):
        update_where(df, F.lit(True), {"c": F.lit(0)})


def test_conform_to_schema_reorders_casts_and_adds_missing_columns(spark):
    schema = StructType.fromDDL("b bigint, missing date, a string")
    conformed_df = conform_to_schema(
        create_literal_df(spark, [(1, 2, 3)], "a int, B int, extra int"),
        schema,
        {"a": F.col("extra")},
    )
    assert_results_equal(
        conformed_df, create_literal_df(spark, [(2, None, "3")], schema)
    )


def test_like_pattern_treats_underscore_as_wildcard():
    names = ["HOUSEHOLD_ID", "paid", "ST_SCORE", "status", "ST", "ID_TYPE"]
    assert [
        name
        for name in names
        if not (matches_like_pattern(name, "%ID") or matches_like_pattern(name, "ST_%"))
    ] == names[-2:]
    assert [name for name in names if matches_like_pattern(name, r"ST\_%")] == [
        "ST_SCORE"
    ]


@pytest.mark.parametrize("count", [0, 1, 40, 2500, 4999, 6000])
def test_bottom_k_matches_full_sort(spark, monkeypatch, count):
    monkeypatch.setattr(ordering, "MAX_TOP_K", 100)
    df = spark.range(5000).selectExpr("CAST(id * 7919 % 3 AS double) AS value", "id")
    bottom_k_df = df.filter(
        ordering.bottom_k_condition(df, F.struct("value", "id"), count)
    )
    assert sorted(to_tuples(bottom_k_df)) == sorted(to_tuples(df))[:count]


def test_lookup_can_disable_broadcast(spark, skewed):
    lookup_df = spark.range(3).selectExpr(
        f"id AS {skewed.columns[0]}", "id AS looked_up"
    )
    broadcast_df, shuffled_df = (
        lookup(skewed, lookup_df, skewed.columns[:1], never_broadcast=disabled)
        for disabled in (False, True)
    )
    assert "Broadcast" in physical_plan(
        broadcast_df
    ) and "Broadcast" not in physical_plan(shuffled_df)
    assert_results_equal(shuffled_df, broadcast_df)
