"""Row numbers, running aggregates and top-k selection within groups of any size.

A window processes each group in a single task, so it is used only for groups that are not skewed. Hot groups and
globally ordered tables are range-partitioned into evenly sized slices instead: each slice is processed
independently, then adjusted by an offset aggregated from the preceding slices.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from campaignmart.functions.randomness import uniform
from campaignmart.operators.joins import lookup
from campaignmart.operators.skew import (
    fingerprint,
    hot_keys,
    coalesce_scan,
    input_bytes,
    shuffle_partitions,
)
from campaignmart.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Maximum number of rows to select with Spark's top-k, which merges its results in a single task.
MAX_TOP_K = 10_000

# Range partitioning uses MIN_SLICES slices plus one per SLICE_BYTES of input, capped at the shuffle partition count.
MIN_SLICES = 8
SLICE_BYTES = 1 << 20

_SLICE = "_slice"
_INDEX = "_index"
_CARRY = "_carry"


def add_row_number(
    df: DataFrame, group_by: Sequence[str], order: SortOrder, name: str = "position"
) -> DataFrame:
    """Number each group's rows from 1, without gaps. Tied rows get consecutive numbers."""

    def apply_window(unskewed: DataFrame) -> DataFrame:
        position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
        return unskewed.withColumn(name, position.cast("long"))

    def apply_sliced(sliced: DataFrame) -> DataFrame:
        slice_stats = sliced.groupBy(_SLICE, *group_by).agg(
            F.count("*").alias("_rows"), F.min(_INDEX).alias(_INDEX)
        )
        preceding_count = F.coalesce(
            F.sum("_rows").over(_preceding_slices_window(group_by)), F.lit(0)
        )
        offsets = slice_stats.withColumn(_CARRY, preceding_count - F.col(_INDEX) + 1)
        return _join_slice_offsets(sliced, offsets, group_by).withColumn(
            name, F.col(_INDEX) + F.col(_CARRY)
        )

    return _dispatch_by_group_size(df, group_by, order, apply_window, apply_sliced)


def running_sum(
    df: DataFrame, group_by: Sequence[str], order: SortOrder, value_col: str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row."""
    return _running_aggregate(
        df,
        group_by,
        order,
        value_col,
        name,
        F.sum,
        lambda a, b: F.coalesce(a + b, a, b),
    )


def running_max(
    df: DataFrame, group_by: Sequence[str], order: SortOrder, value_col: str, name: str
) -> DataFrame:
    """Add the cumulative maximum of ``value_col`` within each group, including the current row."""
    return _running_aggregate(df, group_by, order, value_col, name, F.max, F.greatest)


def limit_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    limits: DataFrame,
    order: SortOrder,
    coarse_order: Column | None = None,
) -> DataFrame:
    """Keep the first rows of each group, up to its ``quota`` in ``limits``, and add their ``position``.

    ``coarse_order`` must be non-decreasing in the sort order. If it is given, ``limits`` must also provide each
    group's ``last_needed`` value, and rows beyond that value are filtered out before sorting.
    """
    quotas = limits.filter(F.col("quota") > 0).select(
        *group_by, F.struct(limits.drop(*group_by).columns).alias("_cap")
    )
    prefilter = (
        None if coarse_order is None else coarse_order <= F.col("_cap.last_needed")
    )
    candidates = lookup(df, quotas, group_by, "inner", where=prefilter, null_safe=True)
    numbered = add_row_number(
        candidates.withColumn("_cap", F.col("_cap.quota")), group_by, order
    )
    return numbered.filter(F.col("position") <= F.col("_cap")).drop("_cap")


def filter_by_positions(
    df: DataFrame, group_by: Sequence[str], order: SortOrder, positions: DataFrame
) -> DataFrame:
    """Return the rows whose ``position`` within their group is listed in ``positions``.

    Each position occurs once per group, so a large group cannot skew the join.
    """
    numbered = add_row_number(df, group_by, order)
    return numbered.join(
        positions.select("position").distinct(), "position", "left_semi"
    ).select(*numbered.columns)


def filter_row_range(df: DataFrame, low: int, high: int, order: SortOrder) -> DataFrame:
    """Return the rows with ``low < position <= high`` in the global sort order."""
    if high <= MAX_TOP_K:
        position = F.row_number().over(Window.orderBy(*order)).cast("long")
        numbered = (
            coalesce_scan(df)
            .orderBy(*order)
            .limit(max(high, 0))
            .withColumn("position", position)
        )
    else:
        numbered = add_row_number(df, [], order)
    return numbered.filter(F.col("position").between(low + 1, high))


def bottom_k_condition(df: DataFrame, key: Column, k: int) -> Column:
    """Build a predicate matching the ``k`` rows with the lowest ``key``, which must be a unique struct of numbers.

    Avoids a full sort or shuffle: a bounded sample brackets the k-th key, a count verifies the bounds, and this
    repeats until a top-k can finish the search (Floyd and Rivest, "Expected Time Bounds for Selection", 1975).
    """
    if k <= 0:
        return F.lit(False)
    candidates, sort_key = df.select(key.alias("key")), F.col("key")
    size, seed = candidates.count(), 0
    if size <= k:
        return F.lit(True)

    def to_literal(row: Row) -> Column:
        return F.struct(*map(F.lit, row.key)).cast(candidates.schema["key"].dataType)

    while k > MAX_TOP_K:
        seed += 1
        if not (
            sample := sorted(
                candidates.filter(uniform(seed, sort_key) < MAX_TOP_K / size).collect()
            )
        ):
            continue
        rank = k * len(sample) // size
        margin = 2 * math.isqrt(len(sample))
        low = to_literal(sample[max(rank - margin, 0)])
        high = to_literal(sample[min(rank + margin, len(sample) - 1)])
        predicates = [sort_key < low, sort_key.between(low, high), sort_key > high]
        for predicate, size in zip(
            predicates,
            candidates.agg(*map(F.count_if, predicates)).first(),
            strict=True,
        ):
            if k <= size:
                candidates = candidates.filter(predicate)
                break
            k -= size
    return key <= to_literal(
        coalesce_scan(candidates)
        .orderBy(sort_key)
        .limit(k)
        .agg(F.max(sort_key).alias("key"))
        .first()
    )


def get_latest_row(df: DataFrame, time_col: str, tie_breakers: SortOrder) -> DataFrame:
    """Return the single row with the latest non-null ``time_col``."""
    return (
        df.filter(F.col(time_col).isNotNull())
        .orderBy(F.desc(time_col), *tie_breakers)
        .limit(1)
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], recency: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the latest row for each key, ordered by the ``recency`` columns with nulls treated as oldest.

    ``aggs`` are additional per-key aggregates; one named after an existing column replaces that column.
    This runs as an aggregation, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in (*key, *recency, *aggs)]
    latest = df.groupBy(*key).agg(
        F.max(F.struct(*recency, *value_cols)).alias("_latest"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return latest.select(*key, "_latest.*", *aggs).select(
        *dict.fromkeys([*df.columns, *aggs])
    )


def _running_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order: SortOrder,
    value_col: str,
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    def accumulate(*partition_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order)
        return aggregate(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def apply_window(unskewed: DataFrame) -> DataFrame:
        return unskewed.withColumn(name, accumulate(*group_by))

    def apply_sliced(sliced: DataFrame) -> DataFrame:
        totals = sliced.groupBy(_SLICE, *group_by).agg(
            aggregate(value_col).alias("_total")
        )
        offsets = totals.withColumn(
            _CARRY, aggregate("_total").over(_preceding_slices_window(group_by))
        )
        local = sliced.repartitionById(_estimate_slice_count(df), _SLICE).withColumn(
            name, accumulate(_SLICE, *group_by)
        )
        return _join_slice_offsets(local, offsets, group_by).withColumn(
            name, combine(F.col(_CARRY), F.col(name))
        )

    return _dispatch_by_group_size(df, group_by, order, apply_window, apply_sliced)


def _dispatch_by_group_size(
    df: DataFrame,
    group_by: Sequence[str],
    order: SortOrder,
    apply_window: Callable[[DataFrame], DataFrame],
    apply_sliced: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Process unskewed groups with ``apply_window``, and range-partition hot groups for ``apply_sliced``."""

    def slice_and_apply(skewed: DataFrame) -> DataFrame:
        return apply_sliced(_range_partition_rows(skewed, [*group_by, *order])).drop(
            _SLICE, _INDEX, _CARRY
        )

    if not group_by:
        return slice_and_apply(df)
    hot = hot_keys(df, group_by)
    if not hot:
        return apply_window(df)
    is_hot = fingerprint(group_by).isin(list(hot))
    return apply_window(df.filter(~is_hot)).unionByName(
        slice_and_apply(df.filter(is_hot))
    )


def _range_partition_rows(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort the rows, adding a slice ID and a consecutive index within each slice.

    The input partition ID breaks ties, so even identical rows spread across slices. The slice count is fixed,
    because adaptive execution sizes partitions by bytes and would coalesce such highly compressible slices. Spark
    resamples the range bounds for every action, so the result must be materialized before it is read twice.
    """
    with_partition_id = df.withColumn("_origin", F.spark_partition_id())
    partitioned = with_partition_id.repartitionByRange(
        _estimate_slice_count(df), *order, "_origin"
    )
    index_cols = {
        _SLICE: F.spark_partition_id(),
        _INDEX: F.monotonically_increasing_id(),
    }
    return materialize(
        partitioned.sortWithinPartitions(*order).withColumns(index_cols).drop("_origin")
    )


def _estimate_slice_count(df: DataFrame) -> int:
    return min(MIN_SLICES + input_bytes(df) // SLICE_BYTES, shuffle_partitions(df))


def _preceding_slices_window(group_by: Sequence[str]) -> WindowSpec:
    """Return a window over one summary row per preceding slice, bounded by the shuffle partition count."""
    return (
        Window.partitionBy(*group_by)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_slice_offsets(
    sliced: DataFrame, offsets: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Join each row to the offset for its slice and group.

    The broadcast is bounded: there is at most one offset per slice plus one per hot group, and neither count
    exceeds the number of shuffle partitions.
    """
    join_key = F.struct(_SLICE, *group_by)
    offsets = F.broadcast(offsets.select(join_key.alias("_place"), _CARRY))
    return sliced.join(offsets, join_key == F.col("_place")).drop("_place")
