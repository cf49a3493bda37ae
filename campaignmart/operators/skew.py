"""Table size estimation, hot key detection and salting, used by operators to plan their execution."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fraction of rows sampled to detect hot keys. The estimate only affects how work is distributed across tasks,
# never the results.
SAMPLE_FRACTION = 0.01

# Inputs up to this size are too small to be worth balancing.
SMALL_INPUT_BYTES = 1 << 20

# Keys with fewer rows than this are not worth salting, regardless of their share of the input.
MIN_HOT_ROWS = 25_000

# Salt buckets per task's worth of a hot key's rows, so that the buckets spread evenly across tasks.
PIECES_PER_TASK = 4

# Input file bytes per task. Rows are about 25 times larger in memory, so the default is small. Above 200 tasks,
# however, Spark sorts and spills shuffle output, so tasks grow to MAX_TASK_BYTES before more are added.
TASK_BYTES, MAX_TASK_BYTES = 4 << 20, 24 << 20
MAX_UNSORTED_TASKS, MAX_TASKS = 200, 100_000

# Name of the column that holds a row's salt bucket.
PIECE = "_piece"


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of all files and local relations that the DataFrame is computed from."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether both the total input size and Spark's output estimate are within the broadcast threshold.

    Filters, aggregations and projections are not assumed to reduce the size, as no reduction is guaranteed.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return max(estimated_bytes, input_bytes(rows)) <= threshold


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame, *join_tables: DataFrame) -> int:
    """Estimate the number of tasks needed for each partition of ``rows`` and ``join_tables`` to fit in memory.

    Adaptive execution cannot ensure this: it uses compressed sizes and never exceeds the shuffle partition count.
    """
    spark = rows.sparkSession
    size = sum(map(input_bytes, (rows, *join_tables)))
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    if size >= unknown_size:
        return shuffle_partitions(rows)
    if size <= SMALL_INPUT_BYTES:
        return 1
    tasks_by_size = max(
        min(math.ceil(size / TASK_BYTES), MAX_UNSORTED_TASKS),
        math.ceil(size / MAX_TASK_BYTES),
    )
    return min(
        max(
            tasks_by_size,
            min(spark.sparkContext.defaultParallelism, shuffle_partitions(rows)),
        ),
        MAX_TASKS,
    )


def coalesce_scan(rows: DataFrame) -> DataFrame:
    """Coalesce a scan's splits, without a shuffle, into just enough tasks to keep the cluster busy.

    Each task of a sketch or a top-k sends a sizeable partial result to a single final task. Coalescing keeps the
    number of partial results from growing with the table.
    """
    return rows.coalesce(
        max(
            shuffle_partitions(rows),
            2 * rows.sparkSession.sparkContext.defaultParallelism,
        )
    )


def fingerprint(key: Sequence[Column | str]) -> Column:
    """Hash the key columns, including nulls, to a 64-bit integer. A collision only causes unnecessary salting."""
    return F.xxhash64(*key)


def hot_keys(
    rows: DataFrame, key: Sequence[str], tasks: int | None = None
) -> dict[int, int]:
    """Detect keys that would overload a shuffle task, and map each key's hash to its number of salt buckets.

    A hot key has more rows than the per-task average, so there are fewer hot keys than ``tasks``, which defaults to
    the shuffle partition count. Bucket counts are powers of two to limit the number of distinct counts.
    """
    if input_bytes(rows) <= SMALL_INPUT_BYTES:
        return {}
    tasks = tasks or shuffle_partitions(rows)
    sample = rows.select(fingerprint(key).alias("key")).sample(SAMPLE_FRACTION, seed=0)
    frequent_keys = (
        sample.rollup("key")
        .count()
        .filter(F.col("count") > MIN_HOT_ROWS * SAMPLE_FRACTION)
    )
    counts = dict(frequent_keys.orderBy(F.desc("count")).limit(tasks + 1).collect())
    rows_per_task = counts.pop(None, 0) / tasks
    return {
        key_hash: PIECES_PER_TASK * 2 ** math.ceil(math.log2(count / rows_per_task))
        for key_hash, count in counts.items()
        if count > rows_per_task
    }


def salt_bucket_count(hot: Mapping[int, int], key: Sequence[Column | str]) -> Column:
    """Return the number of salt buckets for a row's key: the count from :func:`hot_keys`, or 1 if it is not hot."""
    bucket_count = F.lit(1)
    for count in sorted(set(hot.values())):
        key_hashes = [
            key_hash for key_hash, num_buckets in hot.items() if num_buckets == count
        ]
        bucket_count = F.when(fingerprint(key).isin(key_hashes), count).otherwise(
            bucket_count
        )
    return bucket_count


@dataclass(frozen=True)
class SaltedPartitioner:
    """Partitions rows by ``key`` into ``tasks`` partitions, salting the ``hot`` keys."""

    key: Sequence[str]
    tasks: int
    hot: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str], *join_tables: DataFrame) -> Self:
        """Create a partitioner sized for ``rows`` and the tables that will be joined to it."""
        tasks = estimate_task_count(rows, *join_tables)
        return cls(key, tasks, hot_keys(rows, key, tasks))

    def distinct(self, rows: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Deduplicate rows and add the ``PIECE`` salt. Grouping or joining by key and salt needs no further shuffle.

        The salt is derived from ``id_cols``, so duplicates land in the same partition. Duplicates that would
        overload a task are first reduced map-side.
        """
        if self.hot and (hot_ids := hot_keys(rows, id_cols, self.tasks)):
            is_hot_id = fingerprint(id_cols).isin(list(hot_ids))
            rows = rows.filter(~is_hot_id).union(rows.filter(is_hot_id).distinct())
        salted = rows.withColumn(
            PIECE,
            F.pmod(fingerprint(id_cols), salt_bucket_count(self.hot, self.key)).cast(
                "int"
            ),
        )
        return salted.repartition(self.tasks, *self.key, PIECE).distinct()
