"""Equi-joins that broadcast only tables known to be small, and salt hot keys otherwise."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignmart.errors import DataError
from campaignmart.operators.skew import (
    PIECE,
    SaltedPartitioner,
    fits_broadcast,
    hot_keys,
    salt_bucket_count,
)

_FILTERING_JOINS = ("left_semi", "left_anti")


def lookup(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    null_safe: bool = False,
    hot: Mapping[int, int] | None = None,
    never_broadcast: bool = False,
    spread: SaltedPartitioner | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``where`` is an additional join condition, so
    a left join keeps fact rows that fail it. Null keys never match unless ``null_safe`` is set. The result has
    the columns of ``facts`` followed by those of ``other``; a non-key column name on both sides is an error.

    Pass ``hot`` to save a scan when the :func:`hot_keys` of ``facts`` are already known, or known to be empty.
    Use ``never_broadcast`` when file size does not bound the table's in-memory size, as with repetitive text.
    Pass ``spread`` if it has already partitioned ``facts`` by ``on``, so that only ``other`` is shuffled.
    """
    if how not in ("left", "inner", *_FILTERING_JOINS):
        raise ValueError(f"A lookup cannot be a {how} join")
    if how not in _FILTERING_JOINS:
        _reject_shared_names(facts, other, on)
    other, other_key, condition = _key_match(other, on, null_safe)
    if never_broadcast:
        other = other.hint("merge")
    if not never_broadcast and fits_broadcast(other):
        other = F.broadcast(other)
    elif spread:
        _, other, salt_condition = _salt_hot_keys(
            facts, on, other, other_key, spread.hot, PIECE
        )
        condition &= salt_condition
    elif hot := hot_keys(facts, on) if hot is None else hot:
        facts, other, salt_condition = _salt_hot_keys(
            facts, on, other, other_key, hot, PIECE
        )
        condition &= salt_condition
    joined = facts.join(other, condition if where is None else condition & where, how)
    return joined.drop(*other_key, PIECE, f"{PIECE}_copy")


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], where: Column
) -> DataFrame:
    """Inner-join two large tables, salting hot keys on either or both sides."""
    _reject_shared_names(left, right, on)
    right, right_key, condition = _key_match(right, on, null_safe=False)
    hot_left = hot_keys(left, on)
    hot_right = hot_keys(right, right_key)
    if hot_left:
        left, right, salt_condition = _salt_hot_keys(
            left, on, right, right_key, hot_left, "_row"
        )
        condition &= salt_condition
    if hot_right:
        right, left, salt_condition = _salt_hot_keys(
            right, right_key, left, on, hot_right, "_column"
        )
        condition &= salt_condition
    return left.join(right, condition & where).drop(
        *right_key, "_row", "_row_copy", "_column", "_column_copy"
    )


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Rows with a null in their key are always kept."""
    return lookup(df, _distinct_keys(existing, key), key, "left_anti")


def flag_existing_keys(
    df: DataFrame, existing: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in ``existing``."""
    flagged_keys = _distinct_keys(existing, key).withColumn(flag_col, F.lit(True))
    return lookup(df, flagged_keys, key).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def previous_key_value(
    value: Column | str, key: str, partition_by: Sequence[str]
) -> Column:
    """Return ``value`` from the row whose integer key is exactly one lower, or null if the group has no such row.

    Uses a window, so it is intended for inherently small groups, such as a product's rules.
    """
    window = Window.partitionBy(*partition_by).orderBy(key)
    return F.when(F.lag(key).over(window) + 1 == F.col(key), F.lag(value).over(window))


def _distinct_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys. If they fit in a broadcast, deduplicate them in one task to avoid a shuffle."""
    keys = df.select(*key)
    return (keys.coalesce(1) if fits_broadcast(keys) else keys).distinct()


def _reject_shared_names(left: DataFrame, right: DataFrame, on: Sequence[str]) -> None:
    left_cols = {name.lower() for name in left.columns}
    if shared_cols := [
        name for name in right.columns if name.lower() in left_cols and name not in on
    ]:
        raise DataError(
            f"Both sides of the join have a column {', '.join(shared_cols)}"
        )


def _key_match(
    other: DataFrame, on: Sequence[str], null_safe: bool
) -> tuple[DataFrame, list[str], Column]:
    """Rename the join keys of ``other``, and return the DataFrame, the new key names and the equi-join condition."""
    renames = {name: f"_their_{name}" for name in on}
    operator = "<=>" if null_safe else "="
    condition = F.expr(
        " AND ".join(
            f"`{left}` {operator} `{right}`" for left, right in renames.items()
        )
    )
    return other.withColumnsRenamed(renames), list(renames.values()), condition


def _salt_hot_keys(
    skewed: DataFrame,
    key: Sequence[str],
    other: DataFrame,
    other_key: Sequence[str],
    hot: Mapping[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame, Column]:
    """Salt the hot keys of ``skewed``, and replicate the matching rows of ``other`` once per salt bucket.

    The salt is derived from the input partition ID. This splits even identical rows and, unlike ``rand``, assigns
    a row to the same bucket when a task is retried.
    """
    # Equal keys hash to the same value only if their types also match.
    typed_key = [
        F.col(name).try_cast(field.dataType)
        for name, field in zip(other_key, skewed.select(*key).schema, strict=True)
    ]
    all_salts = F.explode(F.sequence(F.lit(0), salt_bucket_count(hot, typed_key) - 1))
    return (
        skewed.withColumn(
            salt_col, F.spark_partition_id() % salt_bucket_count(hot, key)
        ),
        other.withColumn(f"{salt_col}_copy", all_salts),
        F.col(salt_col) == F.col(f"{salt_col}_copy"),
    )
