"""As-of joins, interval joins and trailing aggregates that avoid a per-key cross join."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.functions.dates import timestamp_ntz_literal, seconds_between
from campaignmart.operators.joins import skew_join
from campaignmart.operators.ordering import running_max, running_sum

_EPOCH = datetime(1970, 1, 1)


def epoch_seconds(time_col: str) -> Column:
    """Convert a local timestamp to exact seconds since the epoch, which can be negated to reverse the time order."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), time_col)


def asof_join(
    facts: DataFrame,
    states: DataFrame,
    key: str,
    fact_time: Column,
    recency: Sequence[str],
    inclusive: bool = True,
) -> DataFrame:
    """Join each fact to its key's latest state as of ``fact_time``, with nulls if no state exists yet.

    ``recency`` lists the state's time column followed by any tie-breakers. A state at exactly the fact's time
    matches only if ``inclusive``. Null keys and times never match. Facts and states are unioned into one timeline
    per key, and the latest state is forward-filled.
    """
    state_cols = [name for name in states.columns if name != key]
    struct_cols = [*recency, *(name for name in state_cols if name not in recency)]
    state_events = states.dropna(subset=[key, recency[0]]).select(
        key,
        F.col(recency[0]).alias("_time"),
        F.lit(-1 if inclusive else 1).alias("_turn"),
        F.struct(*struct_cols).alias("_state"),
    )
    fact_events = facts.withColumns({"_time": fact_time, "_turn": F.lit(0)})
    timeline = fact_events.unionByName(state_events, allowMissingColumns=True)
    forward_filled = running_max(
        timeline, [key], ["_time", "_turn"], "_state", "_latest"
    )
    return forward_filled.filter(F.col("_turn") == 0).select(
        *facts.columns, *(F.col("_latest")[name].alias(name) for name in state_cols)
    )


def forward_interval_join(
    earlier: DataFrame,
    later: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Join rows on ``key`` where ``end_col`` is between ``start_col`` and ``start_col + max_gap``, inclusive.

    Timestamps are assigned to buckets at least ``max_gap`` wide, and the bucket becomes part of the join key. Each
    row is therefore compared only with rows in the same bucket and the next.
    """
    bucket_seconds = int(max_gap.total_seconds()) + 1

    def bucket(time_col: str) -> Column:
        return F.floor(epoch_seconds(time_col) / bucket_seconds).cast("long")

    starts = earlier.dropna(subset=[key, start_col]).withColumn(
        "_block", bucket(start_col)
    )
    ends = later.dropna(subset=[key, end_col]).withColumn(
        "_block", F.explode(F.array(bucket(end_col) - 1, bucket(end_col)))
    )
    in_interval = F.col(end_col).between(
        F.col(start_col), F.col(start_col) + F.lit(max_gap)
    )
    return skew_join(starts, ends, [key, "_block"], in_interval).drop("_block")


def trailing_count(
    df: DataFrame, key: str, time_col: str, lookback: timedelta, name: str
) -> DataFrame:
    """Add the count of rows with the same key that strictly precede each row by at most ``lookback``.

    Each row increments a running sum just after its timestamp and decrements it ``lookback`` later. The cost is
    linear, regardless of how many rows fall in a window.
    """

    def make_event(time: Column, delta: int) -> Column:
        return F.struct(
            time.alias("_time"),
            F.lit(delta != 0).alias("_is_change"),
            F.lit(delta).alias("_change"),
        )

    ts = F.col(time_col)
    events = df.select(
        "*",
        F.inline(
            F.array(make_event(ts, 0), make_event(ts, 1), make_event(ts + lookback, -1))
        ),
    )
    summed = running_sum(events, [key], ["_time", "_is_change"], "_change", name)
    return summed.filter(~F.col("_is_change")).select(*df.columns, name)


def trailing_sum(
    df: DataFrame,
    key: str,
    seconds: Column,
    lookback: timedelta,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the per-key sum of ``value`` over the ``lookback`` window ending at each row's time, including both bounds.

    As in :func:`trailing_count`, each value is added to a running sum and later subtracted, so it must be an integer
    or a decimal. Null values count as 0.
    """

    def make_event(time: Column, tie_breaker: int, delta: Column) -> Column:
        return F.struct(
            time.alias("_time"),
            F.lit(tie_breaker).alias("_turn"),
            delta.alias("_change"),
        )

    expiry = seconds + F.lit(lookback).cast("decimal(20,6)")
    row_events = F.array(
        make_event(seconds, -1, value),
        make_event(seconds, 0, F.lit(0)),
        make_event(expiry, 1, -value),
    )
    events = df.select("*", F.inline(row_events)).filter(F.col("_change").isNotNull())
    summed = running_sum(events, [key], ["_time", "_turn"], "_change", name)
    return summed.filter(F.col("_turn") == 0).select(*df.columns, name)
