"""Helpers that make Spark evaluate an expensive expression only once per row."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Used directly in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    A generator unpacks the struct, so the optimizer cannot inline its expression into downstream filters.
    """
    return df.drop(*field_names).select("*", F.inline(F.array(struct)))
