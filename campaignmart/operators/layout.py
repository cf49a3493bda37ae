"""Schema utilities: conforming to a schema, matching column names, unioning differing schemas and unpivoting."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LIKE_WILDCARDS = {"%": ".*", "_": "."}


def conform_to_schema(
    df: DataFrame, schema: StructType, values: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select and cast columns to match the names, order and types of ``schema`` exactly.

    Each column is taken from ``values``, falling back to the input column of the same name (case-insensitive),
    and then to null.
    """
    df = df.withColumns(dict(values)) if values else df
    input_cols = {name.lower() for name in df.columns}
    sources = (
        f"`{name}`" if name.lower() in input_cols else "NULL" for name in schema.names
    )
    return df.selectExpr(
        *(
            f"CAST({source} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for source, field in zip(sources, schema, strict=True)
        )
    )


def matches_like_pattern(name: str, pattern: str) -> bool:
    """Match a column name against a SQL LIKE pattern, ignoring case. A backslash escapes a wildcard."""
    tokens = re.findall(r"\\.|.", pattern, re.DOTALL)
    regex = "".join(
        _LIKE_WILDCARDS.get(token) or re.escape(token[-1]) for token in tokens
    )
    return re.fullmatch(regex, name, re.IGNORECASE | re.DOTALL) is not None


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot(
    df: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot each row into one row per named expression. All expressions must have the same type."""
    pairs = (
        F.struct(F.lit(label).alias(name_col), column.alias(value_col))
        for label, column in values.items()
    )
    return df.select(*id_cols, F.inline(F.array(*pairs)))
