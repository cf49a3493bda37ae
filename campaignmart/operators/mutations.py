"""UPDATE, DELETE, INSERT and MERGE as DataFrame transformations. Jobs publish the result as the new table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.errors import DataError
from campaignmart.functions.measures import holds
from campaignmart.operators.joins import lookup


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the condition is true, preserving their types. All expressions read the original row."""
    schema = df.schema
    if missing_cols := [name for name in assignments if name not in schema.names]:
        raise DataError(f"There is no column {', '.join(missing_cols)} to update")
    return df.withColumns(
        {
            name: F.when(condition, value.cast(schema[name].dataType)).otherwise(
                F.col(name)
            )
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~holds(condition))


def merge_update(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    *,
    known_unique: bool = False,
) -> DataFrame:
    """Overwrite target columns with source values, including nulls, where the keys match.

    No rows are inserted or deleted. Raises ``DataError`` if multiple source rows match one target row. Set
    ``known_unique`` to skip that check when the source is already deduplicated by key.
    """
    if not known_unique:
        duplicate_keys = (
            source.groupBy(*key).count().filter(F.col("count") > 1).select(*key)
        )
        if conflict := lookup(
            target.select(*key), duplicate_keys, key, "left_semi"
        ).first():
            raise DataError(
                f"Several source rows match the target key {conflict.asDict()}"
            )
        source = lookup(source, duplicate_keys, key, "left_anti")
    renames = {name: f"_new_{name}" for name in source.columns if name not in key}
    updates = source.withColumnsRenamed(renames).withColumn("_matched", F.lit(True))
    assignments = {name: F.col(new_name) for name, new_name in renames.items()}
    return update_where(
        lookup(target, updates, key), F.col("_matched"), assignments
    ).select(*target.columns)
