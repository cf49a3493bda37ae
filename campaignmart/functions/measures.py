"""Shared predicates and aggregates for campaign response metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignmart.domain import CONVERTED, LISTED_PRODUCTS, MERGE_KEY, NOT_CONVERTED
from campaignmart.functions.dates import week_end


def is_listed_product() -> Column:
    """Return true if the product exactly matches a listed product, or null if the product is null."""
    return F.col("product_name").isin(*LISTED_PRODUCTS)


def is_converted() -> Column:
    """Return true if the contact converted."""
    return F.col("conversion") == CONVERTED


def has_known_outcome() -> Column:
    """Return true if the contact's conversion outcome is known."""
    return F.col("conversion").isin(CONVERTED, NOT_CONVERTED)


def has_merge_key() -> Column:
    """Return true if all merge key columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in MERGE_KEY))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so that a negated filter keeps those rows."""
    return F.coalesce(condition, F.lit(False))


def launch_week_end() -> Column:
    """Return the Sunday ending a response's launch week, aliased as ``week_end``."""
    return week_end("execution_launch_dt").alias("week_end")


def contact_counts() -> list[Column]:
    """Return the ``contacts`` and ``conversions`` count aggregates."""
    return [
        F.count("*").alias("contacts"),
        F.count_if(is_converted()).alias("conversions"),
    ]


def sums(*column_names: str) -> list[Column]:
    """Return aggregates that sum partial counts, preserving the column names."""
    return [F.sum(name).alias(name) for name in column_names]
