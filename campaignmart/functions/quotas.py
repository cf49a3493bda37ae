"""Quota calculations. Decimals avoid floating-point error: with doubles, 7% of 100 rows rounds up to 8."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignmart.functions.text import as_column


def is_percent_rule(rule_key: Column | str) -> Column:
    """Return true if the rule key is odd. The rate is a percentage for odd keys and a multiplier for even keys."""
    return as_column(rule_key).bitwiseAND(1) == 1


def percent_quota(row_count: Column | str, rate: Column | str) -> Column:
    """Return ``rate`` percent of ``row_count``, rounded up."""
    return F.ceil(_multiply_by_rate(row_count, rate) * F.lit(Decimal("0.01"))).cast(
        "long"
    )


def ratio_quota(partner_quota: Column | str, rate: Column | str) -> Column:
    """Return ``rate`` times the partner rule's quota, rounded up."""
    return F.ceil(_multiply_by_rate(partner_quota, rate)).cast("long")


def _multiply_by_rate(count: Column | str, rate: Column | str) -> Column:
    """Return the exact product, treating a null count and a null or negative rate as 0."""
    return F.coalesce(count, F.lit(0)) * F.greatest(rate, F.lit(Decimal(0)))
