"""Stratum assignment and quota calculation.

A stratum is the set of responses in one week that match one rule; strata may overlap. Rules come in pairs. The
odd-keyed rule samples a percentage of its stratum, normally the converters. The next even-keyed rule samples a
multiple of that quota from its own stratum, normally the matching non-converters.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignmart.errors import DataError
from campaignmart.functions.measures import is_converted, launch_week_end, sums
from campaignmart.functions.quotas import is_percent_rule, percent_quota, ratio_quota
from campaignmart.operators.joins import lookup, previous_key_value

STRATUM_KEY = ("week_end", "rule_key")
PLAN_COLUMNS = (*STRATUM_KEY, "product_name", "row_count", "size_rank", "quota")

# The response columns that a rule can filter on. A null in the rule matches any value.
RULE_CONDITION_COLUMNS = ("marketing_channel", "conversion", "x_attr_1")

_PRODUCT_WEEK = ("product_name", "week_end")


def with_launch_week(responses: DataFrame) -> DataFrame:
    """Filter to responses with a launch time and add ``week_end``."""
    return responses.filter(F.col("execution_launch_dt").isNotNull()).select(
        "*", launch_week_end()
    )


def match_rules(
    responses: DataFrame, rules: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to every rule it matches, adding the rule's ``rule_key`` and ``rate``."""
    join_condition = F.expr(
        " AND ".join(
            f"(_rule_{name} IS NULL OR _rule_{name} = {name})"
            for name in RULE_CONDITION_COLUMNS
        )
    )
    aliased_cols = (f"{name} AS _rule_{name}" for name in RULE_CONDITION_COLUMNS)
    rules = rules.selectExpr("product_name", "rule_key", "rate", *aliased_cols)
    matched = lookup(responses, rules, ["product_name"], how, where=join_condition)
    return matched.drop(*(f"_rule_{name}" for name in RULE_CONDITION_COLUMNS))


def match_rule_conditions(
    responses: DataFrame, conditions: Mapping[int, str]
) -> DataFrame:
    """Return each row once per SQL condition it satisfies, with that condition's ``rule_key``.

    All conditions are evaluated in one scan. An invalid condition raises a ``DataError`` with its rule key.
    """
    key_exprs = []
    for rule_key, condition in conditions.items():
        try:
            key_expr = F.when(F.expr(condition), F.lit(rule_key))
            responses.filter(condition).select(key_expr)
        except AnalysisException as error:
            raise DataError(
                f"Rule {rule_key} has an invalid condition: {error}"
            ) from error
        key_exprs.append(key_expr)
    tagged = responses.withColumn(
        "rule_key", F.explode(F.array(*key_exprs).cast("array<bigint>"))
    )
    return tagged.filter(F.col("rule_key").isNotNull())


@contextmanager
def naming_failed_rule(
    responses: DataFrame, conditions: Mapping[int, str]
) -> Iterator[None]:
    """On a Spark error, evaluate each condition separately and raise ``DataError`` with the rule key if one fails."""
    try:
        yield
    except (PySparkException, Py4JJavaError):
        for rule_key, condition in conditions.items():
            try:
                responses.agg(F.count_if(F.expr(condition))).collect()
            except PySparkException as error:
                raise DataError(
                    f"Rule {rule_key} cannot be evaluated on every response: {error}"
                ) from error
        raise


def get_rule_conditions(rules: DataFrame, products: Sequence[str]) -> dict[int, str]:
    """Return the products' rules as SQL conditions by rule key, for an analyst to refine."""
    predicates = (
        F.concat(F.lit(f"{name} = "), _quote_sql_literal(F.col(name)))
        for name in ("product_name", *RULE_CONDITION_COLUMNS)
    )
    product_rules = rules.filter(F.col("product_name").isin(*products))
    return dict(
        sorted(
            product_rules.select(
                "rule_key", F.concat_ws(" AND ", *predicates)
            ).collect()
        )
    )


def count_strata(weekly_responses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each non-empty stratum. Responses are pre-aggregated before the join to rules."""
    cell_counts = weekly_responses.groupBy(*_PRODUCT_WEEK, *RULE_CONDITION_COLUMNS).agg(
        F.count("*").alias("row_count")
    )
    return (
        match_rules(cell_counts, rules)
        .groupBy(*STRATUM_KEY, "product_name", "rate")
        .agg(*sums("row_count"))
    )


def size_rank() -> Column:
    """Return a stratum's rank by ascending size within its product and week."""
    return F.row_number().over(
        Window.partitionBy(*_PRODUCT_WEEK).orderBy("row_count", "rule_key")
    )


def paired_stratum_value(value: Column | str) -> Column:
    """Return ``value`` from the stratum at ``rule_key - 1`` in the same product and week, or 0 if there is none."""
    return F.coalesce(previous_key_value(value, "rule_key", _PRODUCT_WEEK), F.lit(0))


def plan_strata(counts: DataFrame) -> DataFrame:
    """Add each stratum's ``size_rank`` and ``quota``. An even rule's quota may exceed its stratum size."""
    return counts.withColumns(
        {"size_rank": size_rank(), "quota": _paired_quota("rate", "rate", "rate")}
    )


def with_legacy_quota(plan: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``legacy_quota``, computed as if each rate, in key order, overwrote all quotas with the same key parity.

    Odd rules use the product's last odd rate. Even rules use its last even rate, multiplied by the paired
    rule's quota at the time that even rate was applied.
    """
    key = F.col("rule_key")
    odd_key = F.when(is_percent_rule(key), key)
    even_key = F.when(~is_percent_rule(key), key)
    last_rates = (
        rules.withColumn(
            "last_even_key", F.max(even_key).over(Window.partitionBy("product_name"))
        )
        .groupBy("product_name")
        .agg(
            F.max_by("rate", odd_key).alias("odd_rate"),
            F.max_by("rate", even_key).alias("even_rate"),
            F.max_by("rate", F.when(key < F.col("last_even_key"), odd_key)).alias(
                "partner_rate"
            ),
        )
    )
    legacy_quota = _paired_quota("odd_rate", "even_rate", "partner_rate").alias(
        "legacy_quota"
    )
    return plan.join(last_rates, "product_name").select(*plan.columns, legacy_quota)


def compute_rule_coverage(responses: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each product's responses by the exact set of rules they match."""
    cell_counts = responses.groupBy("product_name", *RULE_CONDITION_COLUMNS).agg(
        F.count("*").alias("row_count"), F.count_if(is_converted()).alias("conversions")
    )
    keys = F.sort_array(F.collect_list("rule_key"))
    return (
        match_rules(cell_counts, rules, "left")
        .groupBy(*cell_counts.columns)
        .agg(
            F.array_join(keys.cast("array<string>"), ",").alias("rule_keys"),
            F.size(keys).alias("rule_count"),
        )
        .groupBy("product_name", "rule_keys", "rule_count")
        .agg(*sums("row_count", "conversions"))
    )


def _paired_quota(odd_rate: str, even_rate: str, partner_rate: str) -> Column:
    partner_quota = paired_stratum_value(percent_quota("row_count", partner_rate))
    odd_quota = percent_quota("row_count", odd_rate)
    return F.when(is_percent_rule("rule_key"), odd_quota).otherwise(
        ratio_quota(partner_quota, even_rate)
    )


def _quote_sql_literal(value: Column) -> Column:
    return F.concat(F.lit("'"), F.regexp_replace(value, r"['\\]", r"\\$0"), F.lit("'"))
