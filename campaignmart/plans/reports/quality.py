"""Data quality reports: control totals, and parsing and profiling of the free-form attribute slots."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT, ATTRIBUTE_SLOTS, FEATURE_ACCOUNT
from campaignmart.functions.dates import parse_short_date
from campaignmart.functions.measures import is_listed_product
from campaignmart.functions.promotions import allowance_gb
from campaignmart.functions.text import empty_to_null, is_missing
from campaignmart.operators.layout import union_all
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.warehouse import Warehouse

# Maps each large table to the key column used for load reconciliation.
CONTROL_KEYS = {
    "responses": ACCOUNT,
    "weekly_snapshots": ACCOUNT,
    "exclusions": ACCOUNT,
    "account_features": FEATURE_ACCOUNT,
    "feature_archive": FEATURE_ACCOUNT,
    "consent_responses": "contact_key",
    "feed_history": "contact_key",
}


def compute_control_totals(
    warehouse: Warehouse, table_keys: Mapping[str, str] = CONTROL_KEYS
) -> DataFrame:
    """Compute each table's row count and the null count, distinct count, min, max and exact sum of its key."""
    # A placeholder row with a null key and weight 0 ensures that counts default to 0, even for an empty table.
    placeholders = create_literal_df(
        warehouse.spark,
        [(name, 0) for name in table_keys],
        "table_name string, weight int",
    )
    key_dfs = (
        warehouse.table(name).select(
            F.lit(name).alias("table_name"),
            F.lit(1).alias("weight"),
            F.col(key).alias("key"),
        )
        for name, key in table_keys.items()
    )
    key_counts = (
        union_all([placeholders, *key_dfs])
        .groupBy("table_name", "key")
        .agg(F.sum("weight").alias("rows"))
    )
    return key_counts.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.isnull("key"), F.col("rows"))).alias("null_keys"),
        F.count("key").alias("distinct_keys"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
        F.sum(F.col("key").cast("decimal(38,0)") * F.col("rows")).alias("key_sum"),
    )


def parse_attributes(responses: DataFrame) -> DataFrame:
    """Parse each response's contract end as a date and offered allowance as a number. Invalid values become null."""
    date_text = F.trim("x_attr_3")
    status = (
        F.when(is_missing(date_text), "MISSING")
        .when(F.isnull("contract_end"), "INVALID")
        .otherwise("OK")
    )
    parsed = responses.withColumn("contract_end", parse_short_date(date_text)).select(
        "response_id",
        status.alias("date_status"),
        "contract_end",
        F.datediff("contract_end", F.to_date("execution_launch_dt")).alias(
            "days_to_end"
        ),
        allowance_gb("x_attr_4").alias("allowance_gb"),
    )
    return parsed.distinct()


def profile_attribute_slots(responses: DataFrame) -> DataFrame:
    """Compute the non-empty count, distinct count, max length and most frequent value per listed product and slot."""
    contacts = (
        responses.filter(is_listed_product())
        .select("response_id", "product_name", *ATTRIBUTE_SLOTS)
        .distinct()
    )
    value_counts = (
        contacts.select(
            "product_name",
            F.posexplode(F.array(*ATTRIBUTE_SLOTS)).alias("index", "text"),
        )
        .groupBy(
            "product_name",
            (F.col("index") + 1).alias("slot"),
            empty_to_null("text").alias("value"),
        )
        .count()
    )
    non_null_count = F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)
    return value_counts.groupBy("product_name", "slot").agg(
        F.sum(non_null_count).alias("filled_rows"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        F.min(F.struct(-non_null_count, "value"))["value"].alias("top_value"),
    )
