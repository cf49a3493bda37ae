"""Entry points that run the responses table maintenance jobs against a warehouse directory."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.domain import LISTED_PRODUCTS, MERGE_KEY, NOT_CONVERTED
from campaignmart.functions.dates import timestamp_ntz_literal
from campaignmart.operators.joins import flag_existing_keys
from campaignmart.operators.layout import union_all
from campaignmart.plans.responses import current, maintenance
from campaignmart.plans.responses.table import RESPONSES_TABLE, read_responses
from campaignmart.sources import sinks
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse

RESPONSES_BY_PRODUCT_TABLE = "responses_by_product"


def list_partitioned_write(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Write responses partitioned by the 13 listed products, quarantine the rest, and return counts per product."""
    store = Store.fresh(spark)
    responses = Warehouse(spark, data_dir).table(RESPONSES_TABLE)
    sinks.list_partitioned_write(
        store,
        RESPONSES_BY_PRODUCT_TABLE,
        responses,
        "product_name",
        LISTED_PRODUCTS,
        strict,
    )
    all_partitions = create_literal_df(
        spark, [(product,) for product in LISTED_PRODUCTS], "product_name string"
    )
    accepted = union_all(
        [store.read(RESPONSES_BY_PRODUCT_TABLE), all_partitions]
    ).withColumn("accepted", F.lit(True))
    quarantined = store.read(
        sinks.quarantine_table_name(RESPONSES_BY_PRODUCT_TABLE)
    ).withColumn("accepted", F.lit(False))
    return (
        accepted.unionByName(quarantined)
        .groupBy("product_name", "accepted")
        .agg(
            F.count("response_id").alias("row_count"),
            F.min("execution_launch_dt").alias("first_launch"),
            F.max("execution_launch_dt").alias("last_launch"),
        )
    )


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspelled product names and return all stored rows with an ``updated`` flag."""
    store = Store.fresh(spark)
    sinks.copy_if_absent(store, Warehouse(spark, data_dir), RESPONSES_TABLE)
    misspelled = read_responses(store).filter(
        maintenance.corrected_product().isNotNull()
    )
    maintenance.correct_product_names(store)
    stored = read_responses(store).select("response_id", "product_name")
    return flag_existing_keys(stored, misspelled, ["response_id"], "updated")


def delete_where(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2019, 1, 14)
) -> DataFrame:
    """Delete non-converting responses launched before ``cutoff`` and return the remaining rows."""
    store = Store.fresh(spark)
    sinks.copy_if_absent(store, Warehouse(spark, data_dir), RESPONSES_TABLE)
    is_expired = (F.col("conversion") == NOT_CONVERTED) & (
        F.col("execution_launch_dt") < timestamp_ntz_literal(cutoff)
    )
    maintenance.delete_responses(store, is_expired)
    return read_responses(store).select(
        "response_id", "product_name", "execution_launch_dt", "conversion"
    )


def insert_if_absent(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2019, 2, 4)
) -> DataFrame:
    """Load responses received before ``cutoff``, then append the remaining responses that have a new merge key."""
    store = Store.fresh(spark)
    responses = Warehouse(spark, data_dir).table(RESPONSES_TABLE)
    initial_load = maintenance.insert_new_responses(
        store, responses.filter(_received_between(None, cutoff))
    )
    appended = maintenance.insert_new_responses(
        store, responses.filter(_received_between(cutoff, None))
    )
    stored = initial_load.withColumn("inserted", F.lit(False)).union(
        appended.withColumn("inserted", F.lit(True))
    )
    return stored.select("response_id", *MERGE_KEY, "inserted")


def response_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2019, 1, 28), datetime(2019, 2, 4)),
) -> DataFrame:
    """Upsert responses in batches split by arrival time at ``cutoffs`` and return each contact's current row."""
    store = Store.fresh(spark)
    responses = Warehouse(spark, data_dir).table(RESPONSES_TABLE)
    for start, end in pairwise([None, *cutoffs, None]):
        current.upsert_responses(
            store, f"{start} to {end}", responses.filter(_received_between(start, end))
        )
    current_responses = current.CURRENT_RESPONSES_TABLE.read(store)
    return current_responses.select(
        *MERGE_KEY, "response_id", "received_dt", "conversion", "x_attr_5", "versions"
    )


def _received_between(start: datetime | None, end: datetime | None) -> Column:
    """Return a predicate for ``start <= received_dt < end``. Pass ``None`` to leave either side unbounded."""
    after_start = (
        F.col("received_dt") >= timestamp_ntz_literal(start) if start else F.lit(True)
    )
    before_end = (
        F.col("received_dt") < timestamp_ntz_literal(end) if end else F.lit(True)
    )
    return after_start & before_end
