"""Run the weekly enrichment and sampling cycle, batching products to share scans of the data."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT, DEFAULT_SEED, FEATURE_ACCOUNT, LISTED_PRODUCTS
from campaignmart.plans.enrichment import weekly as enrichment
from campaignmart.plans.sampling import weekly as sampling
from campaignmart.plans.sampling.strata import get_rule_conditions
from campaignmart.plans.weeks import (
    ONE_WEEK,
    group_products_by_cursor,
    get_initial_cursor,
    get_stored_cursor,
)
from campaignmart.sources.literals import create_literal_df
from campaignmart.sources.store import Store
from campaignmart.sources.warehouse import Warehouse


def run_cycle(
    warehouse: Warehouse,
    store: Store,
    products: Sequence[str],
    run_time: datetime,
    seed: int = DEFAULT_SEED,
    stop_before_sampling: bool = False,
    *,
    n_weeks: int = 1,
    share_exclusions: bool = False,
    **options,
) -> None:
    """Enrich and then sample each of the next ``n_weeks`` weeks for every product.

    ``run_time`` identifies the cycle and advances by seven days for each subsequent week. Reruns are idempotent and
    do only pending work: a week is never merged twice and a cursor never advanced twice. ``stop_before_sampling``
    pauses the cycle after its next enrichment, so the snapshots can be inspected before the sample is drawn.

    ``options`` are passed to :func:`~campaignmart.plans.sampling.weekly.sample_week`. With ``share_exclusions``,
    products run sequentially in the order given.
    """
    run_sampling = partial(
        sampling.sample_week,
        warehouse,
        store,
        seed=seed,
        share_exclusions=share_exclusions,
        **options,
    )
    run_times = [run_time + week * ONE_WEEK for week in range(n_weeks)]
    for week, week_run_time in enumerate(run_times):
        completion_markers = {timestamp.isoformat() for timestamp in run_times[week:]}
        unsampled = [
            name
            for name in products
            if store.mark(f"{sampling.JOB}/{name}") not in completion_markers
        ]
        for cursor, group in group_products_by_cursor(
            warehouse, store, unsampled
        ).items():
            for batch in [[name] for name in group] if share_exclusions else [group]:
                if unenriched := [
                    name
                    for name in batch
                    if store.mark(f"{enrichment.JOB_NAME}/{name}") != str(cursor)
                ]:
                    enrichment.enrich_week(warehouse, store, unenriched, week_run_time)
                if not stop_before_sampling:
                    run_sampling(batch, week_run_time)
        if stop_before_sampling and unsampled:
            return


def cycle_report(store: Store, products: Sequence[str]) -> DataFrame:
    """Return the snapshot and sample row counts and the stored cursor for each product."""
    snapshot_counts_df = (
        store.read(enrichment.SNAPSHOT_TABLE)
        .groupBy("product_name")
        .agg(
            F.count("*").alias("enriched_rows"),
            F.count(FEATURE_ACCOUNT).alias("rows_with_features"),
        )
    )
    sample_counts_df = (
        store.read(sampling.SAMPLE_TABLE)
        .groupBy("product_name")
        .agg(F.count("*").alias("sample_rows"))
    )
    cursors = {product: get_stored_cursor(store, product) for product in products}
    return (
        create_literal_df(
            store.spark, cursors.items(), "product_name string, next_cursor date"
        )
        .join(snapshot_counts_df, "product_name", "left")
        .join(sample_counts_df, "product_name", "left")
        .select(*snapshot_counts_df.columns, "sample_rows", "next_cursor")
        .fillna(0)
    )


def weekly_cycle(
    spark: SparkSession, data_dir: str, products: Sequence[str] = LISTED_PRODUCTS
) -> DataFrame:
    """Pause a cycle after enrichment, resume it from persisted state only, and return the cycle report."""
    warehouse = Warehouse(spark, data_dir)
    store = Store.fresh(spark)
    run_time = datetime.now()
    run_cycle(warehouse, store, products, run_time, stop_before_sampling=True)
    reopened_store = Store(spark, store.root)
    run_cycle(warehouse, reopened_store, products, run_time)
    return cycle_report(reopened_store, products)


def scheduled_rule_cycle(
    spark: SparkSession,
    data_dir: str,
    products: Sequence[str] = ("Broadband", "Fibre"),
    n_weeks: int = 2,
    extra_predicate: str = "x_attr_5 NOT LIKE '%Fibre%'",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run ``n_weeks`` with an extra rule predicate, legacy quotas and shared exclusions, and return the draw log."""
    warehouse = Warehouse(spark, data_dir)
    store = Store.fresh(spark)
    rules = get_rule_conditions(warehouse.table("sampling_rules"), products)
    run_cycle(
        warehouse,
        store,
        products,
        datetime.now(),
        seed,
        n_weeks=n_weeks,
        conditions={
            rule_key: f"{condition} AND ({extra_predicate})"
            for rule_key, condition in rules.items()
        },
        last_rate_wins=True,
        share_exclusions=True,
        log_draws=True,
    )
    week_index = (
        F.datediff("cursor_date", F.lit(get_initial_cursor(warehouse))) / ONE_WEEK.days
    )
    run_no = week_index * len(products) + F.array_position(
        F.lit(list(products)), F.col("product_name")
    )
    output_cols = [
        "product_name",
        "rule_key",
        "response_id",
        ACCOUNT,
        "x_attr_5",
        "quota",
        "barred",
        "drawn",
    ]
    return store.read(sampling.DRAW_LOG_TABLE).select(
        run_no.cast("int").alias("run_no"), *output_cols
    )
