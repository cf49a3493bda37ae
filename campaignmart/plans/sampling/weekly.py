"""Weekly sampling job and the state it persists between runs.

Each product has its own plan, sample, exclusions and cursor. A run commits all four atomically, so a failed run
leaves the product's state unchanged.

Duplicate numbering, exclusion, counting and sampling run on a narrow projection. Only the sampled row IDs are
joined back to the full rows.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT, DEFAULT_SEED, LISTED_PRODUCTS
from campaignmart.errors import DataError
from campaignmart.functions.dates import timestamp_ntz_literal
from campaignmart.operators.joins import flag_existing_keys, lookup
from campaignmart.operators.layout import conform_to_schema, union_all
from campaignmart.operators.partitions import collect_partition_values
from campaignmart.plans.responses.table import RESPONSES_TABLE
from campaignmart.plans.sampling.draw import (
    flag_sampled_members,
    number_duplicates,
    build_plan_from_members,
)
from campaignmart.plans.sampling.strata import (
    RULE_CONDITION_COLUMNS,
    STRATUM_KEY,
    match_rule_conditions,
    match_rules,
    naming_failed_rule,
    with_legacy_quota,
)
from campaignmart.plans.weeks import (
    CampaignWeek,
    advance_cursors,
    get_due_week,
    group_products_by_cursor,
    get_stored_cursor,
    filter_weekly_responses,
)
from campaignmart.sources import schemas
from campaignmart.sources.audit import (
    AuditedRun,
    run_with_exit_code,
    record_product_counts,
)
from campaignmart.sources.sinks import copy_if_absent
from campaignmart.sources.store import FILE, ROW_IN_FILE, Store
from campaignmart.sources.warehouse import Warehouse

JOB = "weekly_sample"
PLAN_TABLE = "stratum_plan"
SAMPLE_TABLE = "sample"
EXCLUSIONS_TABLE = "exclusions"
DRAW_LOG_TABLE = "draw_log"

_PARTITION_COLUMNS = ("product_name",)

# Uniquely identifies a stored row. Unlike response_id alone, this distinguishes duplicates and so avoids join skew.
_ROW_ID_COLUMNS = ("response_id", "file_hash", ROW_IN_FILE)
_SAMPLING_COLUMNS = (*_ROW_ID_COLUMNS, "product_name", ACCOUNT, "x_attr_5")


def sample_week(
    warehouse: Warehouse,
    store: Store,
    products: Sequence[str],
    run_time: datetime,
    seed: int = DEFAULT_SEED,
    *,
    conditions: Mapping[int, str] | None = None,
    last_rate_wins: bool = False,
    share_exclusions: bool = False,
    log_draws: bool = False,
) -> None:
    """Sample the products' due week, exclude the sampled accounts from the next run, and advance the cursors.

    ``conditions`` maps rule keys to SQL predicates; the rule table then supplies only each rule's product and rate.
    ``last_rate_wins`` uses the legacy quotas, where a product's last rates override the others.
    ``share_exclusions`` uses one exclusion list for all products, which each run applies and then overwrites.
    ``log_draws`` records every stratum row in ``draw_log`` as excluded (``barred``), sampled (``drawn``) or neither.
    """
    with AuditedRun(store, JOB, run_time).product_step(
        "sample", SAMPLE_TABLE, products
    ) as audit:
        _validate_products(warehouse, products)
        week = get_due_week(warehouse, store, products)
        copy_if_absent(store, warehouse, RESPONSES_TABLE)
        rules = warehouse.table("sampling_rules")
        responses = filter_weekly_responses(
            store.read_located(RESPONSES_TABLE), products, week
        ).withColumn("file_hash", F.xxhash64(FILE))

        with store.publish() as txn:
            with naming_failed_rule(responses, conditions or {}):
                matched = _matched(responses, rules, conditions).withColumn(
                    "week_end", F.lit(week.last_day)
                )
                members = txn.materialize(
                    _flag_excluded_accounts(
                        warehouse, store, matched, products, share_exclusions
                    )
                )
            plan = build_plan_from_members(members)
            if last_rate_wins:
                plan = (
                    with_legacy_quota(plan, rules)
                    .withColumn("quota", F.col("legacy_quota"))
                    .drop("legacy_quota")
                )
            txn.replace_partitions(PLAN_TABLE, plan, _PARTITION_COLUMNS, products)
            plan = txn.written(PLAN_TABLE)
            flagged_members = flag_sampled_members(members, plan, seed)
            if log_draws:
                txn.append(
                    DRAW_LOG_TABLE,
                    _build_draw_log(flagged_members, plan, week),
                    ["cursor_date"],
                )

            sampled = txn.materialize(
                flagged_members.filter("drawn").select(
                    *_ROW_ID_COLUMNS, "rule_key", "product_name", ACCOUNT
                )
            )
            if share_exclusions:
                txn.replace(
                    EXCLUSIONS_TABLE, build_next_exclusions(sampled), _PARTITION_COLUMNS
                )
            else:
                txn.replace_partitions(
                    EXCLUSIONS_TABLE,
                    build_next_exclusions(sampled),
                    _PARTITION_COLUMNS,
                    products,
                )
            sampled_responses = lookup(
                responses,
                sampled.select(*_ROW_ID_COLUMNS, "rule_key"),
                _ROW_ID_COLUMNS,
                "inner",
                hot={},
            )
            txn.replace_partitions(
                SAMPLE_TABLE,
                conform_to_sample_schema(sampled_responses, run_time),
                _PARTITION_COLUMNS,
                products,
            )
            sample_sizes = (
                plan.coalesce(1)
                .groupBy("product_name")
                .agg(F.sum(F.least("quota", "eligible_rows")))
            )
            record_product_counts(
                audit, sample_sizes, f"Sampled the week ending {week.last_day}"
            )
            advance_cursors(txn, products, week)
            for product in products:
                txn.mark(f"{JOB}/{product}", run_time.isoformat())


def run_weekly_sample(
    warehouse: Warehouse,
    store: Store,
    product: str,
    seed: int = DEFAULT_SEED,
    run_time: datetime | None = None,
) -> int:
    """Sample one product and return an exit code for the scheduler: 0 on success, 1 on failure."""
    return run_with_exit_code(
        lambda: sample_week(
            warehouse, store, [product], run_time or datetime.now(), seed
        )
    )


def catch_up(
    warehouse: Warehouse,
    store: Store,
    products: Sequence[str],
    until: date,
    run_time: datetime,
    seed: int = DEFAULT_SEED,
    *,
    share_exclusions: bool = False,
    **options,
) -> None:
    """Backfill weekly samples, with draw logging enabled, until every product's cursor reaches ``until``.

    Each week is committed separately, so a restart resumes from the stored cursors. ``options`` are passed to
    :func:`sample_week`. With ``share_exclusions``, products run sequentially in the order given.
    """
    while True:
        products_by_cursor = group_products_by_cursor(warehouse, store, products)
        cursor = min(products_by_cursor, default=until)
        if cursor >= until:
            return
        due_products = (
            products_by_cursor[cursor][:1]
            if share_exclusions
            else products_by_cursor[cursor]
        )
        sample_week(
            warehouse,
            store,
            due_products,
            run_time,
            seed,
            share_exclusions=share_exclusions,
            log_draws=True,
            **options,
        )


def get_products_with_rules(warehouse: Warehouse) -> list[str]:
    """Return the sorted names of the products that have sampling rules."""
    return sorted(
        collect_partition_values(warehouse.table("sampling_rules"), "product_name")
    )


def conform_to_sample_schema(sampled: DataFrame, run_time: datetime) -> DataFrame:
    """Conform sampled rows to the sample table schema, mapping ``conversion`` to ``x_attr_19``."""
    load_timestamp = timestamp_ntz_literal(run_time)
    overrides = {
        "x_attr_19": F.col("conversion"),
        "create_date": load_timestamp,
        "update_date": load_timestamp,
    }
    return conform_to_schema(sampled, schemas.SAMPLE, overrides)


def build_next_exclusions(sample: DataFrame) -> DataFrame:
    """Return the distinct accounts to exclude from each product's next run."""
    return sample.select("product_name", ACCOUNT).dropna().distinct()


def _validate_products(warehouse: Warehouse, products: Sequence[str]) -> None:
    unlisted = set(products) - set(LISTED_PRODUCTS)
    if unlisted and (unknown := unlisted - set(get_products_with_rules(warehouse))):
        raise DataError(
            f"Neither listed nor named by a sampling rule: {', '.join(map(repr, sorted(unknown)))}"
        )


def _matched(
    responses: DataFrame, rules: DataFrame, conditions: Mapping[int, str] | None
) -> DataFrame:
    """Return one narrow row per response row and matching rule, with its ``copy_no`` and the rule's rate."""
    if conditions is None:
        return match_rules(
            number_duplicates(
                responses.select(*_SAMPLING_COLUMNS, *RULE_CONDITION_COLUMNS)
            ),
            rules,
        ).drop(*RULE_CONDITION_COLUMNS)
    numbered = number_duplicates(
        match_rule_conditions(responses, conditions).select(
            *_SAMPLING_COLUMNS, "rule_key"
        ),
        "rule_key",
    )
    return lookup(
        numbered,
        rules.select("rule_key", "product_name", "rate"),
        ["rule_key", "product_name"],
        "inner",
    )


def _flag_excluded_accounts(
    warehouse: Warehouse,
    store: Store,
    df: DataFrame,
    products: Sequence[str],
    share_exclusions: bool,
) -> DataFrame:
    """Add a ``barred`` flag from the stored exclusions, or from the warehouse's if no run has stored any for the product."""
    if share_exclusions and store.has(EXCLUSIONS_TABLE):
        return flag_existing_keys(df, store.read(EXCLUSIONS_TABLE), [ACCOUNT], "barred")
    sampled_products = [
        product for product in products if get_stored_cursor(store, product)
    ]
    has_prior_run = F.col("product_name").isin(sampled_products)
    flagged_dfs = []
    if sampled_products:
        stored_exclusions = store.read(EXCLUSIONS_TABLE, sampled_products)
        flagged_dfs.append(
            flag_existing_keys(
                df.filter(has_prior_run),
                stored_exclusions,
                ["product_name", ACCOUNT],
                "barred",
            )
        )
    if len(sampled_products) < len(products):
        flagged_dfs.append(
            flag_existing_keys(
                df.filter(~has_prior_run),
                warehouse.table("exclusions"),
                [ACCOUNT],
                "barred",
            )
        )
    return union_all(flagged_dfs)


def _build_draw_log(
    flagged_members: DataFrame, plan: DataFrame, week: CampaignWeek
) -> DataFrame:
    with_quota = lookup(
        flagged_members, plan.select(*STRATUM_KEY, "quota"), STRATUM_KEY
    )
    return conform_to_schema(
        with_quota, schemas.DRAW_LOG, {"cursor_date": F.lit(week.cursor)}
    )
