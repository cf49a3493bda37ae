"""Campaign weeks, and the cursors that determine which week the weekly jobs process.

Every product starts from the warehouse cursor. After its first sampling run it has its own cursor in
the store, so products advance independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.errors import DataError
from campaignmart.sources.store import Transaction, Store
from campaignmart.sources.warehouse import Warehouse

ONE_WEEK = timedelta(days=7)

# Calendar weeks start on Saturday. These offsets from the week start give the Monday-to-Sunday campaign week.
FIRST_DAY_OFFSET = -5
LAST_DAY_OFFSET = 1


@dataclass(frozen=True)
class CampaignWeek:
    """The campaign week for a cursor date. Both ``first_day`` and ``last_day`` are inclusive."""

    cursor: date
    first_day: date
    last_day: date


def build_calendar_windows(calendar: DataFrame) -> DataFrame:
    """Map each ``calendar_date`` to the ``first_day`` and ``last_day`` of its processing window."""
    return calendar.select(
        "calendar_date",
        F.date_add("week_start_date", FIRST_DAY_OFFSET).alias("first_day"),
        F.date_add("week_start_date", LAST_DAY_OFFSET).alias("last_day"),
    )


def get_week_for_cursor(warehouse: Warehouse, cursor: date) -> CampaignWeek:
    """Return the campaign week for a cursor date, which must exist in the calendar."""
    window = (
        build_calendar_windows(warehouse.table("calendar_days"))
        .filter(F.col("calendar_date") == cursor)
        .first()
    )
    if window is None:
        raise DataError(f"The calendar has no row for the cursor date {cursor}")
    return CampaignWeek(*window)


def get_initial_cursor(warehouse: Warehouse) -> date:
    """Return the latest execution date in the warehouse's ``run_cursor`` table."""
    latest = (
        warehouse.table("run_cursor").orderBy(F.desc("last_execution_date")).first()
    )
    if latest is None:
        raise DataError("run_cursor is empty")
    return latest.last_execution_date


def get_initial_week(warehouse: Warehouse) -> CampaignWeek:
    """Return the campaign week for the warehouse cursor."""
    return get_week_for_cursor(warehouse, get_initial_cursor(warehouse))


def get_stored_cursor(store: Store, product: str) -> date | None:
    """Return the product's stored cursor, or ``None`` if it has never been sampled."""
    cursor = store.mark(f"cursor/{product}")
    return date.fromisoformat(cursor) if cursor else None


def group_products_by_cursor(
    warehouse: Warehouse, store: Store, products: Sequence[str]
) -> dict[date, list[str]]:
    """Group products by their current cursor date."""
    cursors = {product: get_stored_cursor(store, product) for product in products}
    initial_cursor = None if all(cursors.values()) else get_initial_cursor(warehouse)
    products_by_cursor: dict[date, list[str]] = {}
    for product, cursor in cursors.items():
        products_by_cursor.setdefault(cursor or initial_cursor, []).append(product)
    return products_by_cursor


def get_due_week(
    warehouse: Warehouse, store: Store, products: Sequence[str]
) -> CampaignWeek:
    """Return the next week to process. All products must have the same cursor."""
    products_by_cursor = group_products_by_cursor(warehouse, store, products)
    if len(products_by_cursor) != 1:
        raise DataError(
            f"One run needs products that share a cursor, not {products_by_cursor}"
        )
    return get_week_for_cursor(warehouse, *products_by_cursor)


def advance_cursors(
    txn: Transaction, products: Sequence[str], week: CampaignWeek
) -> None:
    """Advance the products' cursors to the following week."""
    for product in products:
        txn.mark(f"cursor/{product}", (week.cursor + ONE_WEEK).isoformat())


def filter_weekly_responses(
    responses: DataFrame, products: Sequence[str], week: CampaignWeek
) -> DataFrame:
    """Filter responses by product and launch week. Both predicates are pushed down to the Parquet scan."""
    in_week = F.to_date("execution_launch_dt").between(week.first_day, week.last_day)
    return responses.filter(F.col("product_name").isin(*products) & in_week)
