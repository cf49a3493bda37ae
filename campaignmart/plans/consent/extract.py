"""Select the calls for the consent feed and map them to the feed schema."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignmart.domain import CONSENT_GIVEN
from campaignmart.functions.dates import timestamp_ntz_literal
from campaignmart.operators.layout import conform_to_schema
from campaignmart.operators.ordering import get_latest_per_key
from campaignmart.sources import schemas

# The activity code under which the partner records these contacts.
ACTIVITY = "TM_REPERMISSION"

# Maps each renamed feed column to its source column in the calls table.
FIELD_SOURCES = {
    "telephone_number": "telephone_no",
    "spare_1": "call_consent_validate_flg",
    "spare_2": "call_consent_outcome_cd",
}

# Order calls by timestamp (nulls are oldest), with the call ID as the tiebreaker.
CALL_ORDER = ("call_dt", "call_id")


def has_consent() -> Column:
    """Return true if the call's outcome is consent. The result is never null."""
    return F.col("call_consent_outcome_cd").eqNullSafe(CONSENT_GIVEN)


def get_latest_calls(calls_df: DataFrame, key: str) -> DataFrame:
    """Return the latest call for each non-null contact or account key."""
    return get_latest_per_key(
        calls_df.filter(F.col(key).isNotNull()), [key], CALL_ORDER
    )


def extract_feed(
    calls_df: DataFrame,
    run_time: datetime,
    schema: StructType = schemas.FEED,
    outcome_code: str = CONSENT_GIVEN,
    activity: str = ACTIVITY,
) -> DataFrame:
    """Map all calls with ``outcome_code`` to the feed schema, without date filtering or deduplication."""
    column_exprs = {field: F.col(source) for field, source in FIELD_SOURCES.items()}
    column_exprs |= dict.fromkeys(
        ["update_date", "created_date"], timestamp_ntz_literal(run_time)
    )
    filtered_df = calls_df.filter(F.col("call_consent_outcome_cd") == outcome_code)
    return conform_to_schema(
        filtered_df, schema, column_exprs | {"activity": F.lit(activity)}
    )
