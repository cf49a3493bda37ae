"""Account contact history reports. Duplicate responses are counted once."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT
from campaignmart.functions.measures import contact_counts
from campaignmart.operators.ordering import add_row_number
from campaignmart.operators.temporal import trailing_count
from campaignmart.sources.scratch import materialize

_LAUNCH_TIME_COLUMN = "execution_launch_dt"


def summarize_contacts(responses: DataFrame) -> DataFrame:
    """Return contact, conversion and product counts per account, along with its first and latest contact."""
    contacts = responses.filter(F.col(ACCOUNT).isNotNull())
    latest = F.max(F.struct(_LAUNCH_TIME_COLUMN, "response_id", "product_name"))
    return (
        contacts.select(
            "response_id", ACCOUNT, "product_name", _LAUNCH_TIME_COLUMN, "conversion"
        )
        .distinct()
        .groupBy(ACCOUNT)
        .agg(
            *contact_counts(),
            F.count_distinct("product_name").alias("products"),
            F.min(_LAUNCH_TIME_COLUMN).alias("first_launch"),
            latest[_LAUNCH_TIME_COLUMN].alias("last_launch"),
            latest["response_id"].alias("last_response_id"),
            latest["product_name"].alias("last_product_name"),
        )
    )


def compute_contact_fatigue(
    responses: DataFrame, lookback: timedelta, max_bucket: int
) -> DataFrame:
    """Compute conversion rates by channel and the account's number of prior contacts in the ``lookback`` window.

    Prior contact counts are capped at ``max_bucket``.
    """
    valid = responses.dropna(subset=[ACCOUNT, _LAUNCH_TIME_COLUMN])
    contacts = valid.select(
        "response_id", ACCOUNT, _LAUNCH_TIME_COLUMN, "marketing_channel", "conversion"
    ).distinct()
    with_prior_counts = trailing_count(
        materialize(contacts.drop("response_id")),
        ACCOUNT,
        _LAUNCH_TIME_COLUMN,
        lookback,
        "prior",
    )
    bucket = F.least("prior", F.lit(max_bucket)).cast("int").alias("prior_contacts")
    totals = with_prior_counts.groupBy("marketing_channel", bucket).agg(
        *contact_counts()
    )
    return totals.withColumn(
        "conversion_rate", F.col("conversions") / F.col("contacts")
    )


def rank_by_launch_time(responses: DataFrame) -> DataFrame:
    """Assign row numbers to responses by launch time, both globally and within each account."""
    order_by = [F.asc_nulls_last(_LAUNCH_TIME_COLUMN), "response_id"]
    global_ranks = add_row_number(
        responses.select("response_id", ACCOUNT, _LAUNCH_TIME_COLUMN).distinct(),
        [],
        order_by,
    ).drop(_LAUNCH_TIME_COLUMN)
    has_account = F.col(ACCOUNT).isNotNull()
    account_ranks = add_row_number(
        global_ranks.filter(has_account), [ACCOUNT], ["position"], "account_position"
    )
    return account_ranks.unionByName(
        global_ranks.filter(~has_account), allowMissingColumns=True
    )
