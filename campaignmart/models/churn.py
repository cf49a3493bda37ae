"""Churn model: the probability that an active mobile service ceases within four weeks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.domain import CEASED, FEATURE_ACCOUNT
from campaignmart.functions.promotions import is_live
from campaignmart.models.inputs import loyalty_inputs, usage_inputs
from campaignmart.models.logistic import fit_propensity

HORIZON = timedelta(days=28)


def churn_examples(archive: DataFrame) -> DataFrame:
    """Label active archive rows with ``churned`` from the account's snapshot four weeks later, dropping rows with none."""
    labels = archive.select(
        FEATURE_ACCOUNT,
        F.date_sub("snapshot_date", HORIZON.days).alias("snapshot_date"),
        F.col("mob_gsm_service_status").eqNullSafe(CEASED).alias("churned"),
    )
    return archive.filter(is_live("mob_gsm_service_status")).join(
        labels, [FEATURE_ACCOUNT, "snapshot_date"]
    )


def score_churn(archive: DataFrame, as_of: date) -> DataFrame:
    """Score the active accounts in the ``as_of`` weekly snapshot, using no data after that date."""
    history = archive.filter(F.col("snapshot_date") <= as_of)
    model = fit_propensity(
        churn_examples(history), loyalty_inputs() | usage_inputs(), F.col("churned")
    )
    active_accounts = history.filter(
        (F.col("snapshot_date") == as_of) & is_live("mob_gsm_service_status")
    )
    return model.score(active_accounts).select(FEATURE_ACCOUNT, "score")
