"""Consent reports: feed changes, data quality, consent coverage and households."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.domain import ACCOUNT
from campaignmart.functions.measures import holds
from campaignmart.functions.text import (
    as_column,
    empty_to_null,
    is_missing,
    is_full_match,
    strip_tokens,
)
from campaignmart.operators.components import find_connected_components
from campaignmart.operators.joins import flag_existing_keys
from campaignmart.operators.temporal import asof_join
from campaignmart.plans.consent.extract import CALL_ORDER, has_consent

TELEPHONE_DIGITS = 11


def is_telephone_number(column: Column | str) -> Column:
    """Return true if the value is exactly eleven digits and is not the all-zero placeholder."""
    return is_full_match(column, f"[0-9]{{{TELEPHONE_DIGITS}}}") & (
        as_column(column) != "0" * TELEPHONE_DIGITS
    )


def compute_feed_delta(calls_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return contacts whose set of (address, phone, flag) values differs between a new extract and the latest load."""

    def select_details(
        df: DataFrame, phone_col: str, flag_col: str, is_new: bool
    ) -> DataFrame:
        detail = F.struct(
            "address_key",
            empty_to_null(phone_col).alias("phone"),
            empty_to_null(flag_col).alias("flag"),
        )
        return df.select(
            "contact_key", detail.alias("detail"), F.lit(is_new).alias("is_new")
        ).dropna()

    (latest_date,) = history_df.agg(F.max("load_date")).first()
    old_df = select_details(
        history_df.filter(F.col("load_date") == latest_date),
        "telephone_number",
        "spare_1",
        is_new=False,
    )
    new_df = select_details(
        calls_df.filter(has_consent()),
        "telephone_no",
        "call_consent_validate_flg",
        is_new=True,
    )
    contacts_df = (
        old_df.union(new_df)
        .groupBy("contact_key", "detail")
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
        .groupBy("contact_key")
        .agg(
            F.count_if("in_old").alias("old_details"),
            F.count_if("in_new").alias("new_details"),
            F.bool_or(F.col("in_old") != F.col("in_new")).alias("differs"),
        )
    )
    change_type = F.when(F.col("old_details") == 0, "ADDED").when(
        F.col("new_details") == 0, "REMOVED"
    )
    return contacts_df.filter("differs").select(
        "contact_key",
        change_type.otherwise("CHANGED").alias("change_type"),
        "old_details",
        "new_details",
    )


def find_invalid_calls(calls_df: DataFrame) -> DataFrame:
    """Return the consenting calls that fail validation, with the failed checks listed in ``problems``."""
    consenting_df = calls_df.filter(has_consent())
    contacts_df = consenting_df.groupBy("contact_key").agg(
        (F.min("call_id") != F.max("call_id")).alias("repeated")
    )
    checks = {
        "NO_CONTACT": F.isnull("contact_key"),
        "NO_ADDRESS": F.isnull("address_key"),
        "NO_PHONE": is_missing("telephone_no"),
        "BAD_PHONE": ~is_missing("telephone_no") & ~is_telephone_number("telephone_no"),
        "BAD_FLAG": ~holds(F.col("call_consent_validate_flg").isin("Y", "N")),
        "REPEATED_CONTACT": F.col("repeated"),
    }
    failed_checks = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in checks.items())
    )
    return (
        flag_existing_keys(
            consenting_df, contacts_df.filter("repeated"), ["contact_key"], "repeated"
        )
        .select("call_id", "contact_key", failed_checks.alias("problems"))
        .filter(F.col("problems") != "")
        .distinct()
    )


def consent_at_launch(responses_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Join each marketing call to its account's latest consent call as of launch, flagging consent in ``covered``."""
    marketing_calls_df = responses_df.filter(F.col("marketing_channel") == "CALL")
    consent_cols = ["call_id", "call_dt", "call_consent_outcome_cd"]
    joined_df = asof_join(
        marketing_calls_df.select("response_id", ACCOUNT, "execution_launch_dt"),
        calls_df.select(ACCOUNT, *consent_cols),
        ACCOUNT,
        F.col("execution_launch_dt"),
        CALL_ORDER,
    )
    return joined_df.select(
        "response_id", ACCOUNT, *consent_cols, has_consent().alias("covered")
    ).distinct()


def assign_households(calls_df: DataFrame) -> DataFrame:
    """Assign contacts to households using connected components over shared addresses and phone numbers."""
    phone = strip_tokens("telephone_no", [" "])
    address = F.concat(F.lit("address "), F.col("address_key").cast("string"))
    links = F.explode(F.array(address, F.when(is_telephone_number(phone), phone)))
    edges_df = calls_df.filter(F.col("contact_key").isNotNull()).select(
        "contact_key", links.alias("link")
    )
    return find_connected_components(edges_df, "contact_key", "link")
