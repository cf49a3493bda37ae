"""DuckDB SQL for the expected results of the streaming queries once all input is processed."""

from campaignmart.plans.sql import (
    BROADBAND_GROUP,
    CONVERSIONS,
    LISTED_PRODUCTS,
    WITH_TERMS,
)

STREAM_TIER_REPAIR = f"{WITH_TERMS} SELECT * FROM repaired"

STREAM_RESPONSE_ENRICHMENT = f"""{WITH_TERMS}
SELECT response_id, week_end, product_name, billing_account_key, bill_accnt_key IS NOT NULL AS has_features,
       bb_product_status, mob_gsm_service_status, segment, {BROADBAND_GROUP} AS x_attr_5
FROM contacts LEFT JOIN account_features ON bill_accnt_key = billing_account_key
WHERE product_name IN {LISTED_PRODUCTS} AND week_end IS NOT NULL
"""

STREAM_STRATUM_COUNTS = f"{WITH_TERMS} SELECT week_end, rule_key, product_name, row_count, quota FROM planned"

STREAM_WEEKLY_CONVERSION = f"""{WITH_TERMS}
SELECT week_end, product_name, marketing_channel, count(*) AS contacts, {CONVERSIONS} AS conversions,
       count(*) FILTER (received_dt > week_end + INTERVAL 30 HOUR) AS late_contacts
FROM contacts WHERE week_end IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_CONSENT_FEED = f"""{WITH_TERMS}
SELECT DISTINCT call_id, 'TM_REPERMISSION' AS activity, contact_key, address_key, telephone_no AS telephone_number,
       call_consent_validate_flg AS spare_1, call_consent_outcome_cd AS spare_2
FROM consenting
"""

STREAM_CONSENT_STATE = """
SELECT contact_key, call_id, call_dt, call_consent_outcome_cd, call_consent_validate_flg, telephone_no
FROM consent_responses WHERE contact_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY contact_key ORDER BY call_dt DESC NULLS LAST, call_id DESC) = 1
"""

STREAM_CALL_CONSENT_MATCH = """
SELECT DISTINCT response_id, call_id, billing_account_key, campaign_id, call_consent_outcome_cd
FROM responses JOIN consent_responses USING (billing_account_key)
WHERE marketing_channel = 'CALL' AND call_dt BETWEEN execution_launch_dt AND execution_launch_dt + INTERVAL 72 HOUR
"""
