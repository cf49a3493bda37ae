"""DuckDB reference queries for the exact reports."""

from campaignmart.plans.sql import (
    CONTRACT_END,
    CONVERSIONS,
    LISTED_PRODUCTS,
    WITH_TERMS,
    allowance_gb,
)

CAMPAIGN_CONVERSION_ROLLUP = f"""{WITH_TERMS}
SELECT CAST(3 - grouping(product_name) - grouping(campaign_id) - grouping(marketing_channel) AS INTEGER) AS depth,
       product_name, campaign_id, marketing_channel, count(*) AS contacts,
       count(DISTINCT billing_account_key) AS accounts, count(*) FILTER (conversion IN ('Y', 'N')) AS decided,
       {CONVERSIONS} AS conversions, conversions / nullif(decided, 0) AS conversion_rate
FROM contacts GROUP BY ROLLUP (product_name, campaign_id, marketing_channel) HAVING count(*) > 0
"""

TOP_OFFERS = f"""{WITH_TERMS},
offers AS (
    SELECT product_name, segment, offer_name, count(*) AS contacts, {CONVERSIONS} AS conversions
    FROM contacts LEFT JOIN account_features ON bill_accnt_key = billing_account_key
    WHERE product_name IN {LISTED_PRODUCTS} AND offer_name IS NOT NULL GROUP BY ALL
)
SELECT product_name, segment,
       CAST(row_number() OVER (PARTITION BY product_name, segment ORDER BY conversions DESC, contacts, offer_name)
            AS INTEGER) AS offer_rank,
       offer_name, contacts, conversions
FROM offers QUALIFY offer_rank <= 3
"""

CAMPAIGN_WAVE_LISTS = """
SELECT campaign_id, count(*) AS waves, string_agg(wave_id, ',' ORDER BY started NULLS LAST, wave_id) AS wave_list,
       min(started) AS first_launch, max(ended) AS last_launch
FROM (SELECT campaign_id, wave_id, min(execution_launch_dt) AS started, max(execution_launch_dt) AS ended
      FROM responses WHERE campaign_id <> '' AND wave_id <> '' GROUP BY ALL)
GROUP BY campaign_id
"""

ACCOUNT_CONTACT_SUMMARY = f"""{WITH_TERMS}
SELECT billing_account_key, count(*) AS contacts, {CONVERSIONS} AS conversions,
       count(DISTINCT product_name) AS products, min(execution_launch_dt) AS first_launch,
       max(execution_launch_dt) AS last_launch,
       last(response_id ORDER BY execution_launch_dt NULLS FIRST, response_id) AS last_response_id,
       last(product_name ORDER BY execution_launch_dt NULLS FIRST, response_id) AS last_product_name
FROM contacts WHERE billing_account_key IS NOT NULL GROUP BY billing_account_key
"""

CONTACT_FATIGUE = f"""{WITH_TERMS},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY billing_account_key ORDER BY execution_launch_dt
                             RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS earlier
    FROM contacts WHERE billing_account_key IS NOT NULL AND execution_launch_dt IS NOT NULL
)
SELECT marketing_channel, CAST(least(earlier, 10) AS INTEGER) AS prior_contacts, count(*) AS contacts,
       {CONVERSIONS} AS conversions, conversions / count(*) AS conversion_rate
FROM counted GROUP BY 1, 2
"""

NUMBER_ROWS = f"""{WITH_TERMS}
SELECT response_id, billing_account_key,
       row_number() OVER (ORDER BY execution_launch_dt NULLS LAST, response_id) AS position,
       CASE WHEN billing_account_key IS NOT NULL
            THEN row_number() OVER (PARTITION BY billing_account_key
                                    ORDER BY execution_launch_dt NULLS LAST, response_id) END AS account_position
FROM contacts
"""

ROW_RANGE = """
SELECT row_number() OVER (ORDER BY execution_launch_dt DESC NULLS LAST, response_id DESC) AS position,
       response_id, product_name, campaign_id, execution_launch_dt
FROM responses QUALIFY position > 700 AND position <= 1400
"""

CONTROL_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_keys,
           count(DISTINCT {key}) AS distinct_keys, min({key}) AS min_key, max({key}) AS max_key,
           CAST(sum({key}) AS DECIMAL(38, 0)) AS key_sum
    FROM {table}
    """
    for key, tables in {
        "billing_account_key": ["responses", "weekly_snapshots", "exclusions"],
        "bill_accnt_key": ["account_features", "feature_archive"],
        "contact_key": ["consent_responses", "feed_history"],
    }.items()
    for table in tables
)

ATTRIBUTE_TYPING = f"""{WITH_TERMS}
SELECT response_id,
       CASE WHEN coalesce(trim(x_attr_3, ' '), '') = '' THEN 'MISSING'
            WHEN contract_end IS NULL THEN 'INVALID' ELSE 'OK' END AS date_status,
       contract_end, CAST(contract_end - CAST(execution_launch_dt AS DATE) AS INTEGER) AS days_to_end,
       {allowance_gb("x_attr_4")} AS allowance_gb
FROM (SELECT *, {CONTRACT_END} AS contract_end FROM contacts)
"""

ATTRIBUTE_PROFILE = f"""{WITH_TERMS},
slots AS (
    SELECT product_name, CAST(unnest(range(1, 26)) AS INTEGER) AS slot,
           nullif(unnest(list_value(*COLUMNS('^x_attr_'))), '') AS filled
    FROM contacts WHERE product_name IN {LISTED_PRODUCTS}
)
SELECT product_name, slot, count(filled) AS filled_rows, count(DISTINCT filled) AS distinct_values,
       CAST(max(length(filled)) AS INTEGER) AS max_length, first(filled ORDER BY uses DESC, filled) AS top_value
FROM (SELECT *, count(filled) OVER (PARTITION BY product_name, slot, filled) AS uses FROM slots)
GROUP BY product_name, slot
"""

HEAVY_ACCOUNTS = """
SELECT billing_account_key, count(*) AS estimated_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM responses WHERE billing_account_key IS NOT NULL GROUP BY 1 QUALIFY estimated_rows * 1000 >= total_rows
"""

CONVERSION_ATTRIBUTION = f"""{WITH_TERMS},
usable AS (
    SELECT * FROM contacts
    WHERE product_name IN {LISTED_PRODUCTS} AND billing_account_key IS NOT NULL AND execution_launch_dt IS NOT NULL
),
touches AS (
    SELECT t.response_id, 1 / count(*) OVER (PARTITION BY c.response_id) AS share,
           row_number() OVER (PARTITION BY c.response_id ORDER BY t.execution_launch_dt, t.response_id) AS turn
    FROM usable c JOIN usable t USING (billing_account_key, product_name)
    WHERE c.conversion = 'Y'
      AND t.execution_launch_dt BETWEEN c.execution_launch_dt - INTERVAL 336 HOUR AND c.execution_launch_dt
)
SELECT product_name, campaign_id, marketing_channel, count(DISTINCT response_id) AS contacts,
       count(DISTINCT response_id) FILTER (conversion = 'Y') AS own_conversions,
       count(*) FILTER (turn = 1) AS first_touch_conversions, coalesce(sum(share), 0) AS shared_conversions
FROM usable LEFT JOIN touches USING (response_id) GROUP BY ALL
"""

CHURN_CAMPAIGN_EFFECT = """
WITH accounts AS (
    SELECT p.product_name, a.snapshot_date, a.segment, a.contract_months_left, a.complaints_90d,
           if(is_broadband, z.bb_product_status, z.mob_gsm_service_status) IS NOT DISTINCT FROM 'C' AS has_ceased,
           EXISTS (FROM responses r
                   WHERE r.product_name = p.product_name AND billing_account_key = a.bill_accnt_key
                     AND CAST(execution_launch_dt AS DATE) - a.snapshot_date BETWEEN 1 AND 7) AS is_reached
    FROM feature_archive a
    JOIN feature_archive z ON z.bill_accnt_key = a.bill_accnt_key AND z.snapshot_date = a.snapshot_date + 28,
         (VALUES ('BB_CHURN', true), ('SIM_CHURN', false), ('HANDSET_CHURN', false)) p(product_name, is_broadband)
    WHERE if(is_broadband, a.bb_product_status, a.mob_gsm_service_status) = 'L'
),
in_cells AS (
    SELECT *, count(DISTINCT is_reached) OVER cell = 2 AS has_both,
           avg(CASE WHEN NOT is_reached THEN CAST(has_ceased AS INTEGER) END) OVER cell AS control_rate
    FROM accounts
    WINDOW cell AS (PARTITION BY product_name, snapshot_date, segment, contract_months_left, complaints_90d)
)
SELECT product_name, snapshot_date, count(*) FILTER (is_reached) AS contacted,
       count(*) FILTER (has_both AND is_reached) AS compared, count(*) FILTER (has_both AND NOT is_reached) AS controls,
       count(*) FILTER (has_both AND is_reached AND has_ceased) AS ceased,
       coalesce(sum(control_rate) FILTER (is_reached), 0) AS expected_ceased
FROM in_cells GROUP BY product_name, snapshot_date HAVING contacted > 0
"""
