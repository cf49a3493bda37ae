"""Shared DuckDB CTEs for the reference queries, and the reference SQL for the weekly cycle.

The SQL is an independent implementation of each result, so it defines its own constants.
"""


def week_end(timestamp: str) -> str:
    """Return SQL for the week-ending Sunday of a timestamp."""
    return f"(CAST(date_trunc('week', {timestamp}) AS DATE) + 6)"


def strip_label_affixes(label: str) -> str:
    """Return SQL that strips the prefix and unit from an allowance label."""
    return f"replace(replace({label}, 'D-', ''), 'GB', '')"


def allowance_gb(label: str) -> str:
    """Return SQL that parses an allowance label as gigabytes, or NULL if it is not numeric."""
    number = f"trim({strip_label_affixes(label)}, ' ')"
    is_number = f"regexp_full_match({number}, '[0-9]{{1,12}}([.][0-9]{{1,6}})?')"
    return f"CASE WHEN {is_number} THEN CAST({number} AS DECIMAL(18, 6)) END"


def allowance_kind(label: str) -> str:
    """Return SQL that classifies an allowance label as MISSING, UNLIMITED, NUMBER or INVALID."""
    return f"""CASE WHEN coalesce({strip_label_affixes(label)}, '') = '' THEN 'MISSING'
                    WHEN {strip_label_affixes(label)} = 'UNL' THEN 'UNLIMITED'
                    WHEN {allowance_gb(label)} IS NOT NULL THEN 'NUMBER' ELSE 'INVALID' END"""


def scaled_ceil(count: str, rate: str, divisor: int) -> str:
    """Return SQL for ceil(count * rate / divisor) using integer arithmetic. Rates have four decimal places."""
    scaled_rate = f"CAST(greatest(coalesce({rate}, 0), 0) * 10000 AS HUGEINT)"
    return f"CAST((coalesce({count}, 0) * {scaled_rate} + {divisor * 10000 - 1}) // {divisor * 10000} AS BIGINT)"


LISTED_PRODUCTS = """('Mobile', 'TV', 'Family Sim', 'Sport', 'Broadband', 'Fibre', 'Handsets', 'SIMO', 'G Fast',
             'BB_CHURN', 'SIM_CHURN', 'HANDSET_CHURN', 'LIVE_BAC')"""
MERGE_KEY = "product_name, campaign_id, treatment_id, wave_id, billing_account_key"
HAS_MERGE_KEY = " AND ".join(f"{name} IS NOT NULL" for name in MERGE_KEY.split(", "))
CONVERSIONS = "count(*) FILTER (conversion = 'Y')"
BROADBAND_GROUP = """CASE WHEN coalesce(x_attr_5, '') = '' AND bb_product_status = 'L'
                          THEN bb_promotion_group_curr ELSE x_attr_5 END"""
CONTRACT_END = """
CASE WHEN regexp_full_match(trim(x_attr_3, ' '), '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
     THEN CAST(try_strptime(trim(x_attr_3, ' ')[:7] || '20' || trim(x_attr_3, ' ')[8:], '%d-%b-%Y') AS DATE) END
"""

WITH_TERMS = f"""
WITH RECURSIVE
listed_products AS (SELECT unnest(list_value{LISTED_PRODUCTS}) AS product_name),
weekly AS (
    SELECT *, {week_end("execution_launch_dt")} AS week_end,
           coalesce(billing_account_key IN (SELECT billing_account_key FROM exclusions), false) AS excluded
    FROM responses
),
contacts AS (SELECT DISTINCT * FROM weekly),
cursor_week AS (
    SELECT calendar_date AS cursor_date, week_start_date - 5 AS first_day, week_start_date + 1 AS last_day
    FROM calendar_days WHERE calendar_date = (SELECT max(last_execution_date) FROM run_cursor)
),
cursor_responses AS (
    SELECT * FROM responses
    WHERE CAST(execution_launch_dt AS DATE)
          BETWEEN (SELECT first_day FROM cursor_week) AND (SELECT last_day FROM cursor_week)
),
registered AS (
    SELECT substr(weekly_tab_name, 23, 6) AS token, weekly_tab_name AS table_name, created_dt AS create_dt,
           count(*) OVER (PARTITION BY token) AS registry_rows
    FROM snapshot_registry
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY created_dt DESC NULLS LAST, weekly_tab_name DESC) = 1
),
mobile AS (
    SELECT edw_product_key AS mob_promotion_key, promotion_group_lvl1, promotion_group_lvl4, true AS has_promotion,
           {allowance_kind("promotion_group_lvl4")} AS kind, {allowance_gb("promotion_group_lvl4")} AS gigabytes,
           CASE WHEN promotion_group_lvl1 LIKE '%Handset%' THEN 'Handset'
                WHEN promotion_group_lvl1 = 'Multi SIM only' THEN 'Multi SIM only'
                WHEN promotion_group_lvl1 IS DISTINCT FROM 'SIM Only' THEN NULL
                WHEN gigabytes < 2 THEN 'SIMO_LOW'
                WHEN gigabytes < 10 THEN 'SIMO_MED'
                WHEN kind IN ('NUMBER', 'UNLIMITED') THEN 'SIMO_HIGH' END AS tier
    FROM promotions WHERE contains(promotion_product_line, 'Mob')
),
promoted AS (
    SELECT *, coalesce(x_attr_13, '') IN ('', 'NONE') AS lacks_tier,
           mob_gsm_service_status IS NOT DISTINCT FROM 'L' AS is_live
    FROM weekly_snapshots LEFT JOIN mobile USING (mob_promotion_key)
),
repaired AS (
    SELECT snapshot_date, x_attr_13, mob_gsm_service_status, promotion_group_lvl1, product_name,
           billing_account_key, CAST(execution_launch_dt AS DATE) AS execution_launch_dt, wave_id, campaign_id,
           CASE WHEN lacks_tier AND is_live AND tier IS NOT NULL THEN tier ELSE x_attr_13 END AS prom_group_prev
    FROM promoted
),
matches AS (
    SELECT w.*, r.rule_key, r.rate
    FROM weekly w JOIN sampling_rules r
      ON r.product_name = w.product_name
     AND (r.marketing_channel IS NULL OR r.marketing_channel = w.marketing_channel)
     AND (r.conversion IS NULL OR r.conversion = w.conversion)
     AND (r.x_attr_1 IS NULL OR r.x_attr_1 = w.x_attr_1)
),
strata AS (
    SELECT week_end, rule_key, product_name, rate, rule_key % 2 <> 0 AS is_odd,
           count(*) AS row_count, count(*) FILTER (excluded) AS excluded_rows
    FROM matches WHERE week_end IS NOT NULL GROUP BY ALL
),
planned AS (
    SELECT s.*, coalesce(p.row_count, 0) AS previous_rows,
           CAST(row_number() OVER (PARTITION BY s.product_name, s.week_end ORDER BY s.row_count, s.rule_key)
                AS INTEGER) AS size_rank,
           {scaled_ceil("p.row_count", "p.rate", 100)} AS partner_quota,
           CASE WHEN s.is_odd THEN {scaled_ceil("s.row_count", "s.rate", 100)}
                ELSE {scaled_ceil("partner_quota", "s.rate", 1)} END AS quota
    FROM strata s LEFT JOIN strata p
      ON p.product_name = s.product_name AND p.week_end = s.week_end AND p.rule_key = s.rule_key - 1
),
consenting AS (SELECT * FROM consent_responses WHERE call_consent_outcome_cd = 'OC080')
"""

WEEKLY_CYCLE = f"""{WITH_TERMS}
SELECT product_name,
       (SELECT count(*) FROM cursor_responses r WHERE r.product_name = l.product_name) AS enriched_rows,
       (SELECT count(*) FROM cursor_responses r JOIN account_features ON bill_accnt_key = billing_account_key
        WHERE r.product_name = l.product_name) AS rows_with_features,
       (SELECT CAST(coalesce(sum(least(quota, row_count - excluded_rows)), 0) AS BIGINT) FROM planned p
        WHERE p.product_name = l.product_name AND week_end = last_day) AS sample_rows,
       cursor_date + 7 AS next_cursor
FROM listed_products l, cursor_week
"""
