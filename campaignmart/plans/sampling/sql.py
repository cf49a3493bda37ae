"""DuckDB SQL for the expected results of the sampling queries that involve no randomness."""

from campaignmart.plans.sql import CONVERSIONS, LISTED_PRODUCTS, WITH_TERMS, scaled_ceil

_STRATUM_COUNT_COLUMNS = "week_end, rule_key, product_name, rate, row_count"
_SLOT_COLUMNS = ", ".join(
    "conversion AS x_attr_19" if index == 19 else f"x_attr_{index}"
    for index in range(25, 0, -1)
)

STRATUM_PLAN = f"{WITH_TERMS} SELECT week_end, rule_key, product_name, row_count, size_rank, quota FROM planned"

STRATUM_PLAN_LAST_RATE_WINS = f"""{WITH_TERMS},
last_even AS (
    SELECT DISTINCT ON (product_name) product_name, rule_key AS even_key, rate AS even_rate
    FROM sampling_rules WHERE rule_key % 2 = 0 ORDER BY rule_key DESC
),
last_odd AS (
    SELECT product_name, last(rate ORDER BY rule_key) AS odd_rate,
           last(rate ORDER BY rule_key) FILTER (rule_key < even_key) AS partner_rate
    FROM sampling_rules LEFT JOIN last_even USING (product_name) WHERE rule_key % 2 <> 0 GROUP BY product_name
)
SELECT week_end, rule_key, product_name, row_count, quota,
       CASE WHEN is_odd THEN {scaled_ceil("row_count", "odd_rate", 100)}
            ELSE {scaled_ceil(scaled_ceil("previous_rows", "partner_rate", 100), "even_rate", 1)} END AS legacy_quota
FROM planned LEFT JOIN last_odd USING (product_name) LEFT JOIN last_even USING (product_name)
"""

SAMPLE_RECONCILE = f"""{WITH_TERMS}
SELECT rule_key, product_name, row_count, quota, excluded_rows,
       least(quota, row_count - excluded_rows) AS drawn, quota - drawn AS shortfall
FROM planned WHERE week_end = (SELECT last_day FROM cursor_week)
"""

ASSIGN_STRATA = """
SELECT CAST(rule_key AS BIGINT) AS rule_key, response_id, billing_account_key
FROM responses, range(1, 7) AS rules(rule_key)
WHERE product_name = 'SIMO' AND CASE rule_key
    WHEN 1 THEN marketing_channel = 'EMAIL' AND conversion = 'Y'
    WHEN 2 THEN marketing_channel = 'EMAIL' AND conversion = 'N'
    WHEN 3 THEN marketing_channel = 'CALL' AND conversion = 'Y'
    WHEN 4 THEN marketing_channel = 'CALL' AND conversion = 'N'
    WHEN 5 THEN x_attr_13 LIKE 'SIMO%'
    WHEN 6 THEN x_attr_5 NOT LIKE '%Fibre%' AND x_attr_13 IS NULL END
"""

RULE_COVERAGE = f"""{WITH_TERMS},
reached AS (
    SELECT response_id, string_agg(rule_key, ',' ORDER BY rule_key) AS keys, count(*) AS rules
    FROM (SELECT DISTINCT response_id, rule_key FROM matches) GROUP BY response_id
)
SELECT product_name, coalesce(keys, '') AS rule_keys, CAST(coalesce(rules, 0) AS INTEGER) AS rule_count,
       count(*) AS row_count, {CONVERSIONS} AS conversions
FROM responses LEFT JOIN reached USING (response_id) GROUP BY ALL
"""

CAP_PER_GROUP = f"""{WITH_TERMS}
SELECT week_end, rule_key,
       row_number() OVER (PARTITION BY week_end, rule_key ORDER BY execution_launch_dt, response_id) AS position,
       response_id
FROM matches JOIN planned USING (week_end, rule_key) QUALIFY position <= quota
"""

PICK_POSITIONS = f"""
SELECT product_name,
       row_number() OVER (PARTITION BY product_name ORDER BY execution_launch_dt NULLS LAST, response_id) AS position,
       response_id, billing_account_key, execution_launch_dt
FROM responses WHERE product_name IN {LISTED_PRODUCTS} QUALIFY position % 101 = 1
"""

STRATUM_COUNTS = f"{WITH_TERMS} SELECT {_STRATUM_COUNT_COLUMNS} FROM strata"

RANK_STRATA = f"{WITH_TERMS} SELECT {_STRATUM_COUNT_COLUMNS}, size_rank FROM planned"

PARTNER_SIZES = (
    f"{WITH_TERMS} SELECT {_STRATUM_COUNT_COLUMNS}, previous_rows FROM planned"
)

PERCENT_QUOTAS = f"{WITH_TERMS} SELECT {_STRATUM_COUNT_COLUMNS}, CASE WHEN is_odd THEN quota END AS quota FROM planned"

COMPLETED_PLAN = f"{WITH_TERMS} SELECT {_STRATUM_COUNT_COLUMNS}, quota FROM planned"

RATIO_QUOTAS = f"""{WITH_TERMS}
SELECT week_end, rule_key, rate, partner_quota, quota, quota > row_count AS oversized FROM planned WHERE NOT is_odd
"""

SAMPLED_PERCENTAGES = f"""{WITH_TERMS}
SELECT week_end, rule_key, row_count, quota,
       CAST((least(quota, row_count) * 20000 + row_count) // (2 * row_count) * 0.01 AS DECIMAL(5, 2)) AS sampled_percent
FROM planned
"""

WEEKLY_QUOTA_TOTALS = f"""{WITH_TERMS}
SELECT product_name, week_end, CAST(sum(row_count) AS BIGINT) AS row_count, CAST(sum(quota) AS BIGINT) AS quota
FROM planned GROUP BY ALL
"""

UNEXCLUDED_RESPONSES = f"""{WITH_TERMS}
SELECT response_id, product_name, billing_account_key FROM weekly WHERE NOT excluded
"""

STRATA_IN_SAMPLE_LAYOUT = f"""{WITH_TERMS}
SELECT {_SLOT_COLUMNS}, offer_name, offer_description, treatment_name, treatment_id, execution_launch_dt, marketing_channel,
       wave_id, campaign_name, campaign_id, billing_account_key, product_name, rule_key,
       TIMESTAMP '2019-02-04 06:00:00' AS create_date, create_date AS update_date, response_id
FROM matches
"""
