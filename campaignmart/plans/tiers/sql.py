"""DuckDB reference SQL for the tier queries."""

from campaignmart.plans.sql import CONVERSIONS, WITH_TERMS, allowance_gb, allowance_kind

_AFFECTED_DATES_FILTER = """snapshot_date IN ('2018-09-02', '2018-10-07', '2018-10-14', '2018-10-21', '2018-10-28',
                                 '2018-11-04', '2018-11-11', '2018-11-18', '2018-12-23', '2018-12-30')"""
_ACCOUNT_STATES_SQL = """
SELECT bill_accnt_key, snapshot_date,
       CASE WHEN mob_gsm_service_status = 'L' THEN coalesce(tier, 'OTHER') ELSE 'NOT_LIVE' END AS state
FROM feature_archive LEFT JOIN mobile USING (mob_promotion_key)
"""

TIER_REPAIR = f"{WITH_TERMS} SELECT * EXCLUDE (snapshot_date) FROM repaired WHERE snapshot_date = '2018-12-30'"

TIER_REPAIR_BACKFILL = (
    f"{WITH_TERMS} SELECT * FROM repaired WHERE {_AFFECTED_DATES_FILTER}"
)

TIER_REPAIR_REJECTS = f"""{WITH_TERMS}
SELECT snapshot_date, mob_promotion_key, promotion_group_lvl4,
       count(*) AS rejected_rows, count(DISTINCT billing_account_key) AS accounts
FROM promoted WHERE lacks_tier AND is_live AND promotion_group_lvl1 = 'SIM Only' AND kind = 'INVALID'
GROUP BY ALL
"""

TIER_REPAIR_COVERAGE = f"""{WITH_TERMS}
SELECT snapshot_date,
       CASE WHEN NOT lacks_tier THEN 'KEPT' WHEN NOT is_live THEN 'NOT_LIVE'
            WHEN has_promotion IS NULL THEN 'NO_PROMOTION' WHEN tier IS NULL THEN 'NO_TIER'
            ELSE 'REPAIRED' END AS outcome,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS share
FROM promoted GROUP BY 1, 2
"""

PROMOTION_ALLOWANCES = f"""
SELECT edw_product_key, promotion_group_lvl4,
       {allowance_kind("promotion_group_lvl4")} AS allowance_kind,
       {allowance_gb("promotion_group_lvl4")} AS allowance_gb,
       (SELECT count(*) FROM account_features
        WHERE mob_promotion_key = edw_product_key AND mob_gsm_service_status = 'L') AS live_accounts
FROM promotions
"""

TIER_CONVERSION = f"""{WITH_TERMS},
counted AS (
    SELECT product_name,
           CASE WHEN NOT lacks_tier THEN x_attr_13 WHEN is_live AND tier IS NOT NULL THEN tier
                ELSE 'UNKNOWN' END AS tier,
           count(*) AS contacts, {CONVERSIONS} AS conversions
    FROM promoted WHERE conversion IN ('Y', 'N') GROUP BY 1, 2
)
SELECT *, conversions / contacts AS conversion_rate,
       conversion_rate / nullif(sum(conversions) OVER product / sum(contacts) OVER product, 0) AS lift
FROM counted WINDOW product AS (PARTITION BY product_name)
"""

TIER_MIGRATION = f"""{WITH_TERMS},
states AS ({_ACCOUNT_STATES_SQL}),
steps AS (
    SELECT snapshot_date AS to_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM feature_archive) QUALIFY previous_date IS NOT NULL
),
origins AS (SELECT * FROM steps JOIN states ON snapshot_date = previous_date),
targets AS (SELECT * FROM steps JOIN states ON snapshot_date = to_date)
SELECT to_date AS snapshot_date, previous_date, coalesce(origins.state, 'ABSENT') AS from_state,
       coalesce(targets.state, 'ABSENT') AS to_state, count(*) AS accounts
FROM origins FULL JOIN targets USING (to_date, previous_date, bill_accnt_key) GROUP BY 1, 2, 3, 4
"""

AFFECTED_SNAPSHOTS = f"SELECT * FROM weekly_snapshots WHERE {_AFFECTED_DATES_FILTER}"

RECORDED_TIER_COUNTS = """
SELECT snapshot_date, CASE WHEN x_attr_13 <> '' THEN x_attr_13 ELSE 'NONE' END AS recorded_tier, count(*) AS row_count
FROM weekly_snapshots GROUP BY ALL
"""

SNAPSHOTS_WITH_PROMOTION = """
SELECT snapshot_date, billing_account_key, mob_promotion_key, promotion_group_lvl1, promotion_group_lvl4
FROM weekly_snapshots LEFT JOIN promotions
  ON mob_promotion_key = edw_product_key AND promotion_product_line LIKE '%Mob%'
"""

OUTDATED_TIERS = f"""{WITH_TERMS}
SELECT snapshot_date, billing_account_key, x_attr_13, promotion_group_lvl1
FROM promoted WHERE starts_with(x_attr_13, 'SIMO') AND NOT contains(promotion_group_lvl1, 'SIM')
"""

REPAIR_DECISIONS = f"""{WITH_TERMS}
SELECT x_attr_13, mob_gsm_service_status, promotion_group_lvl1, prom_group_prev, count(*) AS row_count
FROM repaired GROUP BY ALL
"""

ACCOUNT_TIER_STATES = f"{WITH_TERMS} {_ACCOUNT_STATES_SQL}"

OFFERED_ALLOWANCE_LABELS = f"""
SELECT x_attr_4 AS label, count(*) AS row_count,
       {allowance_kind("x_attr_4")} AS allowance_kind, {allowance_gb("x_attr_4")} AS allowance_gb
FROM responses GROUP BY x_attr_4
"""

OFFERED_GIGABYTES = f"""
SELECT product_name, count(gigabytes) AS offers, CAST(sum(gigabytes) AS DECIMAL(28, 6)) AS offered_gb
FROM (SELECT product_name, {allowance_gb("x_attr_4")} AS gigabytes FROM responses) GROUP BY ALL
"""

STORE_ALL_REPAIRED = f"{WITH_TERMS} SELECT * FROM repaired"
