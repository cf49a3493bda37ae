"""DuckDB SQL equivalents of the enrichment queries."""

from campaignmart.plans.sql import (
    BROADBAND_GROUP,
    HAS_MERGE_KEY,
    LISTED_PRODUCTS,
    MERGE_KEY,
    WITH_TERMS,
)

_SERVICE_COLUMNS = "bb_product_status, bb_promotion_group_curr, mob_gsm_service_status, mob_promotion_key"
_FEATURE_COLUMNS = f"""bill_accnt_key, {_SERVICE_COLUMNS}, monthly_spend, data_usage_gb, segment, region_name,
               tenure_months, contract_months_left, complaints_90d"""
_FEATURES_JOIN = "LEFT JOIN account_features ON billing_account_key = bill_accnt_key"
_RECEIVED_WEEK_START = "CAST(date_trunc('week', received_dt) AS DATE)"
_FIRST_RUN_DATE = f"CASE WHEN received_dt <= {_RECEIVED_WEEK_START} + INTERVAL 6 HOUR THEN {_RECEIVED_WEEK_START} ELSE {_RECEIVED_WEEK_START} + 7 END"
_ARCHIVE = f"""
SELECT * FROM weekly_snapshots
UNION ALL
SELECT last_day, 'NEW_WEEK_SNAP' || strftime(last_day, '%d%m%y'), billing_account_key, product_name, campaign_id,
       treatment_id, wave_id, execution_launch_dt, marketing_channel, conversion, x_attr_5, x_attr_13, {_SERVICE_COLUMNS},
       monthly_spend, data_usage_gb
FROM cursor_week, cursor_responses {_FEATURES_JOIN}
WHERE product_name IN {LISTED_PRODUCTS} AND last_day NOT IN (SELECT snapshot_date FROM weekly_snapshots)
"""


def _merged(source: str) -> str:
    return f"""
    SELECT response_id, {MERGE_KEY}, CASE WHEN sources = 1 THEN merged ELSE x_attr_5 END AS x_attr_5,
           CASE WHEN sources = 1 THEN 'MERGED' WHEN sources > 1 THEN 'AMBIGUOUS' ELSE 'UNMATCHED' END AS outcome
    FROM responses LEFT JOIN (
        SELECT {MERGE_KEY}, count(DISTINCT response_id) AS sources, first({BROADBAND_GROUP}) AS merged
        FROM ({source}) {_FEATURES_JOIN} GROUP BY ALL
    ) USING ({MERGE_KEY})
    """


WEEKLY_ENRICHMENT = f"""{WITH_TERMS}
SELECT r.*, table_name, create_dt, {_FEATURE_COLUMNS}
FROM registered, cursor_responses r {_FEATURES_JOIN}
WHERE product_name = 'SIMO' AND token = (SELECT strftime(last_day, '%d%m%y') FROM cursor_week)
"""

ATTRIBUTE_MERGE_BACK = WITH_TERMS + _merged(
    f"SELECT * FROM cursor_responses WHERE product_name IN {LISTED_PRODUCTS}"
)

ENRICHMENT_BACKFILL = f"""{WITH_TERMS}
SELECT week_end, product_name, table_name, count(*) AS response_rows, count(table_name) AS stored_rows,
       count(table_name) FILTER (bill_accnt_key IS NOT NULL) AS rows_with_features,
       count(table_name) FILTER (coalesce(x_attr_5, '') = '' AND bb_product_status = 'L') AS fillable_rows
FROM weekly LEFT JOIN registered ON token = strftime(week_end, '%d%m%y') {_FEATURES_JOIN}
WHERE product_name IN {LISTED_PRODUCTS} AND week_end IS NOT NULL GROUP BY ALL
"""

LATE_RESPONSE_CATCHUP = f"""{WITH_TERMS}
SELECT response_id, product_name, billing_account_key, week_end, {_FIRST_RUN_DATE} AS catchup_date,
       CAST((catchup_date - (week_end + 1)) // 7 AS INTEGER) AS weeks_late, bb_product_status, mob_gsm_service_status
FROM contacts {_FEATURES_JOIN} WHERE product_name IN {LISTED_PRODUCTS} AND received_dt > week_end + INTERVAL 30 HOUR
"""

SNAPSHOT_APPEND = f"""{WITH_TERMS}
SELECT snapshot_date, count(*) AS row_count, count(*) FILTER (mob_gsm_service_status = 'L') AS live_mobile_rows,
       CAST(sum(monthly_spend) AS DECIMAL(20, 2)) AS total_spend
FROM ({_ARCHIVE}) GROUP BY ALL
"""

POINT_IN_TIME_ENRICHMENT = f"""{WITH_TERMS}
SELECT response_id, billing_account_key, snapshot_date,
       CAST(CAST(execution_launch_dt AS DATE) - snapshot_date AS INTEGER) AS age_days, {_SERVICE_COLUMNS}, monthly_spend
FROM contacts LEFT JOIN feature_archive
  ON bill_accnt_key = billing_account_key AND snapshot_date < CAST(execution_launch_dt AS DATE)
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY snapshot_date DESC) = 1
"""

ASOF_SNAPSHOT = """
SELECT response_id, billing_account_key, execution_launch_dt, weekly_tab_name AS table_name, created_dt AS create_dt
FROM responses, snapshot_registry
WHERE product_name = 'SIMO' AND CAST(created_dt AS DATE) = (
    SELECT CAST(max(created_dt) AS DATE) - 7 FROM snapshot_registry
    WHERE created_dt <= (SELECT max(execution_launch_dt) FROM responses)
)
"""

SNAPSHOT_REGISTRY_CHECK = f"""{WITH_TERMS}
SELECT week_end, token, response_rows, coalesce(registry_rows, 0) AS registry_rows,
       CASE WHEN registry_rows IS NULL THEN 'MISSING' WHEN registry_rows = 1 THEN 'OK' ELSE 'AMBIGUOUS' END AS status,
       table_name, create_dt
FROM (SELECT week_end, strftime(week_end, '%d%m%y') AS token, count(*) AS response_rows
      FROM weekly WHERE week_end IS NOT NULL GROUP BY ALL)
LEFT JOIN registered USING (token)
"""

FEATURE_COLUMN_PROFILE = """
SELECT column_name,
       CASE WHEN column_name NOT IN (SELECT column_name FROM (DESCRIBE feature_archive)) THEN 'NOT_ARCHIVED'
            WHEN column_name ILIKE '%ID' THEN 'ID_SUFFIX' WHEN column_name ILIKE 'ST_%' THEN 'ST_PREFIX'
            ELSE 'KEPT' END AS verdict,
       (SELECT count(*) FROM account_features) - filled_rows AS null_rows, distinct_values
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM account_features) ON * INTO NAME column_name VALUE filled_rows)
JOIN (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM account_features)
      ON * INTO NAME column_name VALUE distinct_values) USING (column_name)
"""

FEATURE_STALENESS = WITH_TERMS + " UNION ALL ".join(f"""
    SELECT week_end, '{name}' AS feature, count(*) AS compared,
           count(*) FILTER (a.{name} IS DISTINCT FROM f.{name}) AS differing, differing / compared AS differing_share
    FROM contacts JOIN account_features f ON f.bill_accnt_key = billing_account_key
    JOIN feature_archive a ON a.bill_accnt_key = billing_account_key AND snapshot_date = week_end
    GROUP BY week_end
    """ for name in _SERVICE_COLUMNS.split(", "))

FEATURE_CHANGE_HISTORY = f"""
SELECT bill_accnt_key, min(snapshot_date) AS valid_from,
       lead(min(snapshot_date)) OVER (PARTITION BY bill_accnt_key ORDER BY min(snapshot_date)) AS valid_to,
       {_SERVICE_COLUMNS}, count(*) AS snapshots
FROM (SELECT *, row_number() OVER (PARTITION BY bill_accnt_key ORDER BY snapshot_date)
              - row_number() OVER (PARTITION BY bill_accnt_key, {_SERVICE_COLUMNS} ORDER BY snapshot_date) AS island
      FROM feature_archive)
GROUP BY bill_accnt_key, {_SERVICE_COLUMNS}, island
"""

FEATURE_DRIFT = """
WITH observed AS (
    SELECT snapshot_date AS seen_on, feature, bin
    FROM (SELECT snapshot_date, bb_product_status, bb_promotion_group_curr, mob_gsm_service_status, segment,
                 CAST(contract_months_left AS VARCHAR) AS contract_months_left,
                 CAST(complaints_90d AS VARCHAR) AS complaints_90d
          FROM feature_archive)
    UNPIVOT INCLUDE NULLS (bin FOR feature IN (COLUMNS(* EXCLUDE (snapshot_date))))
),
dates AS (SELECT DISTINCT snapshot_date, min(snapshot_date) OVER () AS earliest FROM feature_archive),
counted AS (
    SELECT snapshot_date, feature, bin,
           count(*) FILTER (seen_on = snapshot_date) + 1 AS a, count(*) FILTER (seen_on = earliest) + 1 AS b
    FROM dates JOIN observed ON seen_on IN (snapshot_date, earliest) WHERE snapshot_date > earliest GROUP BY 1, 2, 3
),
shares AS (
    SELECT *, a / sum(a) OVER same AS p, b / sum(b) OVER same AS q
    FROM counted WINDOW same AS (PARTITION BY snapshot_date, feature)
)
SELECT snapshot_date, feature, count(*) AS bins, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY ALL
"""

MERGE_KEY_CONFLICTS = f"""
SELECT {MERGE_KEY}, count(*) AS row_count, count(DISTINCT response_id) AS versions,
       count(DISTINCT coalesce(x_attr_5, '')) AS attr_values,
       CASE WHEN versions = 1 THEN 'COPIES' WHEN attr_values = 1 THEN 'AGREEING' ELSE 'CONFLICTING' END AS kind
FROM responses WHERE {HAS_MERGE_KEY} GROUP BY {MERGE_KEY} HAVING count(*) > 1
"""

DAILY_LAUNCHES = """
SELECT CAST(execution_launch_dt AS DATE) AS calendar_date, count(*) AS row_count FROM responses GROUP BY ALL
"""

LAUNCH_DAY_WINDOWS = f"""
SELECT calendar_date, row_count, week_start_date - 5 AS first_day, week_start_date + 1 AS last_day
FROM ({DAILY_LAUNCHES}) LEFT JOIN calendar_days USING (calendar_date)
"""

DUE_AND_FIRST_RUNS = f"""{WITH_TERMS}
SELECT week_end + 1 AS due_date, {_FIRST_RUN_DATE} AS first_run_date, count(*) AS row_count FROM weekly GROUP BY ALL
"""

LAUNCH_WEEK_TOKENS = f"""{WITH_TERMS}
SELECT week_end, count(*) AS row_count, strftime(week_end, '%d%m%y') AS token FROM weekly GROUP BY ALL
"""

SOURCE_TABLE_TOKENS = """
SELECT source_table, snapshot_date, count(*) AS row_count, right(upper(trim(source_table, ' ')), 6) AS token,
       token = strftime(snapshot_date, '%d%m%y') AS is_consistent
FROM weekly_snapshots GROUP BY source_table, snapshot_date
"""

CURSOR_WEEK_RESPONSES = f"{WITH_TERMS} SELECT * FROM cursor_responses WHERE product_name IN {LISTED_PRODUCTS}"

RESPONSES_WITH_SNAPSHOT = f"""{WITH_TERMS}
SELECT response_id, week_end, table_name, create_dt
FROM weekly LEFT JOIN registered ON token = strftime(week_end, '%d%m%y')
"""

CARRIED_FEATURES = f"SELECT {_FEATURE_COLUMNS} FROM account_features"

RESPONSES_WITH_FEATURES = f"""
SELECT response_id, product_name, billing_account_key, {_FEATURE_COLUMNS} FROM responses {_FEATURES_JOIN}
"""

BROADBAND_GROUPS = f"SELECT response_id, x_attr_5, {BROADBAND_GROUP} AS broadband_group FROM responses {_FEATURES_JOIN}"

ALL_WEEKS_MERGED = (
    f"SELECT * EXCLUDE (outcome) FROM ({_merged('SELECT * FROM responses')})"
)

ARCHIVED_WEEK = f"{WITH_TERMS} SELECT * FROM ({_ARCHIVE}) WHERE snapshot_date = (SELECT last_day FROM cursor_week)"
