"""DuckDB SQL for the expected results of the response table queries."""

from campaignmart.plans.sql import (
    CONTRACT_END,
    HAS_MERGE_KEY,
    LISTED_PRODUCTS,
    MERGE_KEY,
    WITH_TERMS,
)

LIST_PARTITIONED_WRITE = f"""{WITH_TERMS}
SELECT product_name, listed_products.product_name IS NOT NULL AS accepted, count(response_id) AS row_count,
       min(execution_launch_dt) AS first_launch, max(execution_launch_dt) AS last_launch
FROM responses FULL JOIN listed_products USING (product_name) GROUP BY 1, 2
"""

UPDATE_WHERE = f"""{WITH_TERMS}
SELECT response_id, coalesce(l.product_name, r.product_name) AS product_name,
       coalesce(l.product_name <> r.product_name, false) AS updated
FROM responses r LEFT JOIN listed_products l
  ON lower(l.product_name) = lower(trim(r.product_name, ' ')) AND regexp_full_match(r.product_name, '[ -~]*')
"""

DELETE_WHERE = """
SELECT response_id, product_name, execution_launch_dt, conversion
FROM responses WHERE (conversion = 'N' AND execution_launch_dt < '2019-01-14') IS NOT TRUE
"""

INSERT_IF_ABSENT = f"""
WITH loaded AS (SELECT * FROM responses WHERE received_dt < '2019-02-04')
SELECT response_id, {MERGE_KEY}, false AS inserted FROM loaded
UNION ALL
SELECT response_id, {MERGE_KEY}, true FROM responses ANTI JOIN loaded USING ({MERGE_KEY})
WHERE received_dt >= '2019-02-04'
"""

RESPONSE_UPSERT = f"""{WITH_TERMS}
SELECT {MERGE_KEY}, response_id, received_dt, conversion, x_attr_5, count(*) OVER (PARTITION BY {MERGE_KEY}) AS versions
FROM contacts WHERE {HAS_MERGE_KEY}
QUALIFY row_number() OVER (PARTITION BY {MERGE_KEY} ORDER BY received_dt DESC, response_id DESC) = 1
"""

ALL_RESPONSES = "SELECT * FROM responses"

NAMED_ATTRIBUTES = """
SELECT response_id, billing_account_key, product_name, x_attr_1 AS customer_segment, x_attr_2 AS region,
       x_attr_3 AS contract_end, x_attr_4 AS offered_allowance, x_attr_5 AS previous_broadband_group,
       x_attr_13 AS previous_mobile_tier, x_attr_25 AS agent_note
FROM responses
"""

READINESS_COUNTS = f"""
SELECT count(*) AS row_count, count(*) FILTER (product_name IN {LISTED_PRODUCTS}) AS listed_rows,
       count(execution_launch_dt) AS launched_rows, count(*) FILTER ({HAS_MERGE_KEY}) AS keyed_rows,
       count(*) FILTER (conversion IN ('Y', 'N')) AS decided_rows
FROM responses
"""

WEEKLY_RANGES = f"""{WITH_TERMS}
SELECT week_end, min(response_id) AS min_response_id, max(response_id) AS max_response_id,
       min(received_dt) AS first_received, max(received_dt) AS last_received
FROM weekly GROUP BY ALL
"""

CAMPAIGN_WEEKS = f"""{WITH_TERMS}
SELECT campaign_id, string_agg(week_end, ',' ORDER BY week_end) AS weeks
FROM (SELECT DISTINCT campaign_id, week_end FROM weekly WHERE campaign_id IS NOT NULL AND week_end IS NOT NULL)
GROUP BY campaign_id
"""

CONTRACT_ENDS_BY_MONTH = f"""
SELECT CAST(date_trunc('month', {CONTRACT_END}) AS DATE) AS contract_end_month, count(*) AS row_count
FROM responses GROUP BY ALL
"""

LAST_ARRIVAL = """
SELECT response_id, product_name, execution_launch_dt, received_dt
FROM responses ORDER BY received_dt DESC, response_id DESC LIMIT 1
"""

LARGEST_CAMPAIGNS = """
SELECT campaign_id, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, campaign_id NULLS LAST) AS position
FROM responses GROUP BY campaign_id QUALIFY position <= 20
"""

RELOAD_WITHOUT_COPIES = "SELECT DISTINCT * FROM responses"
