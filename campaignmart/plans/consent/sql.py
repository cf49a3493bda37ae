"""DuckDB SQL equivalents of the consent queries."""

from campaignmart.plans.sql import WITH_TERMS

_WITH_FEED = f"""{WITH_TERMS},
feed AS (
    SELECT * EXCLUDE (load_date) FROM feed_history WHERE false
    UNION ALL BY NAME
    SELECT 'TM_REPERMISSION' AS activity, contact_key, address_key, telephone_no AS telephone_number,
           call_consent_validate_flg AS spare_1, call_consent_outcome_cd AS spare_2,
           TIMESTAMP '2019-02-25 06:00:00' AS update_date, update_date AS created_date
    FROM consenting
),
appended AS (
    SELECT * FROM feed_history WHERE load_date <> '2019-02-25' UNION ALL SELECT *, DATE '2019-02-25' FROM feed
),
delivered AS (SELECT * FROM feed_history UNION ALL BY NAME SELECT * FROM feed)
"""
_LOADS_TEMPLATE = """
SELECT load_date, CAST(row_number() OVER (ORDER BY load_date) AS INTEGER) AS position,
       CAST(count(*) OVER () AS INTEGER) AS max_position, count(*) AS row_count,
       position = 2 AND max_position > 3 AS dropped
FROM {history} GROUP BY load_date
"""

CONSENT_FEED = f"{_WITH_FEED} SELECT * FROM feed"

FEED_EXPORT_UNQUOTED = f"""{WITH_TERMS}
SELECT concat(repeat(',', 7), 'TM_REPERMISSION', repeat(',', 9), contact_key, ',', address_key, ',', telephone_no,
              repeat(',', 9), call_consent_validate_flg, ',', call_consent_outcome_cd, ',,') AS line,
       len(string_split(line, ',')) = 31 AND NOT contains(line, chr(10)) AND NOT contains(line, chr(13)) AS exported
FROM consenting
"""

HISTORY_LOADS = _LOADS_TEMPLATE.format(history="feed_history")

PARTITION_RETENTION = f"SELECT *, CASE WHEN dropped THEN 0 ELSE row_count END AS rows_after FROM ({HISTORY_LOADS})"

FEED_HISTORY_ERASURE = """
WITH latest AS (
    SELECT DISTINCT ON (contact_key) contact_key, call_consent_outcome_cd NOT IN ('', 'OC080') AS erased
    FROM consent_responses ORDER BY call_dt DESC NULLS LAST, call_id DESC
)
SELECT load_date, count(*) AS rows_before, count(*) FILTER (erased) AS rows_deleted,
       rows_before - rows_deleted AS rows_after, count(DISTINCT contact_key) FILTER (erased) AS contacts_deleted
FROM feed_history LEFT JOIN latest USING (contact_key) GROUP BY load_date
"""

FEED_DELTA = f"""{WITH_TERMS},
stored AS (
    SELECT DISTINCT contact_key, address_key, nullif(telephone_number, ''), nullif(spare_1, '')
    FROM feed_history WHERE load_date = (SELECT max(load_date) FROM feed_history)
),
fresh AS (
    SELECT DISTINCT contact_key, address_key, nullif(telephone_no, ''), nullif(call_consent_validate_flg, '')
    FROM consenting
),
changed AS (
    SELECT DISTINCT contact_key,
           (SELECT count(*) FROM stored WHERE stored.contact_key = d.contact_key) AS old_details,
           (SELECT count(*) FROM fresh WHERE fresh.contact_key = d.contact_key) AS new_details
    FROM ((FROM stored EXCEPT FROM fresh) UNION (FROM fresh EXCEPT FROM stored)) d WHERE contact_key IS NOT NULL
)
SELECT contact_key,
       CASE WHEN old_details = 0 THEN 'ADDED' WHEN new_details = 0 THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
       old_details, new_details
FROM changed
"""

FEED_VALIDATION = f"""{WITH_TERMS}
SELECT call_id, contact_key, concat_ws(',',
    CASE WHEN contact_key IS NULL THEN 'NO_CONTACT' END,
    CASE WHEN address_key IS NULL THEN 'NO_ADDRESS' END,
    CASE WHEN coalesce(telephone_no, '') = '' THEN 'NO_PHONE'
         WHEN NOT regexp_full_match(telephone_no, '[0-9]{{11}}') OR telephone_no = '00000000000' THEN 'BAD_PHONE' END,
    CASE WHEN coalesce(call_consent_validate_flg, '') NOT IN ('Y', 'N') THEN 'BAD_FLAG' END,
    CASE WHEN count(contact_key) OVER (PARTITION BY contact_key) > 1 THEN 'REPEATED_CONTACT' END) AS problems
FROM (SELECT DISTINCT * FROM consenting) QUALIFY problems <> ''
"""

CONSENT_AT_CONTACT = f"""{WITH_TERMS}
SELECT response_id, r.billing_account_key, call_id, call_dt, call_consent_outcome_cd,
       call_consent_outcome_cd IS NOT DISTINCT FROM 'OC080' AS covered
FROM contacts r LEFT JOIN consent_responses c
  ON c.billing_account_key = r.billing_account_key AND call_dt <= execution_launch_dt
WHERE marketing_channel = 'CALL'
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY call_dt DESC, call_id DESC) = 1
"""

CONTACT_HOUSEHOLDS = """
WITH RECURSIVE
details AS (
    SELECT DISTINCT contact_key, address_key, replace(telephone_no, ' ', '') AS digits,
           CASE WHEN regexp_full_match(digits, '[0-9]{11}') THEN nullif(digits, '00000000000') END AS phone
    FROM consent_responses WHERE contact_key IS NOT NULL
),
links AS (
    SELECT a.contact_key AS origin, b.contact_key AS target FROM details a JOIN details b USING (address_key)
    UNION SELECT a.contact_key, b.contact_key FROM details a JOIN details b USING (phone)
),
reachable AS (
    SELECT contact_key, contact_key AS member FROM details
    UNION SELECT contact_key, target FROM reachable JOIN links ON origin = member
)
SELECT contact_key, min(member) AS group_key, count(DISTINCT member) AS group_size FROM reachable GROUP BY ALL
"""

CONSENTING_CALLS = f"{WITH_TERMS} SELECT * FROM consenting"

PENDING_FEED = CONSENT_FEED

ALL_LOADS = f"{_WITH_FEED} SELECT load_date, created_date, contact_key, address_key, telephone_number FROM delivered"

CONTACT_LOAD_TIMES = f"""{_WITH_FEED}
SELECT contact_key, min(created_date) AS first_loaded, max(created_date) AS last_loaded FROM delivered GROUP BY ALL
"""

HISTORY_WITH_PENDING_LOAD = f"{_WITH_FEED} SELECT * FROM appended"

HISTORY_LINES = """
SELECT load_date, concat_ws(',', *COLUMNS(* EXCLUDE (load_date))) AS line
FROM (SELECT load_date, coalesce(CAST(COLUMNS(* EXCLUDE (update_date, created_date, load_date)) AS VARCHAR), '')
      FROM feed_history)
"""

_IS_SAFE_UNQUOTED = "len(string_split(line, ',')) = 31 AND NOT contains(line, chr(10)) AND NOT contains(line, chr(13))"
_HEADER = "(SELECT upper(array_to_string(list(column_name)[:31], ',')) FROM (DESCRIBE feed_history))"

FEED_DELIVERY_RECONCILE = rf"""
WITH stored AS (SELECT *, {_IS_SAFE_UNQUOTED} AS is_fit FROM ({HISTORY_LINES})),
received AS (
    SELECT CAST(try_strptime(regexp_extract(file_name, '_([0-9]{{8}})_[0-9]{{6}}[.]dat$', 1), '%Y%m%d') AS DATE)
           AS load_date, file_name, regexp_replace(line, '\r$', '') AS record,
           CASE WHEN record NOT IN ('', {_HEADER}) THEN len(string_split(record, ',')) = 31 END AS is_whole
    FROM delivered_lines
),
pairs AS (
    SELECT load_date, line FROM stored WHERE is_fit INTERSECT ALL SELECT load_date, record FROM received WHERE is_whole
)
SELECT load_date, count(DISTINCT file_name) AS files, count(*) FILTER (is_whole) AS delivered_records,
       count(*) FILTER (NOT is_whole) AS malformed_lines, count(is_fit) AS history_rows,
       count(*) FILTER (NOT is_fit) AS unfit_rows, count(is_pair) AS matched,
       history_rows - unfit_rows - matched AS missing, delivered_records - matched AS unexpected,
       CASE WHEN files = 0 THEN 'NOT_DELIVERED' WHEN history_rows = 0 THEN 'NOT_STORED'
            WHEN missing = 0 AND unexpected = 0 AND malformed_lines = 0 THEN 'OK' ELSE 'DIFFERS' END AS status
FROM (FROM stored UNION ALL BY NAME FROM received UNION ALL BY NAME SELECT load_date, true AS is_pair FROM pairs)
GROUP BY load_date
"""

SCHEDULED_PARTNER_FEED = f"""{WITH_TERMS},
lines AS (
    SELECT call_dt, concat(repeat(',', 30), 'TM_REPERMISSION', contact_key, address_key, telephone_no,
                           call_consent_validate_flg, call_consent_outcome_cd) AS line, {_IS_SAFE_UNQUOTED} AS is_fit
    FROM consenting
),
loads AS (
    SELECT CAST(run_time AS DATE) AS load_date, count(line) AS extracted_rows,
           count(*) FILTER (is_fit) AS delivered_records, count(*) FILTER (NOT is_fit) AS held_back_rows,
           CAST(strlen({_HEADER}) + 1 + coalesce(sum(strlen(line) + 1) FILTER (is_fit), 0) AS BIGINT) AS file_bytes
    FROM generate_series(TIMESTAMP '2019-01-28 06:00', TIMESTAMP '2019-02-25 06:00', INTERVAL 7 DAY) runs(run_time)
    LEFT JOIN lines ON call_dt IS NULL OR call_dt < run_time GROUP BY run_time
),
pruned AS (
    SELECT *, CASE WHEN lag(extracted_rows, 3) OVER by_age > 0 THEN load_date - 14 END AS dropped_load,
           CASE WHEN dropped_load IS NULL THEN 0 ELSE lag(extracted_rows, 2) OVER by_age END AS dropped_rows
    FROM loads WINDOW by_age AS (ORDER BY load_date)
)
SELECT *, CAST(sum(extracted_rows - dropped_rows) OVER (ORDER BY load_date) AS BIGINT) AS history_rows FROM pruned
"""

EXPORTED_FEED = f"""{_WITH_FEED}
SELECT * EXCLUDE (update_date, created_date)
         REPLACE (nullif(telephone_number, '') AS telephone_number, nullif(spare_1, '') AS spare_1),
       DATE '2019-02-25' AS load_date
FROM feed
"""

FEED_AUDIT = f"""{_WITH_FEED},
sizes AS (
    SELECT (SELECT count(*) FROM feed) AS extracted, (SELECT count(*) FROM feed_history) AS at_start,
           (SELECT count(*) FROM appended) AS with_load,
           coalesce((SELECT row_count FROM ({_LOADS_TEMPLATE.format(history="appended")}) WHERE dropped), 0) AS pruned
)
SELECT 1 AS step_no, 'extract' AS step, 'consent_feed' AS table_name, 'SUCCESS' AS status,
       extracted AS number_of_records, at_start AS history_rows FROM sizes
UNION ALL SELECT 2, 'history', 'feed_history', 'SUCCESS', extracted, with_load FROM sizes
UNION ALL SELECT 3, 'export', 'consent_feed', 'SUCCESS', extracted, with_load FROM sizes
UNION ALL SELECT 4, 'prune', 'feed_history', 'SUCCESS', pruned, with_load - pruned FROM sizes
"""
