"""DuckDB SQL equivalents of the ingestion and delivery audit queries."""

from panelwright.plans.shared_sql import (
    BY_KEY,
    FILES_CTE,
    IS_YEAR,
    PANEL_CTE,
    RECORD_COLUMNS_SQL,
    RESPONSES_CTE,
    VALUE_WITHOUT_NAN,
)

INGEST_API_PANEL = f"WITH {RESPONSES_CTE} SELECT response_id, record_no, {RECORD_COLUMNS_SQL} FROM api_records"

INGEST_FILE_PANEL = f"WITH {FILES_CTE} SELECT * FROM file_records"

REJECTED_DELIVERIES = f"""
WITH {RESPONSES_CTE}, {FILES_CTE}
SELECT 'api' AS origin, response_id AS origin_id, record_no,
       if(value_type = 'NULL', 'json_null', 'unparsable') AS reason
FROM fetched SEMI JOIN last_attempts USING (response_id) WHERE obs_value IS NULL AND value_type IS NOT NULL
UNION ALL
SELECT 'api', response_id, NULL, outcome FROM last_attempts WHERE outcome <> 'ok'
UNION ALL
SELECT 'file', file_id, NULL, if(file_text IS NULL, 'missing', 'unreadable') FROM files WHERE records IS NULL"""

NORMALISE_RECORDS_LENIENT = f"""
WITH {RESPONSES_CTE}
SELECT response_id, record_no, {RECORD_COLUMNS_SQL},
       CASE WHEN obs_value IS NOT NULL THEN 'ok' WHEN value_type IS NULL THEN 'absent'
            WHEN value_type = 'NULL' THEN 'json_null' ELSE 'unparsable' END AS value_status
FROM fetched"""

UNION_SOURCES = f"""
WITH {RESPONSES_CTE}, {FILES_CTE}
SELECT 'store' AS origin, obs_id AS origin_id, NULL::BIGINT AS record_no, {RECORD_COLUMNS_SQL}
FROM (SELECT * REPLACE ({VALUE_WITHOUT_NAN} AS obs_value) FROM observations)
UNION ALL SELECT 'api', response_id, record_no, {RECORD_COLUMNS_SQL} FROM api_records
UNION ALL SELECT 'file', file_id, record_no, {RECORD_COLUMNS_SQL} FROM file_records"""

FETCH_RETRY_OUTCOMES = f"""
WITH {RESPONSES_CTE}
SELECT request_id, response_id, indicator_id, outcome, attempt_no AS n_attempts,
       ([0, 2, 6][attempt_no])::BIGINT AS backoff_seconds, len(records) AS n_records
FROM last_attempts"""

LIVE_RUN_VERDICTS = f"""
WITH {RESPONSES_CTE},
first_three AS (FROM responses QUALIFY row_number() OVER (PARTITION BY run_id, request_id ORDER BY response_id) <= 3),
answers AS (
    SELECT run_id, request_id, min(response_id) FILTER (document IS NOT NULL) AS response_id
    FROM first_three GROUP BY ALL)
SELECT run_id,
       CASE WHEN bool_or(response_id IS NULL) THEN 'fetch_failed'
            WHEN bool_or(response_id IN (SELECT response_id FROM responses WHERE records IS NULL)) THEN 'bad_shape'
            WHEN bool_or(value_type IS NOT NULL AND obs_value IS NULL) THEN 'bad_value'
            WHEN count(*) FILTER (in_periods) = 0 THEN 'empty'
            WHEN bool_or(in_periods AND indicator_id IS NULL) THEN 'no_indicator'
            ELSE 'ok' END AS verdict,
       count(DISTINCT request_id) AS n_requests,
       CASE WHEN verdict = 'ok' THEN count(*) FILTER (in_periods) END AS n_kept
FROM answers LEFT JOIN fetched USING (response_id) GROUP BY run_id"""

OFFLINE_RUN_VERDICTS = f"""
WITH {FILES_CTE},
faults AS (
    SELECT file_id, min(record_no) FILTER ({IS_YEAR} IS NOT TRUE) AS bad_period,
           min(record_no) FILTER (obs_value IS NULL) AS bad_value,
           min(record_no) FILTER (indicator_id IS NULL) AS no_indicator
    FROM file_records GROUP BY ALL)
SELECT file_id,
       CASE WHEN file_text IS NULL THEN 'missing' WHEN records IS NULL THEN 'unreadable'
            WHEN len(records) = 0 THEN 'empty' WHEN bad_period IS NOT NULL THEN 'bad_period'
            WHEN bad_value IS NOT NULL THEN 'bad_value' WHEN no_indicator IS NOT NULL THEN 'no_indicator'
            ELSE 'ok' END AS verdict,
       len(records) AS n_records, coalesce(bad_period, bad_value, no_indicator) AS first_bad_record
FROM files LEFT JOIN faults USING (file_id)"""

RECEIVED_RECORD_COUNTS = f"""
WITH {RESPONSES_CTE}
SELECT r.indicator_id, count(DISTINCT response_id) AS n_attempts,
       count(DISTINCT response_id) FILTER (records IS NOT NULL) AS n_accepted,
       count(record_no) AS n_received, count(*) FILTER (in_periods) AS n_in_periods
FROM responses r LEFT JOIN fetched USING (response_id) GROUP BY ALL"""

_DECLARED_COUNTS_CTE = """
declared AS (
    SELECT *, len(records) AS n_received,
           CASE WHEN json_type(document, '$.count') IN ('BIGINT', 'UBIGINT') THEN (document ->> 'count')::BIGINT
           END AS n_declared
    FROM responses)"""

TRUNCATED_RESPONSES = f"""
WITH {RESPONSES_CTE}, {_DECLARED_COUNTS_CTE}
SELECT response_id, request_id, indicator_id, n_declared, n_received, n_declared - n_received AS n_lacking
FROM declared WHERE n_declared <> n_received"""

PENDING_REFETCHES = f"""
WITH {RESPONSES_CTE}, {_DECLARED_COUNTS_CTE},
asked AS (
    SELECT database_id, indicator_id, unnest(list_distinct(ref_areas)) AS ref_area, requested_at,
           records IS NOT NULL AND (n_declared > n_received) IS NOT TRUE AS complete
    FROM declared)
SELECT database_id, indicator_id, ref_area, count(*) AS n_attempts, max(requested_at) AS last_requested_at
FROM asked WHERE ref_area IS NOT NULL GROUP BY ALL HAVING NOT bool_or(complete)"""

RESPONSE_FIELD_PROFILE = f"""
WITH {RESPONSES_CTE},
members AS (
    SELECT requested_at, member.key AS field_name, member.type AS kind FROM raw_records, json_each(record) member
    QUALIFY row_number() OVER (PARTITION BY response_id, record_no, member.key ORDER BY member.id DESC) = 1)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind = 'NULL' THEN 'json_null'
            WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind) ELSE 'number' END AS json_type,
       count(*) AS n_records, count(*) / (SELECT count(*) FROM raw_records) * 100 AS share_pct,
       min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM members GROUP BY 1, 2"""

RECONCILE_API_WITH_STORE = f"""
WITH {RESPONSES_CTE}, {PANEL_CTE},
latest AS (
    SELECT ref_area, indicator_id, time_period::BIGINT AS time_period, obs_value AS fetched_value FROM fetched
    WHERE json_type(record, '$.REF_AREA') = 'VARCHAR' AND json_type(record, '$.INDICATOR') = 'VARCHAR'
      AND {IS_YEAR} AND obs_value IS NOT NULL
    QUALIFY row_number() OVER ({BY_KEY} ORDER BY response_id DESC, record_no DESC) = 1)
SELECT ref_area, indicator_id, time_period, if(obs_value IS NULL, 'new', 'changed') AS finding,
       fetched_value, obs_value AS stored_value
FROM latest LEFT JOIN panel USING (ref_area, indicator_id, time_period)
WHERE obs_value IS NULL OR abs(fetched_value - obs_value) > 1e-9 * greatest(abs(fetched_value), abs(obs_value))"""
