"""DuckDB SQL fragments shared across queries."""

from panelwright import schema

RECORD_COLUMNS_SQL = ", ".join(schema.RECORD_COLUMNS)
LABEL_COLUMNS_SQL = ", ".join(schema.LABEL_COLUMNS)
PERIOD_LIST = "('2018', '2019', '2020', '2021', '2022', '2023')"
IS_YEAR = "regexp_full_match(time_period, '[0-9]{4}')"
HAS_KEY = f"ref_area IS NOT NULL AND indicator_id IS NOT NULL AND {IS_YEAR}"
FINITE_VALUE = "CASE WHEN isfinite(obs_value) THEN obs_value END"
VALUE_WITHOUT_NAN = "CASE WHEN NOT isnan(obs_value) THEN obs_value END"
IS_LOWER_BETTER = "coalesce(indicator_id IN (SELECT indicator_id FROM indicators WHERE lower_is_better), false)"
RANK_SORT_KEY = f"CASE WHEN {IS_LOWER_BETTER} THEN obs_value ELSE -obs_value END"
BY_SERIES = "PARTITION BY ref_area, indicator_id"
BY_SECTION = "PARTITION BY indicator_id, time_period"
BY_KEY = "PARTITION BY ref_area, indicator_id, time_period"


def build_percent_change_sql(value: str, base: str) -> str:
    return f"""CASE WHEN {base} <> 0 THEN ({value} - {base}) / {base} * 100
                    WHEN {base} = 0 AND {value} > 0 THEN 'inf'::DOUBLE
                    WHEN {base} = 0 AND {value} < 0 THEN '-inf'::DOUBLE END"""


def build_at_least_as_good_sql(value: str, target: str) -> str:
    return f"""(abs({value} - {target}) <= 1e-9 * greatest(abs({value}), abs({target}))
                OR CASE WHEN {IS_LOWER_BETTER} THEN {value} <= {target} ELSE {value} >= {target} END)"""


def score(window: str) -> str:
    low = f"min(obs_value) OVER ({window})"
    high = f"max(obs_value) OVER ({window})"
    return f"CASE WHEN {high} = {low} THEN 50 ELSE (obs_value - {low}) / ({high} - {low}) * 100 END"


def readings(table: str) -> str:
    """Build SQL that computes the baseline, shock and recovery values for each series in a panel."""
    return f"""
        SELECT ref_area, indicator_id,
               avg(obs_value) FILTER (time_period IN (2018, 2019)) AS baseline_avg,
               max(obs_value) FILTER (time_period = 2020) AS shock_value,
               max(obs_value) FILTER (time_period = 2023) AS recovery_value
        FROM {table} GROUP BY ALL"""


IMPACT_MEASURES = f"""
    {build_percent_change_sql("shock_value", "baseline_avg")} AS shock_change_pct,
    coalesce({build_at_least_as_good_sql("recovery_value", "baseline_avg")}, false) AS recovered"""

PANEL_CTE = f"""
panel_records AS (
    SELECT * REPLACE (time_period::BIGINT AS time_period) FROM (
        FROM observations WHERE {HAS_KEY} AND isfinite(obs_value)
        QUALIFY row_number() OVER ({BY_KEY} ORDER BY obs_id DESC) = 1)),
panel AS (SELECT ref_area, indicator_id, time_period, obs_value FROM panel_records)"""

YEAR_PAIRS_CTE = """
year_pairs AS (
    SELECT p.*, q.obs_value AS prev_value FROM panel p JOIN panel q
      ON p.ref_area = q.ref_area AND p.indicator_id = q.indicator_id AND p.time_period = q.time_period + 1)"""

FEED_CTE = f"""
feed AS (
    SELECT DISTINCT revision_id, published_at, received_at, ref_area, indicator_id,
           time_period::BIGINT AS time_period, {FINITE_VALUE} AS obs_value
    FROM revisions WHERE {HAS_KEY}),
deciding AS (FROM feed QUALIFY row_number() OVER ({BY_KEY} ORDER BY published_at DESC, revision_id DESC) = 1)"""


def _build_object_array_sql(array: str) -> str:
    return f"""CASE WHEN json_type({array}) = 'ARRAY'
                     AND len(list_filter(json_type({array}, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
                    THEN json_extract({array}, '$[*]') END"""


RESPONSES_CTE = rf"""
documents AS (
    SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body::JSON END AS document FROM api_responses),
unwrapped AS (
    SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document -> '$.value' ELSE document END AS payload
    FROM documents),
responses AS (SELECT *, {_build_object_array_sql("payload")} AS records FROM unwrapped),
raw_records AS (
    SELECT response_id, requested_at, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
    FROM responses),
valued AS (
    SELECT *, json_type(record, '$.OBS_VALUE') AS value_type,
           json_type(record, '$.TIME_PERIOD') = 'VARCHAR' AND (record ->> 'TIME_PERIOD') IN {PERIOD_LIST} AS in_periods,
           CASE WHEN regexp_full_match(record ->> 'OBS_VALUE', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trim(record ->> 'OBS_VALUE') AS DOUBLE) END AS obs_value
    FROM raw_records),
fetched AS (
    SELECT * REPLACE ({FINITE_VALUE} AS obs_value),
           if(json_exists(record, '$.DATABASE_ID'), record ->> 'DATABASE_ID', '') AS database_id,
           if(json_exists(record, '$.INDICATOR'), record ->> 'INDICATOR', '') AS indicator_id,
           if(json_exists(record, '$.COMMENT_TS'), record ->> 'COMMENT_TS', '') AS indicator_name,
           if(json_exists(record, '$.REF_AREA'), record ->> 'REF_AREA', '') AS ref_area,
           ref_area AS ref_area_name,
           if(json_exists(record, '$.TIME_PERIOD'), record ->> 'TIME_PERIOD', '') AS time_period,
           if(json_exists(record, '$.UNIT_MEASURE'), record ->> 'UNIT_MEASURE', '') AS unit_measure,
           if(json_exists(record, '$.FREQ'), record ->> 'FREQ', '') AS freq
    FROM valued),
usable_fetched AS (
    SELECT * REPLACE (coalesce(obs_value, 0) AS obs_value)
    FROM fetched WHERE fetched.obs_value IS NOT NULL OR value_type IS NULL),
attempts AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY response_id) AS attempt_no
    FROM responses QUALIFY attempt_no <= 3),
last_attempts AS (
    SELECT *, CASE WHEN records IS NOT NULL THEN 'ok' WHEN document IS NOT NULL THEN 'bad_shape'
                   WHEN attempt_no = 3 THEN 'exhausted' ELSE 'interrupted' END AS outcome
    FROM attempts
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY document IS NULL, if(document IS NULL, -attempt_no, attempt_no)) = 1),
api_records AS (FROM usable_fetched WHERE in_periods AND response_id IN (SELECT response_id FROM last_attempts))"""

FILES_CTE = f"""
file_documents AS (SELECT *, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS document FROM record_files),
files AS (SELECT *, {_build_object_array_sql("document")} AS records FROM file_documents),
file_records AS (
    SELECT file_id, record_no,
           record ->> 'database_id' AS database_id, record ->> 'indicator_id' AS indicator_id,
           record ->> 'indicator_name' AS indicator_name, record ->> 'ref_area' AS ref_area,
           record ->> 'ref_area_name' AS ref_area_name, record ->> 'time_period' AS time_period,
           CASE WHEN json_type(record, '$.obs_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (record ->> 'obs_value')::DOUBLE END AS obs_value,
           record ->> 'unit_measure' AS unit_measure, record ->> 'freq' AS freq
    FROM (SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record FROM files))"""
