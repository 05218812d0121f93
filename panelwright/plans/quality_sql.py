"""DuckDB SQL equivalents of the data quality queries."""

from panelwright.plans.settings import DATABASE_ID
from panelwright.plans.shared_sql import (
    FINITE_VALUE,
    IS_YEAR,
    LABEL_COLUMNS_SQL,
    PERIOD_LIST,
    VALUE_WITHOUT_NAN,
)

_DOTTED_IDS_CTE = """
dotted AS (
    SELECT *, replace(if(starts_with(indicator_id, database_id || '_'), indicator_id[length(database_id) + 2:],
                         indicator_id), '_', '.') AS dotted_id
    FROM indicators)"""

SELECT_SERIES = f"""
SELECT * REPLACE ({VALUE_WITHOUT_NAN} AS obs_value) FROM observations
WHERE database_id = '{DATABASE_ID}' AND time_period IN {PERIOD_LIST}
  AND indicator_id IN (SELECT indicator_id FROM indicators WHERE tracked)
  AND ref_area IN (SELECT ref_area FROM areas WHERE tracked)"""

PANEL_SUMMARY = f"""
SELECT count(*) AS n_rows, count(DISTINCT indicator_id) AS n_indicators, count(DISTINCT ref_area) AS n_areas,
       count(DISTINCT (ref_area, indicator_id)) FILTER (ref_area IS NOT NULL AND indicator_id IS NOT NULL) AS n_series,
       (min(time_period) FILTER ({IS_YEAR}))::BIGINT AS first_year,
       (max(time_period) FILTER ({IS_YEAR}))::BIGINT AS last_year,
       count(*) FILTER (isfinite(obs_value) IS NOT TRUE) AS n_missing_values
FROM observations"""

VALIDATE_OBSERVATIONS = f"""
SELECT obs_id, 'no_area' AS rule_name FROM observations WHERE coalesce(ref_area, '') = ''
UNION SELECT obs_id, 'unknown_area' FROM observations ANTI JOIN areas USING (ref_area) WHERE ref_area <> ''
UNION SELECT obs_id, 'no_indicator' FROM observations WHERE coalesce(indicator_id, '') = ''
UNION SELECT obs_id, 'unknown_indicator' FROM observations ANTI JOIN indicators USING (indicator_id)
      WHERE indicator_id <> ''
UNION SELECT obs_id, 'bad_period' FROM observations WHERE {IS_YEAR} IS NOT TRUE
UNION SELECT obs_id, 'not_annual' FROM observations WHERE freq IS DISTINCT FROM 'A'
UNION SELECT obs_id, 'no_value' FROM observations WHERE isfinite(obs_value) IS NOT TRUE
UNION SELECT obs_id, 'out_of_range' FROM observations JOIN indicators USING (indicator_id)
      WHERE isfinite(obs_value)
        AND (obs_value < valid_min AND NOT isnan(valid_min) OR obs_value > valid_max AND NOT isnan(valid_max))"""

DUPLICATE_KEY_REPORT = f"""
SELECT ref_area, indicator_id, time_period, count(*) AS n_rows, count(DISTINCT obs_id) AS n_ids,
       count(DISTINCT {FINITE_VALUE}) AS n_values, min({FINITE_VALUE}) AS min_value, max({FINITE_VALUE}) AS max_value,
       CASE WHEN n_values > 1 THEN 'conflict' WHEN n_ids > 1 THEN 'resent' ELSE 'redelivered' END AS repeat_kind
FROM observations WHERE ref_area IS NOT NULL AND indicator_id IS NOT NULL AND time_period IS NOT NULL
GROUP BY ref_area, indicator_id, time_period HAVING n_rows > 1"""

CANONICAL_LABELS = """
WITH uses AS (
    SELECT 'area' AS code_kind, ref_area AS code, ref_area_name AS name, obs_id FROM observations
    UNION SELECT 'indicator', indicator_id, indicator_name, obs_id FROM observations),
winners AS (
    SELECT code_kind, code, name AS winner FROM uses WHERE name <> '' AND name <> code GROUP BY code_kind, code, name
    QUALIFY row_number() OVER (PARTITION BY code_kind, code ORDER BY count(*) DESC, max(obs_id) DESC) = 1)
SELECT code_kind, code, coalesce(winner, code) AS canonical_name,
       count(DISTINCT name) FILTER (name <> '' AND name <> code) AS n_names, count(*) AS n_rows,
       count(*) FILTER (name IS DISTINCT FROM coalesce(winner, code)) AS n_other_rows
FROM uses LEFT JOIN winners USING (code_kind, code) WHERE code IS NOT NULL GROUP BY ALL"""

HARMONISE_CODES = f"""
WITH {_DOTTED_IDS_CTE},
first_dotted AS (FROM dotted QUALIFY indicator_id = min(indicator_id) OVER (PARTITION BY dotted_id))
SELECT obs_id, coalesce(a.ref_area, b.ref_area, o.ref_area) AS ref_area,
       coalesce(if(a.ref_area IS NULL, b.area_name, a.area_name), o.ref_area_name) AS ref_area_name,
       coalesce(i.indicator_id, d.indicator_id, o.indicator_id) AS indicator_id,
       coalesce(if(i.indicator_id IS NULL, d.indicator_name, i.indicator_name), o.indicator_name) AS indicator_name,
       CASE WHEN a.ref_area IS NOT NULL THEN 'exact' WHEN b.ref_area IS NOT NULL THEN 'repaired'
            ELSE 'none' END AS area_match,
       CASE WHEN i.indicator_id IS NOT NULL THEN 'exact' WHEN d.indicator_id IS NOT NULL THEN 'repaired'
            ELSE 'none' END AS indicator_match
FROM (SELECT DISTINCT obs_id, {LABEL_COLUMNS_SQL} FROM observations) o
LEFT JOIN areas a ON a.ref_area = o.ref_area
LEFT JOIN areas b
  ON b.ref_area = translate(trim(o.ref_area, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
LEFT JOIN indicators i ON i.indicator_id = o.indicator_id
LEFT JOIN first_dotted d ON d.dotted_id = o.indicator_id"""

POLARITY_LIST_CHECK = f"""
WITH {_DOTTED_IDS_CTE}
SELECT *, n_rows = 0 AS unmatched FROM (
    SELECT indicator_id, dotted_id,
           (SELECT count(*) FROM observations o WHERE o.indicator_id = d.indicator_id) AS n_rows,
           (SELECT count(*) FROM observations o WHERE o.indicator_id = d.dotted_id) AS n_dotted_rows
    FROM dotted d WHERE lower_is_better)"""

PANEL_COMPLETENESS = """
WITH expected AS (
    SELECT indicator_id, unnest(generate_series(2018, 2023)) AS year, ref_area, macro_region
    FROM indicators JOIN areas USING (tracked) WHERE tracked),
reported AS (
    SELECT ref_area, indicator_id, time_period AS period, bool_or(isfinite(obs_value) IS TRUE) AS has_value
    FROM observations GROUP BY ALL)
SELECT e.indicator_id, year AS time_period, coalesce(macro_region, 'unknown') AS macro_region, count(*) AS n_expected,
       count(*) FILTER (has_value) AS n_present, count(*) FILTER (NOT has_value) AS n_valueless,
       n_present / n_expected * 100 AS coverage_pct
FROM expected e
LEFT JOIN reported r ON e.ref_area = r.ref_area AND e.indicator_id = r.indicator_id AND period = year::VARCHAR
GROUP BY 1, 2, 3"""
