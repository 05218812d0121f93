"""DuckDB reference queries for the streaming jobs' output tables once all input has been processed."""

from panelwright.plans.revisions_sql import build_panel_growth_sql
from panelwright.plans.shared_sql import (
    RANK_SORT_KEY,
    BY_SECTION,
    FEED_CTE,
    FINITE_VALUE,
    IMPACT_MEASURES,
    RESPONSES_CTE,
    readings,
    score,
)

_CURRENT_VALUES_CTE = (
    f"{FEED_CTE}, in_force AS (FROM deciding WHERE obs_value IS NOT NULL)"
)

STREAM_INGEST_RESPONSES = f"""
WITH {RESPONSES_CTE}
SELECT response_id, record_no, requested_at, ref_area, indicator_id, time_period, obs_value
FROM usable_fetched WHERE in_periods"""

STREAM_FETCH_HEALTH = """
SELECT time_bucket(INTERVAL 15 MINUTE, requested_at) - to_minutes(back) AS window_start, count(*) AS n_attempts,
       count(*) FILTER (http_status IS NULL OR http_status >= 400) AS n_errors,
       count(*) FILTER (error_kind = 'timeout') AS n_timeouts, n_errors / n_attempts * 100 AS error_pct,
       avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms)::BIGINT AS max_elapsed_ms
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM api_responses) GROUP BY 1"""

STREAM_UPSERT_PANEL = f"""
WITH {_CURRENT_VALUES_CTE} SELECT ref_area, indicator_id, time_period, obs_value, revision_id, published_at FROM in_force"""

STREAM_GROWTH_RATES = f"WITH {_CURRENT_VALUES_CTE} {build_panel_growth_sql('in_force')}"

STREAM_SHOCK_IMPACT = f"""
WITH {_CURRENT_VALUES_CTE} SELECT *, {IMPACT_MEASURES} FROM ({readings("in_force")}) WHERE baseline_avg IS NOT NULL"""

STREAM_SECTION_LEADERS = f"""
WITH {_CURRENT_VALUES_CTE}
SELECT indicator_id, time_period, ref_area, obs_value, rank() OVER ({BY_SECTION} ORDER BY {RANK_SORT_KEY}) AS rank,
       {score(BY_SECTION)} AS normalised_score
FROM in_force QUALIFY rank <= 10"""

STREAM_RANGE_ALERTS = f"""
SELECT DISTINCT revision_id,
       CASE WHEN i.indicator_id IS NULL THEN 'unknown_indicator'
            WHEN isfinite(obs_value) AND obs_value < valid_min AND NOT isnan(valid_min) THEN 'below_min'
            WHEN isfinite(obs_value) AND obs_value > valid_max THEN 'above_max' END AS alert_kind,
       published_at, ref_area, r.indicator_id, time_period, {FINITE_VALUE} AS obs_value
FROM revisions r LEFT JOIN indicators i ON r.indicator_id = i.indicator_id WHERE alert_kind IS NOT NULL"""

STREAM_RELEASE_SESSIONS = """
WITH marked AS (
    SELECT *, published_at - lag(published_at) OVER (PARTITION BY indicator_id ORDER BY published_at)
              > INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM revisions WHERE indicator_id IS NOT NULL)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY indicator_id ORDER BY published_at) AS release_no FROM marked)
SELECT indicator_id, min(published_at) AS first_published_at, max(published_at) AS last_published_at,
       count(*) AS n_revisions, count(*) FILTER (isfinite(obs_value) IS NOT TRUE) AS n_withdrawn,
       count(*) FILTER (received_at > published_at + INTERVAL 1 HOUR) AS n_late
FROM numbered GROUP BY indicator_id, release_no"""
