"""DuckDB reference queries for the intermediate tables."""

from panelwright.plans.analyses_sql import (
    build_baselines_sql,
    build_growth_sql,
    build_impact_sql,
    build_rankings_sql,
    build_period_sql,
)
from panelwright.plans.shared_sql import (
    RANK_SORT_KEY,
    BY_SECTION,
    BY_SERIES,
    FINITE_VALUE,
    HAS_KEY,
    IS_YEAR,
    IS_LOWER_BETTER,
    PERIOD_LIST,
    RECORD_COLUMNS_SQL,
    RESPONSES_CTE,
    VALUE_WITHOUT_NAN,
    build_at_least_as_good_sql,
    build_percent_change_sql,
    score,
)

_OBSERVATION_VALUES = f"(SELECT obs_id, ref_area, indicator_id, time_period, {VALUE_WITHOUT_NAN} AS obs_value FROM observations)"

UNWRAP_RESPONSES = f"""
WITH {RESPONSES_CTE}
SELECT response_id, record_no, record ->> 'DATABASE_ID' AS database_id, record ->> 'INDICATOR' AS indicator,
       record ->> 'COMMENT_TS' AS comment_ts, record ->> 'REF_AREA' AS ref_area,
       record ->> 'TIME_PERIOD' AS time_period, record ->> 'OBS_VALUE' AS obs_value,
       record ->> 'UNIT_MEASURE' AS unit_measure, record ->> 'FREQ' AS freq
FROM raw_records"""

NORMALISE_RECORDS = f"WITH {RESPONSES_CTE} SELECT response_id, record_no, {RECORD_COLUMNS_SQL} FROM usable_fetched"

CAST_VALUE = f"""
WITH {RESPONSES_CTE}
SELECT response_id, record_no, record ->> 'OBS_VALUE' AS sent_text,
       CASE WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN value_type = 'VARCHAR' THEN 'string'
            WHEN value_type = 'NULL' THEN 'json_null' ELSE lower(value_type) END AS json_type,
       if(value_type IS NULL, 0, obs_value) AS obs_value
FROM fetched"""

FILTER_PERIODS = (
    f"SELECT * FROM {_OBSERVATION_VALUES} WHERE time_period IN {PERIOD_LIST}"
)

CAST_PERIOD = f"SELECT * REPLACE (time_period::BIGINT AS time_period) FROM {_OBSERVATION_VALUES} WHERE {IS_YEAR}"

SET_ASIDE_RECORDS = f"""
SELECT *, CASE WHEN ref_area IS NULL THEN 'no_area' WHEN indicator_id IS NULL THEN 'no_indicator'
               WHEN {IS_YEAR} IS NOT TRUE THEN 'bad_period' WHEN isfinite(obs_value) IS NOT TRUE THEN 'no_value'
          END AS reason
FROM {_OBSERVATION_VALUES} WHERE reason IS NOT NULL"""

REQUIRE_ROWS = (
    f"SELECT * FROM {_OBSERVATION_VALUES} WHERE {HAS_KEY} AND isfinite(obs_value)"
)

POLARITY_FLAG = (
    f"SELECT *, {IS_LOWER_BETTER} AS lower_is_better FROM {_OBSERVATION_VALUES}"
)

PREVIOUS_VALUE = f"""
SELECT * REPLACE ({FINITE_VALUE} AS obs_value),
       lag({FINITE_VALUE}) OVER ({BY_SERIES} ORDER BY time_period, obs_id) AS prev_value
FROM ({CAST_PERIOD}) WHERE ref_area IS NOT NULL AND indicator_id IS NOT NULL"""

PERCENT_CHANGE = f"SELECT *, {build_percent_change_sql('obs_value', 'prev_value')} AS growth_rate_pct FROM ({PREVIOUS_VALUE})"

DROP_UNDEFINED_GROWTH = (
    f"SELECT * FROM ({PERCENT_CHANGE}) WHERE growth_rate_pct IS NOT NULL"
)

BASELINE_MEAN = build_baselines_sql("observations")

PERIOD_SLICE = build_period_sql("observations", 2020, "shock_value")

JOIN_SHOCK = f"SELECT * FROM ({BASELINE_MEAN}) LEFT JOIN ({PERIOD_SLICE}) USING (ref_area, indicator_id)"

JOIN_RECOVERY = f"""
SELECT * FROM ({BASELINE_MEAN})
LEFT JOIN ({build_period_sql("observations", 2023, "recovery_value")}) USING (ref_area, indicator_id)"""

RECOVERY_FLAG = f"""
SELECT *, {IS_LOWER_BETTER} AS lower_is_better, coalesce({build_at_least_as_good_sql("recovery_value", "baseline_avg")}, false) AS recovered
FROM ({JOIN_RECOVERY})"""

_RANKABLE = f"({CAST_PERIOD}) WHERE indicator_id IS NOT NULL AND isfinite(obs_value)"

RANK_DESCENDING = f"SELECT *, rank() OVER ({BY_SECTION} ORDER BY obs_value DESC) AS rank FROM {_RANKABLE}"

RANK_BY_POLARITY = f"""
SELECT *, {IS_LOWER_BETTER} AS lower_is_better, rank() OVER ({BY_SECTION} ORDER BY {RANK_SORT_KEY}) AS rank FROM {_RANKABLE}"""

SECTION_BOUNDS = f"""
SELECT *, min(obs_value) OVER ({BY_SECTION}) AS group_min, max(obs_value) OVER ({BY_SECTION}) AS group_max
FROM {_RANKABLE}"""

MINMAX_SCORE = (
    f"SELECT *, {score(BY_SECTION)} AS normalised_score FROM ({SECTION_BOUNDS})"
)

RESULT_COUNTS = f"""
SELECT 'growth_rates' AS dataset, count(*) AS n_rows FROM ({build_growth_sql("observations", "obs_id")})
UNION ALL SELECT 'covid_impact', count(*) FROM ({build_impact_sql("observations")})
UNION ALL SELECT 'rankings', count(*) FROM ({build_rankings_sql("observations")})"""
