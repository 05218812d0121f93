"""DuckDB SQL equivalents of the run and export queries."""

from panelwright.plans.analyses_sql import (
    build_growth_sql,
    build_impact_sql,
    build_rankings_sql,
)
from panelwright.plans.shared_sql import (
    FILES_CTE,
    FINITE_VALUE,
    IS_YEAR,
    PANEL_CTE,
    RESPONSES_CTE,
    VALUE_WITHOUT_NAN,
)
from panelwright.plans.steps_sql import RESULT_COUNTS
from panelwright.schema import RECORD_TYPES


def _build_run_export_sql(source_cte: str, table: str, arrival_order: str) -> str:
    return f"""
    WITH {source_cte},
    results AS (
        SELECT 'growth_rates' AS dataset, *, growth_rate_pct AS figure FROM ({build_growth_sql(table, arrival_order)})
        UNION ALL BY NAME
        SELECT 'covid_impact' AS dataset, *, shock_change_pct AS figure FROM ({build_impact_sql(table)})
        UNION ALL BY NAME
        SELECT 'rankings' AS dataset, *, normalised_score AS figure FROM ({build_rankings_sql(table)}))
    SELECT dataset, file_format, nullif(ref_area, '') AS ref_area, nullif(indicator_id, '') AS indicator_id,
           time_period, CASE WHEN file_format = 'csv' OR isfinite(figure) THEN figure END AS result_value,
           rank, recovered
    FROM (SELECT *, unnest(['json', 'csv']) AS file_format FROM results)"""


LIVE_RUN_EXPORT = _build_run_export_sql(
    RESPONSES_CTE, "api_records", "response_id, record_no"
)

OFFLINE_RUN_EXPORT = _build_run_export_sql(
    FILES_CTE, "file_records", "file_id, record_no"
)

EXPORT_RESULTS = f"""
SELECT row_number() OVER (ORDER BY list_position(['growth_rates', 'covid_impact', 'rankings'], dataset),
                                   file_format DESC) AS output_no,
       dataset, file_format, dataset || '.' || file_format AS output_name, n_rows
FROM (SELECT *, unnest(['json', 'csv']) AS file_format FROM ({RESULT_COUNTS}))"""

EXPORT_PANEL_JSON = f"SELECT * REPLACE ({FINITE_VALUE} AS obs_value) FROM observations"

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name, dtype in RECORD_TYPES.items()
    if dtype == "string"
)

EXPORT_PANEL_CSV = f"SELECT * REPLACE ({VALUE_WITHOUT_NAN} AS obs_value, {_EMPTY_AS_NULL}) FROM observations"

SORT_PANEL = f"""
SELECT row_number() OVER (ORDER BY ref_area NULLS LAST, indicator_id NULLS LAST, time_period, obs_id) AS row_no,
       ref_area, indicator_id, time_period::BIGINT AS time_period, obs_id, {VALUE_WITHOUT_NAN} AS obs_value
FROM observations WHERE {IS_YEAR}"""

STORE_LATEST_PANEL = f"WITH {PANEL_CTE} SELECT * FROM panel_records"
