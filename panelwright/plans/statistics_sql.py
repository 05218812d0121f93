"""DuckDB reference queries for the statistical plans that can be expressed in SQL."""

from panelwright.plans.shared_sql import PANEL_CTE

INDICATOR_CORRELATIONS = f"""
WITH {PANEL_CTE}
SELECT time_period, a.indicator_id AS indicator_a, b.indicator_id AS indicator_b, count(*) AS n_areas,
       CASE WHEN min(a.obs_value) < max(a.obs_value) AND min(b.obs_value) < max(b.obs_value)
            THEN corr(a.obs_value, b.obs_value) END AS correlation
FROM panel a JOIN panel b USING (ref_area, time_period) WHERE a.indicator_id < b.indicator_id
GROUP BY 1, 2, 3 HAVING n_areas >= 10"""
