"""DuckDB reference queries for the time series and regional plans."""

from panelwright.plans.settings import HEADCOUNT_ID
from panelwright.plans.shared_sql import (
    BY_SERIES,
    IS_LOWER_BETTER,
    PANEL_CTE,
    YEAR_PAIRS_CTE,
    readings,
)

_HEADCOUNTS_CTE = f"""
headcounts AS (
    SELECT ref_area, time_period, obs_value AS headcount
    FROM panel WHERE indicator_id = '{HEADCOUNT_ID}' AND obs_value > 0)"""

_LEAF_AREAS_CTE = """
leaves AS (
    FROM areas a WHERE NOT EXISTS (FROM areas c WHERE c.parent_area = a.ref_area AND c.ref_area <> a.ref_area))"""

SERIES_GAPS = f"""
WITH {PANEL_CTE}
SELECT ref_area, indicator_id, lag(time_period) OVER series + 1 AS gap_start, time_period - 1 AS gap_end,
       gap_end - gap_start + 1 AS n_years, lag(obs_value) OVER series AS value_before, obs_value AS value_after
FROM panel WINDOW series AS ({BY_SERIES} ORDER BY time_period) QUALIFY n_years > 0"""

FILL_SERIES_GAPS = f"""
WITH {PANEL_CTE},
grid AS (
    SELECT ref_area, indicator_id, unnest(generate_series(min(time_period), greatest(max(time_period), 2023))) AS year
    FROM panel GROUP BY ref_area, indicator_id)
SELECT g.ref_area, g.indicator_id, year AS time_period,
       CASE WHEN a.time_period = year OR b.time_period IS NULL THEN a.obs_value
            ELSE a.obs_value + (b.obs_value - a.obs_value) * (year - a.time_period) / (b.time_period - a.time_period)
       END AS filled_value,
       CASE WHEN a.time_period = year THEN 'observed' WHEN b.time_period IS NULL THEN 'carried'
            ELSE 'interpolated' END AS fill_kind
FROM grid g
ASOF JOIN panel a ON g.ref_area = a.ref_area AND g.indicator_id = a.indicator_id AND year >= a.time_period
ASOF LEFT JOIN panel b ON g.ref_area = b.ref_area AND g.indicator_id = b.indicator_id AND year <= b.time_period"""

REBASED_INDEX = f"""
WITH {PANEL_CTE}
SELECT panel.*, baseline_avg, obs_value / baseline_avg * 100 AS index_value
FROM panel JOIN ({readings("panel")}) USING (ref_area, indicator_id) WHERE baseline_avg > 0"""

ROLLING_TREND = f"""
WITH {PANEL_CTE}, {YEAR_PAIRS_CTE},
growth AS (
    SELECT *, CASE WHEN prev_value > 0 THEN (obs_value - prev_value) / prev_value * 100 END AS rate
    FROM panel LEFT JOIN year_pairs USING (ref_area, indicator_id, time_period, obs_value))
SELECT p.ref_area, p.indicator_id, p.time_period, count(*) AS n_values, avg(g.obs_value) AS moving_avg,
       count(rate) AS n_growths, stddev_samp(rate) AS growth_volatility
FROM panel p JOIN growth g
  ON p.ref_area = g.ref_area AND p.indicator_id = g.indicator_id AND p.time_period - g.time_period BETWEEN 0 AND 4
GROUP BY ALL"""

IMPROVEMENT_STREAKS = f"""
WITH {PANEL_CTE}, {YEAR_PAIRS_CTE},
steps AS (
    SELECT *, CASE WHEN obs_value = prev_value THEN 'flat' WHEN (obs_value < prev_value) = {IS_LOWER_BETTER} THEN 'better'
                   ELSE 'worse' END AS direction
    FROM year_pairs),
islands AS (
    SELECT *, time_period - row_number() OVER ({BY_SERIES}, direction ORDER BY time_period) AS island FROM steps)
SELECT ref_area, indicator_id, min(time_period) - 1 AS start_year, max(time_period) AS end_year, direction,
       count(*) AS n_steps, arg_min(prev_value, time_period) AS start_value,
       arg_max(obs_value, time_period) AS end_value
FROM islands GROUP BY ref_area, indicator_id, direction, island"""

TREND_COUNTERFACTUAL = f"""
WITH {PANEL_CTE},
lines AS (
    SELECT ref_area, indicator_id, count(*) AS n_fitted, regr_slope(obs_value, time_period - 2020) AS slope,
           regr_intercept(obs_value, time_period - 2020) AS level
    FROM panel WHERE time_period < 2020 GROUP BY ALL HAVING n_fitted >= 5)
SELECT ref_area, indicator_id, time_period, n_fitted, slope, obs_value,
       level + slope * (time_period - 2020) AS expected_value, obs_value - expected_value AS gap_to_trend
FROM panel JOIN lines USING (ref_area, indicator_id) WHERE time_period >= 2020"""

SERIES_BREAKS = f"""
WITH {PANEL_CTE},
designs AS (
    SELECT ref_area, indicator_id, c.time_period AS break_year, p.obs_value AS y, p.time_period AS t,
           (p.time_period >= c.time_period)::INT AS d
    FROM panel c JOIN panel p USING (ref_area, indicator_id)),
moments AS (
    SELECT ref_area, indicator_id, break_year, var_pop(y) AS yy, var_pop(t) AS tt, var_pop(d) AS dd,
           covar_pop(t, d) AS td, covar_pop(t, y) AS ty, covar_pop(d, y) AS dy
    FROM designs GROUP BY ALL HAVING count(*) >= 10 AND min(y) < max(y) AND sum(d) >= 3 AND sum(1 - d) >= 3),
fits AS (
    SELECT ref_area, indicator_id, break_year, (tt * dy - td * ty) / (tt * dd - td * td) AS level_shift,
           ((dd * ty - td * dy) / (tt * dd - td * td) * ty + level_shift * dy) / yy AS r_squared
    FROM moments QUALIFY r_squared >= max(r_squared) OVER ({BY_SERIES}) - 1e-9)
SELECT * FROM fits QUALIFY break_year = min(break_year) OVER ({BY_SERIES})"""

GROWTH_CONVERGENCE = f"""
WITH {PANEL_CTE}, {YEAR_PAIRS_CTE},
logs AS (
    SELECT indicator_id, prev_value, ln(prev_value) AS x, ln(obs_value / prev_value) AS y
    FROM year_pairs WHERE obs_value > 0 AND prev_value > 0),
lines AS (
    SELECT indicator_id, count(*) AS n_pairs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM logs GROUP BY ALL HAVING n_pairs >= 10 AND min(prev_value) < max(prev_value))
SELECT lines.*, sqrt(sum(pow(y - intercept - slope * x, 2)) / (n_pairs - 2) / regr_sxx(y, x)) AS slope_std_error
FROM logs JOIN lines USING (indicator_id) GROUP BY lines.indicator_id, n_pairs, slope, intercept"""

WIDE_PANEL = f"""
WITH {PANEL_CTE}
SELECT ref_area, last(ref_area_name ORDER BY time_period) AS ref_area_name,
       indicator_id, last(indicator_name ORDER BY time_period) AS indicator_name,
       {", ".join(f"max(obs_value) FILTER (time_period = {year}) AS y{year}" for year in range(2018, 2024))}
FROM panel_records WHERE time_period BETWEEN 2018 AND 2023 GROUP BY ref_area, indicator_id"""

PER_RESIDENT_VALUES = f"""
WITH {PANEL_CTE}, {_HEADCOUNTS_CTE}
SELECT p.*, h.time_period AS headcount_year, headcount, obs_value / headcount * 1000 AS per_thousand
FROM panel p ASOF LEFT JOIN headcounts h ON p.ref_area = h.ref_area AND p.time_period >= h.time_period
WHERE indicator_id <> '{HEADCOUNT_ID}' AND indicator_id IN (SELECT indicator_id FROM indicators WHERE additive)"""

WEIGHTED_REGION_AVERAGES = f"""
WITH {PANEL_CTE}, {_HEADCOUNTS_CTE}, {_LEAF_AREAS_CTE},
weights AS (
    SELECT ref_area, time_period, headcount, coalesce(macro_region, 'unknown') AS region,
           sum(headcount) OVER (PARTITION BY region, time_period) AS residents
    FROM headcounts JOIN leaves USING (ref_area))
SELECT region AS macro_region, indicator_id, time_period, count(*) AS n_areas,
       sum(headcount * obs_value) / sum(headcount) AS weighted_avg,
       sum(headcount) / max(residents) * 100 AS coverage_pct
FROM panel JOIN weights USING (ref_area, time_period)
WHERE indicator_id IN (SELECT indicator_id FROM indicators WHERE NOT additive) GROUP BY ALL"""

AREA_HIERARCHY_ROLLUP = f"""
WITH RECURSIVE {PANEL_CTE}, {_LEAF_AREAS_CTE},
walk(leaf, area) AS (
    SELECT ref_area, ref_area FROM leaves
    UNION
    SELECT leaf, parent.ref_area FROM walk
    JOIN areas child ON child.ref_area = area JOIN areas parent ON parent.ref_area = child.parent_area),
ancestors AS (SELECT *, count(*) OVER (PARTITION BY area) AS n_leaves FROM walk WHERE leaf <> area),
sums AS (
    SELECT area AS ref_area, indicator_id, time_period, n_leaves, count(*) AS n_reporting, sum(obs_value) AS leaf_total
    FROM ancestors JOIN panel ON panel.ref_area = leaf
    WHERE indicator_id IN (SELECT indicator_id FROM indicators WHERE additive) GROUP BY ALL)
SELECT sums.*, obs_value AS reported_value FROM sums LEFT JOIN panel USING (ref_area, indicator_id, time_period)"""
