"""DuckDB SQL reference implementations of the growth, shock and ranking queries."""

from panelwright.plans.shared_sql import (
    RANK_SORT_KEY,
    BY_SECTION,
    BY_SERIES,
    FINITE_VALUE,
    HAS_KEY,
    IMPACT_MEASURES,
    IS_YEAR,
    LABEL_COLUMNS_SQL,
    IS_LOWER_BETTER,
    PANEL_CTE,
    YEAR_PAIRS_CTE,
    build_at_least_as_good_sql,
    build_percent_change_sql,
    readings,
    score,
)


def build_growth_sql(relation: str, tiebreaker: str) -> str:
    return f"""
    SELECT *, {build_percent_change_sql("obs_value", "prev_value")} AS growth_rate_pct
    FROM (SELECT {LABEL_COLUMNS_SQL}, time_period::BIGINT AS time_period, obs_value,
                 lag(obs_value) OVER ({BY_SERIES} ORDER BY time_period, {tiebreaker}) AS prev_value
          FROM {relation} WHERE {HAS_KEY})
    WHERE isfinite(obs_value) AND isfinite(prev_value) AND NOT (obs_value = 0 AND prev_value = 0)"""


def build_baselines_sql(relation: str) -> str:
    return f"""
    SELECT {LABEL_COLUMNS_SQL}, avg({FINITE_VALUE}) AS baseline_avg FROM {relation}
    WHERE time_period IN ('2018', '2019') AND ref_area IS NOT NULL AND indicator_id IS NOT NULL
      AND ref_area_name IS NOT NULL AND indicator_name IS NOT NULL
    GROUP BY ALL"""


def build_period_sql(relation: str, year: int, output_col: str) -> str:
    return f"""
    SELECT ref_area, indicator_id, {FINITE_VALUE} AS {output_col} FROM {relation} WHERE {HAS_KEY} AND time_period = '{year}'"""


def build_impact_sql(relation: str) -> str:
    return f"""
    SELECT *, {IMPACT_MEASURES} FROM ({build_baselines_sql(relation)})
    LEFT JOIN ({build_period_sql(relation, 2020, "shock_value")}) USING (ref_area, indicator_id)
    LEFT JOIN ({build_period_sql(relation, 2023, "recovery_value")}) USING (ref_area, indicator_id)"""


def build_rankings_sql(relation: str) -> str:
    return f"""
    SELECT {LABEL_COLUMNS_SQL}, time_period::BIGINT AS time_period, obs_value,
           rank() OVER ({BY_SECTION} ORDER BY {RANK_SORT_KEY}) AS rank, {score(BY_SECTION)} AS normalised_score
    FROM {relation} WHERE indicator_id IS NOT NULL AND {IS_YEAR} AND isfinite(obs_value)"""


_YEARLY_GROWTH_CTE = f"""{PANEL_CTE}, {YEAR_PAIRS_CTE},
growth AS (
    SELECT ref_area, indicator_id, time_period, (obs_value - prev_value) / prev_value * 100 AS growth_rate_pct
    FROM year_pairs WHERE prev_value > 0)"""

_RANKS_CTE = f"""{PANEL_CTE},
ranks AS (
    SELECT *, rank() OVER ({BY_SECTION} ORDER BY {RANK_SORT_KEY}) AS rank, count(*) OVER ({BY_SECTION}) AS n_areas
    FROM panel),
moves AS (
    SELECT r.ref_area, r.indicator_id, r.time_period, r.rank, q.rank AS prev_rank, q.rank - r.rank AS places_gained,
           r.n_areas, q.n_areas AS prev_n_areas
    FROM ranks r JOIN ranks q
      ON r.ref_area = q.ref_area AND r.indicator_id = q.indicator_id AND r.time_period = q.time_period + 1)"""

GROWTH_RATES = build_growth_sql("observations", "obs_id")

SHOCK_IMPACT = build_impact_sql("observations")

RANK_AND_SCORE = build_rankings_sql("observations")

COMPOUND_GROWTH = f"""
WITH {PANEL_CTE}
SELECT ref_area, indicator_id, count(*) AS n_years, min(time_period) AS start_year, max(time_period) AS end_year,
       arg_min(obs_value, time_period) AS start_value, arg_max(obs_value, time_period) AS end_value,
       CASE WHEN n_years > 1 AND start_value > 0 AND end_value > 0
            THEN (pow(end_value / start_value, 1 / (end_year - start_year)) - 1) * 100 END AS annual_growth_pct
FROM panel GROUP BY ref_area, indicator_id"""

GROWTH_LEADERS = f"""
WITH {_YEARLY_GROWTH_CTE}
SELECT indicator_id, time_period, 'highest' AS board, ref_area,
       rank() OVER ({BY_SECTION} ORDER BY growth_rate_pct DESC) AS rank, growth_rate_pct
FROM growth QUALIFY rank <= 10
UNION ALL
SELECT indicator_id, time_period, 'lowest', ref_area,
       rank() OVER ({BY_SECTION} ORDER BY growth_rate_pct) AS rank, growth_rate_pct
FROM growth QUALIFY rank <= 10"""

GROWTH_ANOMALIES = f"""
WITH {_YEARLY_GROWTH_CTE},
centred AS (SELECT *, median(growth_rate_pct) OVER ({BY_SECTION}) AS median_growth_pct FROM growth),
spread AS (SELECT *, median(abs(growth_rate_pct - median_growth_pct)) OVER ({BY_SECTION}) AS deviation FROM centred)
SELECT * EXCLUDE (deviation), 0.6745 * (growth_rate_pct - median_growth_pct) / deviation AS robust_z
FROM spread WHERE deviation >= 1e-9 AND abs(robust_z) > 3.5"""

SHOCK_IMPACT_BY_SCENARIO = f"""
WITH {PANEL_CTE},
cases AS (
    SELECT scenario_id, ref_area, indicator_id,
           avg(obs_value) FILTER (list_contains(baseline_years, time_period)) AS baseline_avg,
           max(obs_value) FILTER (time_period = shock_year) AS shock_value,
           max(obs_value) FILTER (time_period = recovery_year) AS recovery_value
    FROM shock_scenarios
    JOIN panel ON list_contains(baseline_years, time_period) OR time_period IN (shock_year, recovery_year)
    GROUP BY ALL HAVING baseline_avg IS NOT NULL)
SELECT *, {IMPACT_MEASURES}
FROM (SELECT * REPLACE (if(abs(baseline_avg) <= 1e-9, 0, baseline_avg) AS baseline_avg) FROM cases)"""

RECOVERY_TIME = f"""
WITH {PANEL_CTE},
aftermath AS (
    SELECT *, NOT {build_at_least_as_good_sql("obs_value", "baseline_avg")} AS worse, {RANK_SORT_KEY} AS badness
    FROM panel JOIN ({readings("panel")}) USING (ref_area, indicator_id) WHERE time_period >= 2020),
hit AS (
    SELECT ref_area, indicator_id, min(time_period) FILTER (NOT worse) AS recovery_year
    FROM aftermath GROUP BY ALL HAVING bool_or(worse AND time_period = 2020)),
spans AS (
    SELECT *, coalesce(time_period < recovery_year, true) AS in_slump
    FROM aftermath JOIN hit USING (ref_area, indicator_id))
SELECT ref_area, indicator_id, baseline_avg,
       first(time_period ORDER BY badness DESC, time_period) FILTER (in_slump) AS trough_year,
       first(obs_value ORDER BY badness DESC, time_period) FILTER (in_slump) AS trough_value,
       recovery_year, bool_or(worse AND NOT in_slump) AS relapsed
FROM spans GROUP BY ALL"""

SHOCK_SUMMARY_BY_GROUP = f"""
WITH {PANEL_CTE},
impact AS (
    SELECT *, {IMPACT_MEASURES} FROM ({readings("panel")}) LEFT JOIN areas USING (ref_area)
    WHERE baseline_avg <> 0 AND shock_value IS NOT NULL),
members AS (
    SELECT *, unnest(['region', 'income', 'all']) AS group_kind,
           unnest([coalesce(macro_region, 'unknown'), coalesce(income_group, 'unknown'), 'all']) AS group_name
    FROM impact)
SELECT indicator_id, group_kind, group_name, count(*) AS n_series, count(*) FILTER (recovered) AS n_recovered,
       median(shock_change_pct) AS median_shock_pct
FROM members GROUP BY ALL"""

RANK_MOVEMENTS = f"WITH {_RANKS_CTE} SELECT * FROM moves"

QUINTILE_TRANSITIONS = f"""
WITH {_RANKS_CTE},
counts AS (
    SELECT indicator_id, 1 + 5 * (prev_rank - 1) // prev_n_areas AS from_quintile,
           1 + 5 * (rank - 1) // n_areas AS to_quintile, count(*) AS n_moves
    FROM moves GROUP BY ALL)
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY indicator_id, from_quintile) * 100 AS share_pct FROM counts"""

PEER_GROUP_RANKS = f"""
WITH {PANEL_CTE}
SELECT ref_area, indicator_id, time_period, income_group, count(*) OVER peers AS n_peers,
       rank() OVER (peers ORDER BY {RANK_SORT_KEY}) AS peer_rank, {score("peers")} AS peer_score,
       median(obs_value) OVER peers AS peer_median
FROM panel JOIN areas USING (ref_area) WHERE income_group IS NOT NULL
WINDOW peers AS ({BY_SECTION}, income_group)"""

COMPOSITE_INDEX = f"""
WITH {PANEL_CTE},
scores AS (
    SELECT *, {score(BY_SECTION)} AS score FROM panel
    WHERE indicator_id IN (SELECT indicator_id FROM indicators WHERE tracked)),
composites AS (
    SELECT ref_area, time_period, count(*) AS n_indicators, avg(if({IS_LOWER_BETTER}, 100 - score, score)) AS composite_score
    FROM scores GROUP BY ref_area, time_period)
SELECT *, rank() OVER (PARTITION BY time_period ORDER BY round(composite_score, 6) DESC) AS rank FROM composites"""

AREA_SCORECARD = f"""
WITH {_RANKS_CTE}, {YEAR_PAIRS_CTE},
series AS (
    SELECT ref_area, indicator_id, rank, n_areas,
           if({IS_LOWER_BETTER}, obs_value < prev_value, obs_value > prev_value) AS improved,
           {build_at_least_as_good_sql("obs_value", "baseline_avg")} AS recovered
    FROM ranks
    LEFT JOIN year_pairs USING (ref_area, indicator_id, time_period, obs_value)
    JOIN ({readings("panel")}) USING (ref_area, indicator_id)
    WHERE time_period = 2023)
SELECT ref_area, count(*) AS n_indicators, count(*) FILTER (improved) AS n_improved,
       count(*) FILTER (recovered) AS n_recovered,
       first(indicator_id ORDER BY rank / n_areas, indicator_id) AS best_indicator,
       first(rank ORDER BY rank / n_areas, indicator_id) AS best_rank
FROM series GROUP BY ALL"""

CROSS_SECTION_INEQUALITY = f"""
WITH {PANEL_CTE},
placed AS (
    SELECT *, row_number() OVER ({BY_SECTION} ORDER BY obs_value DESC) AS place, count(*) OVER ({BY_SECTION}) AS n_areas
    FROM panel WHERE obs_value >= 0)
SELECT indicator_id, time_period, n_areas,
       sum((n_areas + 1 - 2 * place) * obs_value) / nullif(n_areas * sum(obs_value), 0) AS gini,
       sum(obs_value) FILTER (place <= ceil(n_areas / 10)) / nullif(sum(obs_value), 0) * 100 AS top_tenth_share_pct
FROM placed GROUP BY indicator_id, time_period, n_areas"""
