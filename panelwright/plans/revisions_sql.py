"""DuckDB SQL equivalents of the batch queries on the revision feed."""

from panelwright.plans.shared_sql import (
    RANK_SORT_KEY,
    BY_KEY,
    BY_SECTION,
    BY_SERIES,
    FEED_CTE,
    PANEL_CTE,
    build_percent_change_sql,
)

_KEY = "ref_area, indicator_id, time_period"

_MERGED = f"""{PANEL_CTE}, {FEED_CTE},
merged AS (
    FROM (SELECT {_KEY}, if(revision_id IS NULL, p.obs_value, d.obs_value) AS obs_value,
                 CASE WHEN revision_id IS NULL THEN 'kept' WHEN p.obs_value IS NULL THEN 'inserted'
                      ELSE 'updated' END AS merge_action, revision_id
          FROM panel p FULL JOIN deciding d USING ({_KEY}))
    WHERE obs_value IS NOT NULL)"""


def build_panel_growth_sql(values: str) -> str:
    return f"""
    SELECT *, {build_percent_change_sql("obs_value", "prev_value")} AS growth_rate_pct
    FROM (SELECT {_KEY}, obs_value, lag(time_period) OVER series AS prev_year, lag(obs_value) OVER series AS prev_value
          FROM {values} WINDOW series AS ({BY_SERIES} ORDER BY time_period))
    WHERE growth_rate_pct IS NOT NULL"""


def _build_panel_ranks_sql(values: str) -> str:
    return f"SELECT {_KEY}, obs_value, rank() OVER ({BY_SECTION} ORDER BY {RANK_SORT_KEY}) AS rank FROM {values}"


UPSERT_REVISIONS = f"WITH {_MERGED} SELECT * FROM merged"

INCREMENTAL_LOAD_RESUME = f"""
WITH {FEED_CTE},
dated AS (SELECT *, date_trunc('month', received_at)::DATE AS month FROM feed),
loads AS (SELECT month AS load_month, count(*) AS n_revisions FROM dated GROUP BY ALL),
states AS (
    FROM loads JOIN dated ON month <= load_month
    QUALIFY row_number() OVER ({BY_KEY}, load_month ORDER BY published_at DESC, revision_id DESC) = 1),
steps AS (SELECT *, lag(obs_value) OVER ({BY_KEY} ORDER BY load_month) AS old_value FROM states)
SELECT load_month, n_revisions, count(obs_value) FILTER (old_value IS NULL) AS n_inserted,
       count(*) FILTER (obs_value <> old_value) AS n_updated, count(old_value) FILTER (obs_value IS NULL) AS n_deleted,
       count(obs_value) AS n_stored
FROM steps GROUP BY ALL"""

REVISION_HISTORY = f"""
WITH {FEED_CTE},
moments AS (FROM feed QUALIFY revision_id = max(revision_id) OVER ({BY_KEY}, published_at)),
islands AS (
    SELECT *, lead(published_at) OVER ({BY_KEY} ORDER BY published_at) AS next_at,
           row_number() OVER ({BY_KEY} ORDER BY published_at)
           - row_number() OVER ({BY_KEY}, obs_value ORDER BY published_at) AS island
    FROM moments)
SELECT {_KEY}, row_number() OVER ({BY_KEY} ORDER BY min(published_at)) AS version_no,
       arg_min(revision_id, published_at) AS revision_id, obs_value, min(published_at) AS valid_from,
       last(next_at ORDER BY published_at) AS valid_to
FROM islands WHERE obs_value IS NOT NULL GROUP BY {_KEY}, obs_value, island"""

PANEL_VINTAGES = f"""
WITH {PANEL_CTE}, {FEED_CTE},
versions AS (
    SELECT unnest([DATE '2025-04-01', DATE '2025-10-01']) AS as_of, * FROM (FROM panel UNION ALL BY NAME FROM feed))
SELECT as_of, {_KEY}, obs_value, revision_id FROM versions WHERE revision_id IS NULL OR received_at < as_of
QUALIFY row_number() OVER ({BY_KEY}, as_of ORDER BY published_at DESC NULLS LAST, revision_id DESC) = 1
    AND obs_value IS NOT NULL"""

REVISION_SIZE_SUMMARY = f"""
WITH {FEED_CTE},
ends AS (
    SELECT {_KEY}, first(obs_value ORDER BY published_at, revision_id) AS opening,
           last(obs_value ORDER BY published_at, revision_id) AS closing,
           CASE WHEN count(*) > 1 AND opening <> 0 THEN abs((closing - opening) / abs(opening) * 100) END AS change
    FROM feed WHERE obs_value IS NOT NULL GROUP BY {_KEY})
SELECT indicator_id, count(*) AS n_keys, count(*) FILTER (closing > opening) AS n_raised,
       count(*) FILTER (closing < opening) AS n_lowered, avg(change) AS mean_abs_change_pct,
       median(change) AS median_abs_change_pct
FROM ends GROUP BY ALL"""

REFRESH_GROWTH_RATES = f"""
WITH {_MERGED}
SELECT {_KEY},
       CASE WHEN o.obs_value IS NULL THEN 'inserted' WHEN n.obs_value IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_kind,
       o.growth_rate_pct AS old_growth_pct, n.growth_rate_pct AS new_growth_pct
FROM ({build_panel_growth_sql("panel")}) o FULL JOIN ({build_panel_growth_sql("merged")}) n USING ({_KEY})
WHERE o.obs_value IS DISTINCT FROM n.obs_value OR o.prev_value IS DISTINCT FROM n.prev_value"""

REFRESH_RANKINGS = f"""
WITH {_MERGED}
SELECT {_KEY}, o.obs_value AS old_value, n.obs_value AS new_value, o.rank AS old_rank, n.rank AS new_rank
FROM ({_build_panel_ranks_sql("panel")}) o FULL JOIN ({_build_panel_ranks_sql("merged")}) n USING ({_KEY})
WHERE o.rank IS DISTINCT FROM n.rank"""
