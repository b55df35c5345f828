"""DuckDB reference queries that compute the streaming jobs' final tables from the full input."""

from tastemill.plans.evaluation_sql import IMPRESSION_OUTCOMES
from tastemill.plans.ingest_sql import CURRENT_RATINGS, HAS_IDS, LATEST_UPDATES
from tastemill.plans.monitoring_sql import DISTINCT_RESPONSES
from tastemill.plans.text_sql import UPDATE_VECTORS

RECENT_HISTORIES = f"""
SELECT user_id, list(item_id ORDER BY ts DESC NULLS LAST, item_id)[:20] AS history,
       max(ts) AS last_ts
FROM ({CURRENT_RATINGS})
GROUP BY user_id
"""

LATEST_ITEM_VECTORS = f"""
SELECT item_id, update_id, coalesce(terms, []) AS terms, coalesce(weights, []) AS weights
FROM ({LATEST_UPDATES}) u
LEFT JOIN (
    SELECT update_id, list(term ORDER BY term) AS terms, list(weight ORDER BY term) AS weights
    FROM ({UPDATE_VECTORS}) GROUP BY update_id
) v USING (update_id)
"""

WEEKLY_POPULAR_ITEMS = f"""
WITH audiences AS (
    SELECT window_start, item_id, count(DISTINCT user_id) AS n_users
    FROM (
        SELECT *, ts::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
        FROM interactions WHERE {HAS_IDS} AND ts IS NOT NULL
    )
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n_users DESC, item_id)::INT
           AS item_rank,
       item_id, n_users
FROM audiences
QUALIFY item_rank <= 10
"""

HOURLY_HEALTH = f"""
SELECT stage, date_trunc('hour', served_at) AS hour_start, count(*) AS n_responses,
       count(*) FILTER (WHERE http_status >= 500) AS n_failed,
       n_failed / n_responses AS error_rate, avg(finite_ms) AS mean_ms, max(finite_ms) AS max_ms
FROM ({DISTINCT_RESPONSES})
GROUP BY stage, hour_start
"""

ENGAGEMENT_MATCHES = f"""
SELECT response_id, item_id, stage, shown_rank, first_ts
FROM ({IMPRESSION_OUTCOMES})
WHERE first_ts IS NOT NULL
"""
