"""Brute-force DuckDB reference queries for the evaluation jobs, run over the input tables."""

from tastemill.plans.content_sql import build_content_top_k_sql
from tastemill.plans.factors_sql import build_factor_top_k_sql
from tastemill.plans.ingest_sql import HOLDOUT_SPLIT
from tastemill.plans.text_sql import RATED_CORPUS

_SPLIT_CTES = f"""
WITH held AS MATERIALIZED ({HOLDOUT_SPLIT}),
train AS (SELECT user_id, item_id FROM held WHERE split_name = 'train'),
liked AS (SELECT user_id, item_id FROM held WHERE split_name = 'test' AND rating >= 4)
"""


def _build_ranking_metrics_sql(model_col: str) -> str:
    """Build a query for ranking metrics per ``model_col`` over ``evaluated`` and ``listed``."""
    return f"""
    SELECT {model_col}, count(*) AS n_users, avg(coalesce(n_hits, 0) / 10) AS precision_at_10,
           avg(coalesce(n_hits, 0) / n_liked) AS recall_at_10,
           avg(coalesce(gain, 0) / list_sum([1 / log2(n + 2) FOR n IN range(least(10, n_liked))]))
               AS ndcg_at_10,
           (SELECT count(DISTINCT item_id) FROM listed l WHERE l.{model_col} = e.{model_col})
               AS n_items_listed
    FROM evaluated e
    JOIN (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY user_id) r USING (user_id)
    LEFT JOIN (
        SELECT {model_col}, user_id, count(*) AS n_hits, sum(1 / log2(item_rank + 1)) AS gain
        FROM listed JOIN liked USING (user_id, item_id) GROUP BY ALL
    ) h USING ({model_col}, user_id)
    GROUP BY {model_col}
    """


FACTOR_RANKING_METRICS = f"""
{_SPLIT_CTES},
evaluated AS (SELECT stage, user_id, 10 AS k FROM user_factors SEMI JOIN liked USING (user_id)),
listed AS MATERIALIZED (
    {build_factor_top_k_sql("SELECT * FROM evaluated", "stage, user_id", "SELECT * FROM train")}
)
{_build_ranking_metrics_sql("stage")}
"""

CONTENT_RANKING_METRICS = f"""
{_SPLIT_CTES}, items AS MATERIALIZED (
    SELECT item_id, row_number() OVER (ORDER BY count(user_id) DESC, item_id::TEXT) AS place
    FROM ({RATED_CORPUS}) c LEFT JOIN train USING (item_id) GROUP BY item_id
), past AS MATERIALIZED (
    SELECT user_id, item_id, 10 AS k
    FROM train SEMI JOIN items USING (item_id) SEMI JOIN liked USING (user_id)
), evaluated AS (
    SELECT DISTINCT user_id, unnest(['content', 'popular']) AS model_name FROM past
), listed AS MATERIALIZED (
    SELECT 'content' AS model_name, user_id, item_id, item_rank
    FROM ({build_content_top_k_sql("SELECT * FROM past", "user_id")})
    UNION ALL
    SELECT 'popular', user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY place) n
    FROM (
        SELECT user_id, unnest((SELECT list(item_id) FROM items)) AS item_id
        FROM evaluated WHERE model_name = 'popular'
    ) offered
    JOIN items USING (item_id) ANTI JOIN past USING (user_id, item_id)
    QUALIFY n <= 10
)
SELECT * REPLACE (coalesce(n_users, 0) AS n_users, coalesce(n_items_listed, 0) AS n_items_listed)
FROM (SELECT unnest(['content', 'popular']) AS model_name) m
LEFT JOIN ({_build_ranking_metrics_sql("model_name")}) f USING (model_name)
"""

STAGE_COMPARISON = f"""
WITH users AS (
    SELECT user_id, stage, 10 AS k FROM user_factors WHERE stage IN ('Production', 'Staging')
), lists AS (
    SELECT user_id, stage, list(item_id ORDER BY item_rank) AS items
    FROM users
    LEFT JOIN ({build_factor_top_k_sql("SELECT * FROM users", "stage, user_id")}) l USING (user_id, stage)
    GROUP BY ALL
)
SELECT user_id,
       CASE WHEN s.items IS NULL THEN 'production_only'
            WHEN p.items IS NULL THEN 'staging_only' ELSE 'both' END AS known_to,
       if(known_to = 'both', len(list_intersect(p.items, s.items))::INT, NULL) AS n_shared,
       if(known_to = 'both', (p.items[1] = s.items[1]) IS TRUE, NULL) AS same_first
FROM (SELECT * FROM lists WHERE stage = 'Production') p
FULL JOIN (SELECT * FROM lists WHERE stage = 'Staging') s USING (user_id)
"""

IMPRESSION_OUTCOMES = """
SELECT response_id, s.item_id, stage, s.user_id,
       min(list_position(shown_items, s.item_id))::INT AS shown_rank, min(ts) AS first_ts
FROM (SELECT *, unnest(shown_items) AS item_id FROM response_log WHERE http_status = 200) s
LEFT JOIN interactions v ON v.user_id = s.user_id AND v.item_id = s.item_id
                        AND ts > served_at AND ts <= served_at + INTERVAL 24 HOURS
WHERE s.user_id IS NOT NULL AND s.item_id IS NOT NULL
GROUP BY ALL
"""

AB_ENGAGEMENT = f"""
WITH stages AS (
    SELECT stage, count(DISTINCT response_id) AS n_responses, count(DISTINCT user_id) AS n_users,
           count(DISTINCT response_id) FILTER (WHERE first_ts IS NOT NULL) AS n_engaged,
           n_engaged / n_responses AS engagement_rate
    FROM ({IMPRESSION_OUTCOMES}) GROUP BY stage
)
SELECT *, engagement_rate
          / (SELECT nullif(engagement_rate, 0) FROM stages WHERE stage = 'Production') AS rate_ratio
FROM stages
"""

AB_SIGNIFICANCE = f"""
WITH users AS (
    SELECT stage, user_id, count(DISTINCT response_id) AS n,
           count(DISTINCT response_id) FILTER (WHERE first_ts IS NOT NULL) AS engaged
    FROM ({IMPRESSION_OUTCOMES}) GROUP BY stage, user_id
), influences AS (
    SELECT stage, user_id, count(*) OVER own AS n_users,
           sum(engaged) OVER own / sum(n) OVER own AS rate,
           (engaged - rate * n) / sum(n) OVER own * sqrt(n_users / nullif(n_users - 1, 0)) AS e
    FROM users WINDOW own AS (PARTITION BY stage)
), stages AS (
    SELECT stage, n_users, rate AS engagement_rate, sqrt(sum(e * e)) AS std_error
    FROM influences GROUP BY stage, n_users, rate
), gaps AS (
    SELECT s.stage, sum(if(i.stage = s.stage, e, -e)) AS e
    FROM stages s JOIN influences i ON i.stage IN (s.stage, 'Production') GROUP BY s.stage, user_id
)
SELECT s.*, if(s.stage <> p.stage, s.engagement_rate - p.engagement_rate, NULL) AS difference,
       if(s.n_users > 1 AND p.n_users > 1, difference / nullif(spread, 0), NULL) AS z_score,
       abs(z_score) > 1.959964 AS is_significant
FROM stages s
JOIN (SELECT stage, sqrt(sum(e * e)) AS spread FROM gaps GROUP BY stage) g ON g.stage = s.stage
LEFT JOIN stages p ON p.stage = 'Production'
"""
