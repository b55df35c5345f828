"""DuckDB reference queries that compute the monitoring job results from the input tables."""

from tastemill.plans.factors_sql import DOT_PRODUCT
from tastemill.plans.ingest_sql import CURRENT_RATINGS, IS_VALID_RATING
from tastemill.plans.text_sql import UPDATE_TOKENS, VOCABULARY

DISTINCT_RESPONSES = """
SELECT DISTINCT *, if(isfinite(duration_ms), duration_ms, NULL) AS finite_ms FROM response_log
"""

DAILY_HEALTH = f"""
SELECT stage, served_at::DATE AS served_on, count(*) AS n_responses,
       count(*) FILTER (WHERE http_status BETWEEN 400 AND 499) AS n_rejected,
       count(*) FILTER (WHERE http_status >= 500) AS n_failed,
       count(*) FILTER (WHERE http_status = 200 AND coalesce(len(shown_items), 0) = 0) AS n_empty,
       n_failed / n_responses AS error_rate, max(in_minute) AS peak_per_minute,
       list_sort(list(finite_ms))[(count(finite_ms) * 50 + 99) // 100] AS p50_ms,
       list_sort(list(finite_ms))[(count(finite_ms) * 99 + 99) // 100] AS p99_ms
FROM (
    SELECT *, count(*) OVER (PARTITION BY stage, date_trunc('minute', served_at)) AS in_minute
    FROM ({DISTINCT_RESPONSES})
)
GROUP BY stage, served_on
"""

RATING_DRIFT = f"""
WITH events AS (
    SELECT DISTINCT *, date_trunc('month', ts)::DATE AS month_start
    FROM interactions WHERE {IS_VALID_RATING} AND ts IS NOT NULL
), bins AS (
    SELECT month_start, rating, count(user_id) AS n,
           sum(count(user_id)) OVER (
               PARTITION BY rating ORDER BY month_start
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS n_before
    FROM (SELECT DISTINCT month_start, unnest([1, 2, 3, 4, 5]) AS rating FROM events) b
    LEFT JOIN events USING (month_start, rating)
    GROUP BY month_start, rating
), shares AS (
    SELECT *, (n + 1) / sum(n + 1) OVER (PARTITION BY month_start) AS p,
           (n_before + 1) / sum(n_before + 1) OVER (PARTITION BY month_start) AS q
    FROM bins
), arrivals AS (
    SELECT min(month_start) AS first_month FROM events GROUP BY user_id
)
SELECT month_start, sum(n)::BIGINT AS n_ratings, sum(n * rating) / sum(n) AS mean_rating,
       sum((p - q) * ln(p / q)) AS psi,
       (SELECT count(*) FROM arrivals WHERE first_month = month_start) AS n_new_users
FROM shares
GROUP BY month_start
"""

MODEL_ERROR_DRIFT = f"""
WITH staged AS (
    SELECT *, unnest((SELECT list(DISTINCT stage) FROM user_factors)) AS stage
    FROM ({CURRENT_RATINGS}) WHERE ts IS NOT NULL
), errors AS (
    SELECT stage, ts, {DOT_PRODUCT} - rating AS miss
    FROM staged
    LEFT JOIN user_factors u USING (user_id, stage)
    LEFT JOIN item_factors i USING (item_id, stage)
)
SELECT stage, date_trunc('month', ts)::DATE AS month_start, count(*) AS n_ratings,
       count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mean_error
FROM errors
GROUP BY ALL
"""

VOCABULARY_DRIFT = f"""
WITH words AS (
    SELECT update_id, term, term NOT IN (SELECT term FROM ({VOCABULARY})) AS is_unknown
    FROM ({UPDATE_TOKENS})
    WHERE term NOT IN (SELECT word FROM stop_words)
)
SELECT date_trunc('month', updated_at)::DATE AS month_start,
       count(DISTINCT update_id) AS n_updates, count(term) AS n_tokens,
       count(term) FILTER (WHERE is_unknown) AS n_unknown,
       count(DISTINCT term) FILTER (WHERE is_unknown) AS n_unknown_terms,
       n_unknown / nullif(n_tokens, 0) AS unknown_share,
       n_updates - count(DISTINCT update_id) FILTER (WHERE NOT is_unknown) AS n_zero_vectors
FROM (SELECT DISTINCT update_id, updated_at FROM catalog_updates) u
LEFT JOIN words USING (update_id)
GROUP BY month_start
"""

RETRAINING_ALERTS = f"""
WITH months AS (
    SELECT month_start, psi,
           rmse / nullif(sqrt(sum(rmse ** 2 * n_scored) OVER past / sum(n_scored) OVER past), 0)
               AS rmse_ratio,
           sum(n_scored) OVER past / sum(e.n_ratings) OVER past - n_scored / e.n_ratings
               AS coverage_drop,
           unknown_share - sum(n_unknown) OVER past / nullif(sum(n_tokens) OVER past, 0)
               AS unknown_words_rise
    FROM ({RATING_DRIFT}) r
    FULL JOIN (SELECT * FROM ({MODEL_ERROR_DRIFT}) WHERE stage = 'Production') e USING (month_start)
    FULL JOIN ({VOCABULARY_DRIFT}) v USING (month_start)
    WINDOW past AS (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, len(reasons) > 0 AS retrain
FROM (
    SELECT *, if(psi > 0.1, ['rating_drift'], []) || if(rmse_ratio > 1.1, ['model_error'], [])
              || if(coverage_drop > 0.05, ['lost_coverage'], [])
              || if(unknown_words_rise > 0.05, ['new_words'], []) AS reasons
    FROM months
)
"""
