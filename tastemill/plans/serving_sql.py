"""Brute-force DuckDB reference queries that compute serving job results from the input tables."""

from tastemill.plans.content_sql import (
    REQUEST_CONTENT_LISTS,
    REQUEST_ENTRIES,
    USER_CONTENT_LISTS,
    VALID_REQUESTS,
    build_content_top_k_sql,
)
from tastemill.plans.factors_sql import (
    REQUEST_FACTOR_LISTS,
    USER_FACTOR_LISTS,
    build_factor_top_k_sql,
)
from tastemill.plans.ingest_sql import RATED_PAIRS
from tastemill.plans.text_sql import ITEM_VECTORS_WITH_TITLES, RATED_CORPUS
from tastemill.settings import DEFAULTS


def _build_blend_sql(collaborative_sql: str, content_sql: str, key: str) -> str:
    return f"""
    SELECT {key},
           row_number() OVER (PARTITION BY {key} ORDER BY branch, o.item_rank)::INT AS item_rank,
           item_id, branch, score
    FROM (
        SELECT * FROM (
            SELECT {key}, item_rank, item_id, score, 'collaborative' AS branch FROM ({collaborative_sql})
            UNION ALL SELECT {key}, item_rank, item_id, score, 'content' FROM ({content_sql})
        )
        QUALIFY row_number() OVER (PARTITION BY {key}, item_id ORDER BY branch) = 1
    ) o
    """


def _build_item_lists_sql(ranked_sql: str) -> str:
    return f"SELECT request_id, list(item_id ORDER BY item_rank) AS items FROM ({ranked_sql}) GROUP BY 1"


HYBRID_RESPONSES = f"""
SELECT request_id, user_id, status,
       if(status = 'ok', coalesce(items, [])[:k], NULL) AS recommendations,
       '{DEFAULTS.serving.factor_model}' AS model_cf, '{DEFAULTS.serving.text_model}' AS model_cb,
       'Production' AS stage
FROM (
    SELECT DISTINCT request_id, user_id, coalesce(k, 10) AS k,
           CASE WHEN user_id IS NULL THEN 'missing_user' WHEN k < 1 THEN 'bad_k' ELSE 'ok' END
               AS status
    FROM hybrid_requests
) r
LEFT JOIN ({_build_item_lists_sql(_build_blend_sql(REQUEST_FACTOR_LISTS, REQUEST_CONTENT_LISTS, "request_id"))}) l
    USING (request_id)
"""

ROUTED_RESPONSES = f"""
WITH requests AS (
    SELECT DISTINCT request_id, user_id, 'Production' AS stage,
           coalesce(num_recommendations, 10) AS k, use_content_based IS TRUE AS by_content
    FROM routed_requests
), checked AS (
    SELECT *, CASE WHEN user_id IS NULL THEN 'missing_user'
                   WHEN k < 1 THEN 'bad_k'
                   WHEN NOT by_content AND features IS NULL THEN 'unknown_user'
                   ELSE 'ok' END AS status
    FROM requests LEFT JOIN user_factors USING (user_id, stage)
), by_factors AS (
    SELECT request_id, list(struct_pack(item_id, score) ORDER BY item_rank) AS items
    FROM ({build_factor_top_k_sql("SELECT * FROM requests WHERE NOT by_content", "request_id")})
    GROUP BY request_id
), by_weight AS (
    SELECT list(struct_pack(item_id, score) ORDER BY score DESC, item_id) AS items
    FROM (
        SELECT item_id, round(coalesce(sum(weight), 0), 6) AS score
        FROM catalog_items LEFT JOIN ({ITEM_VECTORS_WITH_TITLES}) v USING (item_id)
        GROUP BY item_id
    )
)
SELECT request_id, status,
       if(by_content, 'content_based', 'collaborative_filtering') AS model_used,
       CASE WHEN status = 'ok'
            THEN coalesce(if(by_content, (SELECT items FROM by_weight), items), [])[:k]
       END AS recommendations
FROM checked LEFT JOIN by_factors USING (request_id)
"""

REQUEST_REASONS = f"""
WITH known AS (
    SELECT request_id, count(*) AS n FROM ({REQUEST_ENTRIES}) e
    JOIN ({RATED_CORPUS}) c USING (item_id)
    GROUP BY request_id
)
SELECT request_id, if(features IS NULL, 'unknown_user', 'ok') AS cf_reason,
       CASE WHEN coalesce(len(history), 0) = 0 THEN 'no_history'
            WHEN n IS NULL THEN 'no_known_history' ELSE 'ok' END AS cb_reason,
       coalesce(len(history), 0)::INT AS n_entries, coalesce(n, 0)::INT AS n_known
FROM ({VALID_REQUESTS}) r
LEFT JOIN (SELECT * FROM user_factors WHERE stage = 'Production') u USING (user_id)
LEFT JOIN known USING (request_id)
"""

_PRECOMPUTED = (
    f"SELECT * FROM ({VALID_REQUESTS}) r JOIN ({USER_FACTOR_LISTS}) l USING (user_id)"
)

PRECOMPUTED_BLENDS = f"""
SELECT request_id, item_rank, item_id, branch
FROM ({_build_blend_sql(_PRECOMPUTED, REQUEST_CONTENT_LISTS, "request_id")}) b
JOIN ({VALID_REQUESTS}) r USING (request_id)
WHERE item_rank <= k
"""

USER_HYBRID_LISTS = f"""
SELECT * FROM ({_build_blend_sql(USER_FACTOR_LISTS, USER_CONTENT_LISTS, "user_id")}) WHERE item_rank <= 10
"""

DEGRADED_RESPONSES = f"""
SELECT request_id, 'collaborative' AS missing_model, coalesce(items, []) AS recommendations
FROM ({VALID_REQUESTS}) r LEFT JOIN ({_build_item_lists_sql(REQUEST_CONTENT_LISTS)}) l USING (request_id)
UNION ALL
SELECT request_id, 'content', coalesce(items, [])
FROM ({VALID_REQUESTS}) r LEFT JOIN ({_build_item_lists_sql(REQUEST_FACTOR_LISTS)}) l USING (request_id)
"""

RESPONSES_WITHOUT_HISTORY = f"""
WITH requests AS (
    SELECT * FROM ({VALID_REQUESTS}) WHERE coalesce(len(history), 0) = 0
), remembered AS (
    SELECT request_id, k, item_id
    FROM requests JOIN ({RATED_PAIRS}) p USING (user_id) JOIN ({RATED_CORPUS}) c USING (item_id)
), routed AS (
    SELECT *, request_id IN (SELECT request_id FROM remembered) AS is_known FROM requests
), popular AS (
    SELECT list(item_id ORDER BY item_index) AS items FROM ({RATED_CORPUS})
)
SELECT request_id, if(is_known, 'stored_history', 'popular') AS basis,
       coalesce(if(is_known, items, (SELECT items FROM popular)[:k]), []) AS recommendations
FROM routed
LEFT JOIN ({_build_item_lists_sql(build_content_top_k_sql("SELECT * FROM remembered", "request_id"))}) l
    USING (request_id)
"""

AB_RESPONSES = f"""
WITH routed AS (
    SELECT request_id, user_id, k, if(user_id % 10 = 0, 'Staging', 'Production') AS stage
    FROM ({VALID_REQUESTS})
)
SELECT request_id, user_id, stage, coalesce(items, []) AS recommendations
FROM routed
LEFT JOIN ({_build_item_lists_sql(build_factor_top_k_sql("SELECT * FROM routed", "request_id"))}) l USING (request_id)
"""
