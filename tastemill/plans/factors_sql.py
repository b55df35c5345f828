"""Brute-force DuckDB reference queries for the factor jobs, run over the input tables."""

from tastemill.plans.content_sql import VALID_REQUESTS

DOT_PRODUCT = "list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])"

_PRODUCTION_USERS = (
    "SELECT user_id, stage, 10 AS k FROM user_factors WHERE stage = 'Production'"
)


def build_factor_top_k_sql(
    requests_sql: str, key: str, seen_sql: str | None = None
) -> str:
    """Build a query for the top-k items per ``key``, excluding user-item pairs in ``seen_sql``.

    ``requests_sql`` must return the ``key`` columns, ``user_id``, ``stage`` and ``k``.
    """
    return f"""
    SELECT {key},
           row_number() OVER (PARTITION BY {key} ORDER BY score DESC, item_id)::INT AS item_rank,
           item_id, score
    FROM (
        SELECT {key}, k, item_id, round({DOT_PRODUCT}, 6) + 0.0 AS score
        FROM ({requests_sql}) a
        JOIN user_factors u USING (user_id, stage)
        JOIN item_factors i USING (stage)
    ) scored {f"ANTI JOIN ({seen_sql}) s USING (user_id, item_id)" if seen_sql else ""}
    QUALIFY item_rank <= k
    """


PAIR_PREDICTIONS = f"""
SELECT user_id, item_id, {DOT_PRODUCT} AS prediction
FROM (SELECT DISTINCT user_id, item_id, 'Production' AS stage FROM interactions) p
JOIN user_factors u USING (user_id, stage)
JOIN item_factors i USING (item_id, stage)
"""

USER_FACTOR_LISTS = build_factor_top_k_sql(_PRODUCTION_USERS, "user_id")

UNSEEN_FACTOR_LISTS = build_factor_top_k_sql(
    _PRODUCTION_USERS, "user_id", "SELECT * FROM interactions"
)

REQUEST_FACTOR_LISTS = build_factor_top_k_sql(
    f"SELECT request_id, user_id, k, 'Production' AS stage FROM ({VALID_REQUESTS})",
    "request_id",
)

FACTOR_NEIGHBOURS = """
WITH items AS (
    SELECT item_id, stage, features::DOUBLE[] AS vector FROM item_factors
    WHERE stage = 'Production' AND (list_min(features) <> 0 OR list_max(features) <> 0)
), scored AS (
    SELECT a.item_id, b.item_id AS neighbour_id,
           round(list_cosine_similarity(a.vector, b.vector), 6) AS score
    FROM items a JOIN items b ON a.stage = b.stage AND a.item_id <> b.item_id
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY score DESC, neighbour_id)::INT
           AS neighbour_rank,
       neighbour_id, score
FROM scored
QUALIFY neighbour_rank <= 10
"""

QUANTIZED_FACTORS = """
WITH vectors AS (
    SELECT 'user' AS side, user_id AS source_id, stage, features::DOUBLE[] AS v FROM user_factors
    UNION ALL SELECT 'item', item_id, stage, features::DOUBLE[] FROM item_factors
), peaks AS (
    SELECT *, list_max([abs(x) FOR x IN v]) AS peak FROM vectors WHERE stage = 'Production'
), coded AS (
    SELECT *, peak / 127 AS step_size,
           [if(peak = 0, 0, round(x * 127 / peak))::TINYINT FOR x IN v] AS codes
    FROM peaks
)
SELECT side, source_id, step_size, codes,
       round(list_max([abs(x - codes[n] * step_size) FOR x, n IN v]), 9) AS max_error
FROM coded
"""
