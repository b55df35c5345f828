"""Brute-force DuckDB reference queries for the content jobs, run over the input tables."""

from tastemill.plans.ingest_sql import LATEST_UPDATES, RATED_PAIRS
from tastemill.plans.text_sql import ITEM_VECTORS, RATED_CORPUS, UPDATE_VECTORS

_TEXT_MODEL_CTES = (
    f"corpus AS MATERIALIZED ({RATED_CORPUS}), vectors AS MATERIALIZED ({ITEM_VECTORS})"
)

VALID_REQUESTS = """
SELECT DISTINCT request_id, user_id, history, coalesce(k, 10) AS k
FROM hybrid_requests
WHERE user_id IS NOT NULL AND coalesce(k, 10) >= 1
"""

REQUEST_ENTRIES = (
    f"SELECT request_id, k, unnest(history) AS item_id FROM ({VALID_REQUESTS})"
)


def _build_profile_ctes(history_sql: str, key: str) -> str:
    return f"""
    WITH {_TEXT_MODEL_CTES}, known AS MATERIALIZED (
        SELECT h.*, count(*) OVER (PARTITION BY {key}) AS n_items
        FROM ({history_sql}) h JOIN corpus USING (item_id)
    ), profiles AS MATERIALIZED (
        SELECT {key}, term, sum(weight) / n_items AS weight
        FROM known JOIN vectors USING (item_id)
        GROUP BY {key}, term, n_items
    )
    """


def build_content_top_k_sql(history_sql: str, key: str) -> str:
    """Build a query for the top-k unseen items per ``key``.

    ``history_sql`` must return the ``key`` column, ``k`` and ``item_id``.
    """
    return f"""
    {_build_profile_ctes(history_sql, key)}, directions AS (
        SELECT {key}, term, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY {key})) AS share
        FROM profiles
    ), cosines AS (
        SELECT {key}, item_id, round(sum(share * weight), 6) AS cosine
        FROM directions JOIN vectors USING (term) GROUP BY ALL
    ), candidates AS (
        SELECT {key}, k, unnest((SELECT list(item_id) FROM corpus)) AS item_id
        FROM (SELECT DISTINCT {key}, k FROM known)
    ), scored AS (
        SELECT {key}, k, item_id, item_index, coalesce(cosine, 0) AS score
        FROM candidates
        JOIN corpus USING (item_id)
        ANTI JOIN known USING ({key}, item_id)
        LEFT JOIN cosines USING ({key}, item_id)
    )
    SELECT {key},
           row_number() OVER (PARTITION BY {key} ORDER BY score DESC, item_index)::INT AS item_rank,
           item_id, score
    FROM scored
    QUALIFY item_rank <= k
    """


def _build_neighbours_sql(query_vectors_sql: str) -> str:
    return f"""
    WITH {_TEXT_MODEL_CTES}, scored AS (
        SELECT a.item_id, b.item_id AS neighbour_id, round(sum(a.weight * b.weight), 6) AS score
        FROM ({query_vectors_sql}) a JOIN vectors b ON a.term = b.term AND a.item_id <> b.item_id
        GROUP BY ALL
    )
    SELECT s.item_id,
           row_number() OVER (PARTITION BY s.item_id ORDER BY score DESC, item_index)::INT
               AS neighbour_rank,
           neighbour_id, score
    FROM scored s JOIN corpus c ON c.item_id = neighbour_id
    QUALIFY neighbour_rank <= 10
    """


REQUEST_PROFILES = (
    f"{_build_profile_ctes(REQUEST_ENTRIES, 'request_id')} SELECT * FROM profiles"
)

USER_PROFILE_SUMMARIES = f"""
{_build_profile_ctes(RATED_PAIRS, "user_id")}
SELECT user_id, n_items::INT AS n_items, count(term)::INT AS n_terms,
       coalesce(sqrt(sum(weight ** 2)), 0) AS profile_norm,
       coalesce(
           list(term ORDER BY round(weight, 9) DESC, term) FILTER (WHERE term IS NOT NULL), []
       )[:10] AS top_terms
FROM (SELECT DISTINCT user_id, n_items FROM known) u LEFT JOIN profiles USING (user_id)
GROUP BY user_id, n_items
"""

REQUEST_CONTENT_LISTS = build_content_top_k_sql(REQUEST_ENTRIES, "request_id")

USER_CONTENT_LISTS = build_content_top_k_sql(
    f"SELECT *, 10 AS k FROM ({RATED_PAIRS})", "user_id"
)

ITEM_NEIGHBOURS = _build_neighbours_sql("SELECT * FROM vectors")

NEW_ITEM_NEIGHBOURS = _build_neighbours_sql(f"""
SELECT * FROM ({UPDATE_VECTORS})
WHERE update_id IN (SELECT update_id FROM ({LATEST_UPDATES}))
  AND item_id NOT IN (SELECT item_id FROM corpus)
""")

REQUEST_NEIGHBOUR_LISTS = f"""
WITH entries AS ({REQUEST_ENTRIES}), offers AS (
    SELECT request_id, k, neighbour_id AS item_id, round(sum(score), 6) AS score
    FROM entries JOIN ({ITEM_NEIGHBOURS}) n USING (item_id)
    GROUP BY request_id, k, neighbour_id
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY score DESC, item_index)::INT
           AS item_rank,
       item_id, score
FROM offers JOIN ({RATED_CORPUS}) c USING (item_id) ANTI JOIN entries USING (request_id, item_id)
QUALIFY item_rank <= k
"""
