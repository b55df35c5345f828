"""DuckDB reference queries for the ingest jobs, run over the input tables."""

HAS_IDS = "user_id IS NOT NULL AND item_id IS NOT NULL"
IS_VALID_RATING = f"{HAS_IDS} AND rating BETWEEN 1 AND 5"

_LATEST_FIRST = "PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC"
_IN_BACKFILL = "coalesce(ts < TIMESTAMP '2022-12-01', false)"

RATED_PAIRS = (
    f"SELECT DISTINCT user_id, item_id FROM interactions WHERE {IS_VALID_RATING}"
)

CURRENT_RATINGS = f"""
SELECT user_id, item_id, rating, ts
FROM interactions
WHERE {IS_VALID_RATING}
QUALIFY row_number() OVER ({_LATEST_FIRST}) = 1
"""

INTERACTION_VALIDATION = f"""
WITH classified AS (
    SELECT ts, CASE WHEN user_id IS NULL THEN 'missing_user'
                    WHEN item_id IS NULL THEN 'missing_item'
                    WHEN rating IS NULL THEN 'missing_rating'
                    ELSE 'bad_rating' END AS verdict
    FROM interactions WHERE ({IS_VALID_RATING}) IS NOT TRUE
    UNION ALL
    SELECT ts, CASE WHEN row_number() OVER (PARTITION BY user_id, item_id, rating, ts) > 1
                    THEN 'repeated'
                    WHEN rank() OVER ({_LATEST_FIRST}) > 1 THEN 'superseded'
                    ELSE 'kept' END
    FROM interactions WHERE {IS_VALID_RATING}
), verdicts AS (
    SELECT unnest(['missing_user', 'missing_item', 'missing_rating', 'bad_rating',
                   'repeated', 'superseded', 'kept']) AS verdict
)
SELECT v.verdict, count(c.verdict) AS n_rows, count(c.verdict) - count(c.ts) AS n_without_ts
FROM verdicts v LEFT JOIN classified c ON c.verdict = v.verdict
GROUP BY ALL
"""

CATALOG_GAPS = rf"""
WITH evidence AS (
    SELECT item_id, true AS listed, regexp_matches(description, '[\p{{L}}\p{{N}}_]{{2}}') AS worded
    FROM catalog_items
    UNION ALL BY NAME SELECT item_id, true AS factored FROM item_factors WHERE stage = 'Production'
    UNION ALL BY NAME ({RATED_PAIRS})
)
SELECT item_id, count(listed) > 0 AS in_catalog, bool_or(worded) IS TRUE AS has_text,
       count(factored) > 0 AS has_factors, count(user_id) AS n_raters
FROM evidence
GROUP BY item_id
HAVING NOT (in_catalog AND has_text AND has_factors AND n_raters > 0)
"""

USER_ID_MAP = f"""
SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id::TEXT)::INT - 1 AS user_index,
       count(*) AS n_ratings
FROM ({RATED_PAIRS})
GROUP BY user_id
"""

ITEM_ID_MAP = f"""
SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id::TEXT)::INT - 1 AS item_index,
       count(*) AS n_ratings
FROM ({RATED_PAIRS})
GROUP BY item_id
"""

INDEXED_RATINGS = f"""
SELECT user_index, item_index, rating::FLOAT AS rating
FROM ({CURRENT_RATINGS}) r
JOIN ({USER_ID_MAP}) u USING (user_id)
JOIN ({ITEM_ID_MAP}) i USING (item_id)
"""

INTERACTION_COUNTS = f"""
SELECT user_id, item_id, count(*) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM interactions WHERE {HAS_IDS})
GROUP BY ALL
"""

USER_HISTORIES = f"""
SELECT user_id, list(item_id ORDER BY ts NULLS FIRST, item_id) AS history,
       count(*)::INT AS n_items, max(ts) AS last_ts
FROM ({CURRENT_RATINGS})
GROUP BY user_id
"""

HOLDOUT_SPLIT = f"""
WITH split AS (
    SELECT *, (user_id::HUGEINT + item_id) % 10 = 0 AS held_out FROM ({CURRENT_RATINGS})
)
SELECT user_id, item_id, rating, if(held_out, 'test', 'train') AS split_name,
       bool_and(held_out) OVER (PARTITION BY user_id)
       OR bool_and(held_out) OVER (PARTITION BY item_id) AS is_cold
FROM split
"""

MERGED_RATINGS = f"""
SELECT user_id, item_id, rating, ts,
       CASE WHEN {_IN_BACKFILL} THEN 'unchanged'
            WHEN bool_or({_IN_BACKFILL}) OVER (PARTITION BY user_id, item_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM interactions
WHERE {IS_VALID_RATING}
QUALIFY row_number() OVER ({_LATEST_FIRST}) = 1
"""

LATEST_UPDATES = """
SELECT * FROM catalog_updates
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, update_id DESC) = 1
"""

MERGED_CATALOG = f"""
SELECT item_id, title, description, genres, update_id,
       if(item_id IN (SELECT item_id FROM catalog_items), 'updated', 'inserted') AS outcome
FROM ({LATEST_UPDATES})
UNION ALL
SELECT item_id, title, description, genres, NULL, 'unchanged'
FROM catalog_items ANTI JOIN catalog_updates USING (item_id)
"""

EXTENDED_ID_MAPS = f"""
WITH events AS (
    SELECT user_id, item_id, {_IN_BACKFILL} AS is_stored FROM interactions WHERE {IS_VALID_RATING}
), sides AS (
    SELECT 'user' AS side, user_id AS source_id, item_id AS partner, is_stored FROM events
    UNION ALL SELECT 'item', item_id, user_id, is_stored FROM events
), counted AS (
    SELECT side, source_id, NOT bool_or(is_stored) AS is_new,
           count(DISTINCT partner) FILTER (WHERE is_stored) AS n_stored,
           count(DISTINCT partner) AS n_overall
    FROM sides GROUP BY side, source_id
)
SELECT side, source_id,
       row_number() OVER (
           PARTITION BY side ORDER BY is_new, if(is_new, n_overall, n_stored) DESC, source_id::TEXT
       )::INT - 1 AS dense_index,
       is_new
FROM counted
"""
