"""DuckDB reference queries that compute the text job results from the input tables."""

from tastemill.plans.ingest_sql import ITEM_ID_MAP, RATED_PAIRS


def build_tokenize_sql(text_expr: str) -> str:
    """Build SQL that emits one row per token, first applying two lowercasing rules DuckDB lacks."""
    normalized_expr = rf"regexp_replace(replace({text_expr}, 'İ', 'i̇'), '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g')"
    return rf"unnest(regexp_extract_all(lower({normalized_expr}), '[\p{{L}}\p{{N}}_]{{2,}}'))"


def _build_vocabulary_sql(term_counts_sql: str, corpus_sql: str) -> str:
    return f"""
    SELECT term, row_number() OVER (ORDER BY term)::INT - 1 AS term_index, doc_count, total_count,
           ln((1 + (SELECT count(*) FROM ({corpus_sql}))) / (1 + doc_count)) + 1 AS idf
    FROM (
        SELECT term, count(*) AS doc_count, sum(n_occurrences)::BIGINT AS total_count
        FROM ({term_counts_sql}) GROUP BY term HAVING doc_count >= 5
        ORDER BY total_count DESC, term LIMIT 10000
    )
    """


def _build_tfidf_weight_sql(key: str) -> str:
    return f"n_occurrences * idf / sqrt(sum((n_occurrences * idf) ** 2) OVER (PARTITION BY {key}))"


RATED_CORPUS = f"""
SELECT item_id, item_index, description FROM catalog_items JOIN ({ITEM_ID_MAP}) m USING (item_id)
"""

TERM_FREQUENCY = f"""
SELECT item_id, term, count(*) AS n_occurrences
FROM (SELECT item_id, {build_tokenize_sql("description")} AS term FROM ({RATED_CORPUS}))
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY ALL
"""

VOCABULARY = _build_vocabulary_sql(TERM_FREQUENCY, RATED_CORPUS)

ITEM_VECTORS = f"""
SELECT item_id, term, {_build_tfidf_weight_sql("item_id")} AS weight
FROM ({TERM_FREQUENCY}) f JOIN ({VOCABULARY}) v USING (term)
"""

_TITLED_TERM_FREQUENCY = f"""
SELECT item_id, term, count(*) AS n_occurrences
FROM (SELECT item_id, {build_tokenize_sql("concat(title, ' ', description)")} AS term FROM catalog_items)
GROUP BY ALL
"""

ITEM_VECTORS_WITH_TITLES = f"""
SELECT item_id, term, {_build_tfidf_weight_sql("item_id")} AS weight
FROM ({_TITLED_TERM_FREQUENCY}) f
JOIN ({_build_vocabulary_sql(_TITLED_TERM_FREQUENCY, "SELECT * FROM catalog_items")}) v USING (term)
"""

UPDATE_TOKENS = f"""
SELECT update_id, item_id, {build_tokenize_sql("description")} AS term
FROM (SELECT DISTINCT * FROM catalog_updates)
"""

UPDATE_VECTORS = f"""
SELECT update_id, term, item_id, {_build_tfidf_weight_sql("update_id")} AS weight
FROM (SELECT *, count(*) AS n_occurrences FROM ({UPDATE_TOKENS}) GROUP BY ALL) f
JOIN ({VOCABULARY}) v USING (term)
"""

MATRIX_STATS = f"""
SELECT n_users, n_items, n_ratings, n_ratings / nullif(n_users * n_items, 0) AS rating_density,
       n_corpus_items, n_terms, n_weights,
       n_weights / nullif(n_corpus_items * n_terms, 0) AS term_density
FROM (
    SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
           count(*) AS n_ratings,
           (SELECT count(*) FROM ({RATED_CORPUS})) AS n_corpus_items,
           (SELECT count(*) FROM ({VOCABULARY})) AS n_terms,
           (SELECT count(*) FROM ({ITEM_VECTORS})) AS n_weights
    FROM ({RATED_PAIRS})
)
"""
