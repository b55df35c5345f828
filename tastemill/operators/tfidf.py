"""TF-IDF: fit a vocabulary on a corpus and convert any text to L2-normalized vectors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import repartition_for_compute, task_count
from tastemill.functions.arrays import SparseRows
from tastemill.functions.text import tokenize
from tastemill.functions.top_k import (
    MIN_POSITIVE_SCORE,
    ScoreBlocks,
    column_blocks,
    top_k,
)
from tastemill.functions.vectors import sparse_entries
from tastemill.operators.search.index import tiled_udf_column
from tastemill.settings import TextSettings

_WEIGHT_DECIMALS = 9
# A task holds one row per term per document, so more text than this may spill to disk.
_TEXT_BYTES_PER_TASK = 4 << 20


def count_terms(documents: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Count ``n_occurrences`` of each ``term`` per document. The first key must be unique."""
    return (
        repartition_for_compute(documents.select(*keys, text_col), keys[0])
        .select(*keys, F.explode(tokenize(text_col)).alias("term"))
        .groupBy(*keys, "term")
        .agg(F.expr("count(*) AS n_occurrences"))
    )


def remove_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    return df.join(stop_words, F.expr("term = word"), "left_anti")


def select_vocabulary(
    corpus: DataFrame,
    text_col: str,
    stop_words: DataFrame | None,
    settings: TextSettings,
) -> DataFrame:
    """Return the most frequent terms meeting ``min_df``, with IDF, indexed in code point order."""
    # Append each document's distinct tokens to its tokens, so that one small hash aggregation
    # computes both the total count and the document frequency.
    term_counts = (
        repartition_for_compute(corpus.select("item_id", text_col), "item_id")
        .select(tokenize(text_col).alias("words"))
        .selectExpr(
            "size(words) n", "posexplode(words || array_distinct(words)) AS (i, term)"
        )
        .groupBy("term")
        .agg(
            F.expr("count_if(i >= n) AS doc_count"),
            F.expr("count_if(i < n) AS total_count"),
        )
        .where(f"doc_count >= {settings.min_df}")
    )
    if stop_words is not None:
        term_counts = remove_stop_words(term_counts, stop_words)
    n_items = corpus.agg(F.count("*")).scalar()
    return (
        term_counts.orderBy(F.desc("total_count"), "term")
        .limit(settings.max_features)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(term, doc_count, total_count))) AS kept"
            )
        )
        .selectExpr("posexplode(kept) AS (term_index, entry)")
        .select("entry.term", "term_index", "entry.doc_count", "entry.total_count")
        .withColumn("idf", F.log((1 + n_items) / (1 + F.col("doc_count"))) + 1)
    )


def vectorize(
    documents: DataFrame, keys: Sequence[str], text_col: str, vocabulary: DataFrame
) -> DataFrame:
    """Compute each document's TF-IDF vector as ``terms`` (ascending indices) and ``weights``.

    Vectors may be empty. Documents are repartitioned once, then terms are counted and weighted
    without another shuffle. The partition count grows with the input to bound partition size.
    """
    n_bytes = documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_tasks = max(
        task_count(documents.sparkSession), n_bytes // _TEXT_BYTES_PER_TASK + 1
    )
    entry_expr = "if(term_index IS NULL, NULL, struct(term_index, raw))"
    return (
        documents.select(*keys, text_col)
        .repartition(n_tasks, keys[0])
        .select(*keys, F.explode_outer(tokenize(text_col)).alias("term"))
        .join(broadcast_vocabulary(vocabulary), "term", "left")
        .groupBy(*keys, "term_index")
        .agg(F.expr("count(*) * max(idf) AS raw"))
        .groupBy(*keys)
        .agg(
            F.expr(f"sort_array(collect_list({entry_expr})) AS entries"),
            F.expr("sqrt(sum(raw * raw)) AS length"),
        )
        .selectExpr(
            *keys,
            "entries.term_index AS terms",
            "transform(entries.raw, x -> x / length) weights",
        )
    )


def explode_vectors(
    vectors: DataFrame, keys: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Return one row per vector entry, with the decoded ``term`` and its ``weight``."""
    entries = vectors.select(*keys, sparse_entries())
    return entries.join(broadcast_vocabulary(vocabulary), "term_index").select(
        *keys, "term", "weight"
    )


def broadcast_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Mark the vocabulary for broadcast, which is safe as it has at most ``max_features`` rows."""
    return F.broadcast(vocabulary.select("term", "term_index", "idf"))


def decode_term_indices(vocabulary: DataFrame) -> Column:
    """Map the indices in the ``terms`` column to their vocabulary terms."""
    vocab_terms = _collect_terms(vocabulary)

    @F.arrow_udf("array<string>")
    def decode_terms(term_indices: pa.Array) -> pa.Array:
        rows = SparseRows.from_lists(term_indices)
        return rows.to_lists(vocab_terms.take(rows.columns))

    return decode_terms("terms")


def vector_summary(vocabulary: DataFrame, n_top_terms: int) -> Column:
    """Return a struct of the vector's ``n_terms``, ``norm`` and highest-weighted ``top_terms``."""
    vocab_terms = _collect_terms(vocabulary)

    def summarize(tile: pa.RecordBatch) -> pa.Array:
        vectors = SparseRows.from_lists(tile["terms"], tile["weights"])
        weights = ScoreBlocks(column_blocks(vectors.dense(max(1, len(vocab_terms)))))
        k_per_row = np.full(len(tile), n_top_terms)
        top_terms = top_k(
            weights, k_per_row, MIN_POSITIVE_SCORE, decimals=_WEIGHT_DECIMALS
        )
        columns = {
            "n_terms": vectors.lengths.astype(np.int32),
            "norm": vectors.norms(),
            "top_terms": top_terms.to_lists(vocab_terms.take(top_terms.columns)),
        }
        return pa.record_batch(columns).to_struct_array()

    return_type = "struct<n_terms: int, norm: double, top_terms: array<string>>"
    return tiled_udf_column(summarize, return_type, "terms", "weights")


def _collect_terms(vocabulary: DataFrame) -> pa.Array:
    return vocabulary.toArrow().sort_by("term_index")["term"].combine_chunks()
