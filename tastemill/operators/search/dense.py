"""Dot product and cosine search over low-dimensional dense vectors in a ``features`` column."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import materialize
from tastemill.functions.arrays import to_matrix, unit_rows
from tastemill.functions.vectors import SCORE_DECIMALS
from tastemill.operators.ordering import hash_sample
from tastemill.operators.search.index import (
    BoundedIndex,
    tiled_udf_column,
    assign_cells_with_tie_priority,
)
from tastemill.operators.search.scorers import (
    CosineScorer,
    DotProductScorer,
    SharedRankingScorer,
)
from tastemill.operators.search.shards import Shards

# Dense queries are cheap to replicate, so prefer small shards with tight score bounds.
_SHARDS_PER_LIMIT = 8
_SHAPE_SAMPLE = 4096
_MAX_PIVOTS = 16_384
_SHELLS_PER_DOUBLING = 256


class DotProductIndex(BoundedIndex):
    """Dot product index, sharded by descending Mahalanobis distance from the mean item vector.

    Given item mean m and covariance C, an item at Mahalanobis distance r from m scores at most
    q.m + r * sqrt(q'Cq). Only outliers can rank highest, so most queries terminate after the
    outermost shards, which make up a smaller fraction of the catalogue as it grows.
    """

    vector_columns = ("features",)
    make_scorer = DotProductScorer

    def _cut(self, items: DataFrame, max_bytes: int) -> Shards:
        # The bound holds for any mean and covariance; estimating them from a sample tightens it.
        sample = to_matrix(
            hash_sample(items, "item_id", _SHAPE_SAMPLE).toArrow()["features"]
        )
        mean = sample.mean(axis=0)
        variances, eigenvectors = np.linalg.eigh(
            (sample - mean).T @ (sample - mean) / len(sample)
        )
        std_devs = np.sqrt(np.maximum(variances, 1e-6 * variances.max() + 1e-30))

        @F.arrow_udf("double")
        def compute_radius(features: pa.Array) -> pa.Array:
            return pa.array(
                np.linalg.norm(
                    (to_matrix(features) - mean) @ eigenvectors / std_devs, axis=1
                )
            )

        shard_bytes = max_bytes // _SHARDS_PER_LIMIT
        items_with_radius = materialize(
            items.withColumn("radius", compute_radius("features"))
        )
        radius_bucket = -F.floor(F.log2(1 + F.col("radius")) * _SHELLS_PER_DOUBLING)
        shards = Shards.cut(
            assign_cells_with_tie_priority(
                items_with_radius, radius_bucket, shard_bytes
            ),
            shard_bytes,
        )
        max_radii = shards.summarize(F.max("radius"), 0.0)

        def compute_upper_bounds(queries: pa.RecordBatch) -> np.ndarray:
            vectors = to_matrix(queries["features"])
            score_std_devs = np.linalg.norm(vectors @ eigenvectors * std_devs, axis=1)
            return (vectors @ mean)[:, None] + np.outer(score_std_devs, max_radii)

        self._bounds = compute_upper_bounds
        return shards


class SharedRankingIndex(DotProductIndex):
    """Index over a query-independent ``score``, treated as a 1-D vector for sharding and bounds."""

    make_scorer = SharedRankingScorer

    def __init__(self, items: DataFrame) -> None:
        score = F.expr(f"round(double(score), {SCORE_DECIMALS})")
        super().__init__(
            items.withColumns({"score": score, "features": F.array(score)}), "score"
        )


class CosineIndex(BoundedIndex):
    """Cosine similarity index for non-zero vectors, sharded by nearest pivot item.

    An item assigned to pivot p lies beyond the hyperplane midway between p and the query's nearest
    pivot, so the query's angle to that hyperplane gives an upper bound on the cosine similarity.
    """

    vector_columns = ("features",)
    make_scorer = CosineScorer

    def _cut(self, items: DataFrame, max_bytes: int) -> Shards:
        shard_bytes = max_bytes // _SHARDS_PER_LIMIT
        n_pivots = min(
            _MAX_PIVOTS, math.ceil(items.agg(F.sum("n_bytes")).first()[0] / shard_bytes)
        )
        sample = CosineScorer.vectors(hash_sample(items, "item_id", n_pivots).toArrow())
        pivots = unit_rows(np.unique(sample.round(3), axis=0))

        def find_nearest_pivot(tile: pa.RecordBatch) -> pa.Array:
            return pa.array((to_matrix(tile["features"]) @ pivots.T).argmax(axis=1))

        items_with_cell = materialize(
            items.withColumn(
                "cell", tiled_udf_column(find_nearest_pivot, "long", "features")
            )
        )
        shards = Shards.cut(items_with_cell, shard_bytes, mix_cells=False)
        pivot_by_shard = shards.summarize(F.min("cell"), 0)

        def compute_upper_bounds(queries: pa.RecordBatch) -> np.ndarray:
            cosines = CosineScorer.vectors(queries) @ pivots.T
            margins = cosines.max(axis=1, keepdims=True) - cosines
            squared_distances = 2 - 2 * pivots[cosines.argmax(axis=1)] @ pivots.T
            squared_sines = margins**2 / (squared_distances + 1e-12)
            return np.sqrt(np.maximum(1 - squared_sines, 0.0))[:, pivot_by_shard]

        self._bounds = compute_upper_bounds
        return shards


def rank_by_global_score(
    items: DataFrame, queries: DataFrame, key: str, seen: DataFrame | None = None
) -> DataFrame:
    """Return each query's top-k items, ranked by a query-independent item ``score``."""
    constant_queries = queries.selectExpr(key, "k", "array(1D) AS features")
    return SharedRankingIndex(items).search(constant_queries, key, seen)
