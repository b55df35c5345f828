"""Matrix factorization model that predicts ratings as dot products of user and item factors."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import SizeThreshold, run_concurrently, materialize, scratch_path
from tastemill.functions.vectors import dot
from tastemill.operators.lists import search_once_per_user
from tastemill.operators.search.dense import CosineIndex, DotProductIndex
from tastemill.operators.search.neighbours import find_nearest_neighbours
from tastemill.operators.side_tables import KeyedTable, map_side_join
from tastemill.operators.skew import estimate_vector_bytes, estimate_vector_lookup_size
from tastemill.sources.datasets import Version


@dataclass
class FactorModel:
    """User and item ``features`` keyed by source id. Ties are broken by ascending item id."""

    users: DataFrame
    items: DataFrame

    @classmethod
    def load(cls, version: Version) -> Self:
        return cls(
            version.read("user_factors").select("user_id", "features"),
            version.read("item_factors").select("item_id", "features"),
        )

    def save(self, version: Version) -> None:
        version.write_all(user_factors=self.users, item_factors=self.items)

    def materialized(self) -> "FactorModel":
        """Return a copy with materialized factors, for jobs that read them repeatedly."""
        steps = (lambda: materialize(self.users), lambda: materialize(self.items))
        return FactorModel(*run_concurrently(self.users.sparkSession, *steps))

    @cached_property
    def index(self) -> DotProductIndex:
        return DotProductIndex(self.items.selectExpr("*", "item_id AS tie_rank"))

    def predict(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Add a ``prediction``. Pairs with an unknown id are dropped, or null if ``how='left'``.

        To avoid shuffling the pairs, factors are either broadcast or looked up in a side table.
        """
        spark, ((n_users, _), (n_items, rank)) = pairs.sparkSession, self._shapes
        users = self.users.selectExpr("user_id", "features AS user_vector")
        items = self.items.selectExpr("item_id", "features AS item_vector")
        joined, side_tables = pairs, []
        for vectors, key, count in (users, "user_id", n_users), (
            items,
            "item_id",
            n_items,
        ):
            if estimate_vector_lookup_size(
                count, rank
            ) <= SizeThreshold.BROADCAST_ROWS.of(spark):
                joined = joined.join(F.broadcast(vectors), key, how)
            else:
                n_bytes = estimate_vector_bytes(count, rank)
                side_tables.append(
                    KeyedTable(vectors, key, n_bytes, scratch_path(spark))
                )
        if side_tables:
            joined = map_side_join(joined, side_tables, how)
        prediction = dot("user_vector", "item_vector", rank).alias("prediction")
        return joined.select(*pairs.columns, prediction)

    def queries(self, k: int) -> DataFrame:
        """Build a top-``k`` query for every user."""
        return self.users.selectExpr("user_id", "features", f"{k} AS k")

    def recommend_all(self, k: int, seen: DataFrame | None = None) -> DataFrame:
        """Return ranked lists for all users, excluding the distinct pairs in ``seen``."""
        return self.index.search(self.queries(k), "user_id", seen)

    def recommend(self, users: DataFrame, seen: DataFrame | None = None) -> DataFrame:
        """Return ranked lists for distinct ``users`` with a per-user ``k``, skipping unknown ids."""
        queries = users.select("user_id", "k").join(self.users, "user_id")
        return self.index.search(queries, "user_id", seen)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return a ranked list for each request from a known user."""
        return search_once_per_user(requests, self.recommend)

    @cached_property
    def _shapes(self) -> list[tuple[int, int]]:
        steps = (lambda: shape(self.users), lambda: shape(self.items))
        return run_concurrently(self.users.sparkSession, *steps)


def shape(factors: DataFrame) -> tuple[int, int]:
    """Return the row count and vector dimension of a factor table."""
    return tuple(
        factors.selectExpr("count(*)", "coalesce(max(size(features)), 0)").first()
    )


def similar_items(item_factors: DataFrame, k: int) -> DataFrame:
    """Rank each item's nearest neighbours by cosine similarity, excluding self and zero vectors."""

    def search(items: DataFrame, queries: DataFrame) -> DataFrame:
        return CosineIndex(items).search(queries, "item_id")

    nonzero = item_factors.where("exists(features, x -> x != 0)")
    return find_nearest_neighbours(
        nonzero.selectExpr("*", "item_id AS tie_rank"), ["features"], k, search
    )
