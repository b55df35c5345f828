"""The content-based model: a vocabulary and a TF-IDF vector for every item in the corpus."""

from dataclasses import dataclass
from functools import cached_property
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import materialize
from tastemill.functions.top_k import MIN_POSITIVE_SCORE
from tastemill.functions.vectors import total
from tastemill.operators.search.neighbours import (
    items_to_queries,
    find_nearest_neighbours,
)
from tastemill.operators.search.text import TextIndex
from tastemill.operators.tfidf import explode_vectors, vectorize
from tastemill.sources.datasets import Version


@dataclass
class TextModel:
    """A TF-IDF vocabulary and item vectors, including empty vectors.

    ``vectors`` has the columns ``item_id``, ``tie_rank``, ``terms`` and ``weights``.
    """

    vocabulary: DataFrame
    vectors: DataFrame

    def __post_init__(self) -> None:
        self._index, self._making_index = None, Lock()

    @classmethod
    def of(cls, corpus: DataFrame, text_col: str, vocabulary: DataFrame) -> Self:
        return cls(
            vocabulary, vectorize(corpus, ["item_id", "tie_rank"], text_col, vocabulary)
        )

    @classmethod
    def load(cls, version: Version) -> Self:
        return cls(version.read("vocabulary"), version.read("item_vectors"))

    def save(self, version: Version) -> Self:
        """Write both tables and return the model reloaded from storage."""
        version.write_all(vocabulary=self.vocabulary, item_vectors=self.vectors)
        return self.load(version)

    def materialized(self) -> Self:
        """Return a copy with materialized vectors, for jobs that read them repeatedly."""
        return type(self)(self.vocabulary, materialize(self.vectors))

    @cached_property
    def n_terms(self) -> int:
        return self.vocabulary.count()

    @property
    def index(self) -> TextIndex:
        """The search index. It stores all vectors, so a lock ensures that it is built only once."""
        with self._making_index:
            if self._index is None:
                self._index = TextIndex(self.vectors, self.n_terms)
        return self._index

    def weights(self) -> DataFrame:
        return explode_vectors(self.vectors, ["item_id"], self.vocabulary)

    def item_summaries(self) -> DataFrame:
        return self.vectors.select(
            "item_id",
            F.size("terms").alias("n_terms"),
            total("weights").alias("weight_sum"),
        )

    def weight_sums(self) -> DataFrame:
        """Sum each item's weights, giving its ``score`` against an all-ones profile vector."""
        return self.vectors.select(
            "item_id", "tie_rank", total("weights").alias("score")
        )

    def similar_items(self, k: int) -> DataFrame:
        """Rank each item's ``k`` nearest neighbours among other items that share a term with it."""

        def search(items: DataFrame, queries: DataFrame) -> DataFrame:
            return TextIndex(items, self.n_terms).search(
                queries, "item_id", least=MIN_POSITIVE_SCORE
            )

        return find_nearest_neighbours(
            self.vectors, TextIndex.vector_columns, k, search
        )

    def similar_to(self, documents: DataFrame, text_col: str, k: int) -> DataFrame:
        """Like ``similar_items``, but for the text of items outside the corpus."""
        vectors = materialize(
            vectorize(documents, ["item_id"], text_col, self.vocabulary)
        )
        queries = items_to_queries(vectors, TextIndex.vector_columns, k)
        return self.index.search(queries, "item_id", least=MIN_POSITIVE_SCORE)
