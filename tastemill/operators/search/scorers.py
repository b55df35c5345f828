"""Score tiles of queries against one item shard within a task and keep each query's top-k."""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.arrays import (
    WORKING_ENTRIES,
    SparseRows,
    list_lengths,
    to_matrix,
    unit_rows,
)
from tastemill.functions.top_k import ScoreBlocks, column_blocks, top_k, top_k_by_row
from tastemill.functions.vectors import SCORE_DECIMALS

# Scanning one posting costs about as much as this many multiplications in a matrix product.
_POSTING_COST = 10
# Looking up a term's posting list costs about as much as scanning this many postings.
_POSTINGS_PER_LOOKUP = 100

# A query counts as one tile row per this many entries in its longest list.
_ENTRIES_PER_ROW = 2048
_LIST_COLUMNS = ("chosen", "seen", "terms")


class Scorer:
    """Base scorer for one shard, with items sorted so that earlier ones win ties."""

    tile_rows = 64
    order = [("tie_rank", "ascending")]

    def __init__(self, items: pa.Table) -> None:
        sort_indices = pc.sort_indices(items, self.order).to_numpy()
        # Avoid copying already sorted items, which may be backed by a file shared between tasks.
        is_sorted = np.array_equal(sort_indices, np.arange(len(items)))
        self.items = (items if is_sorted else items.take(sort_indices)).combine_chunks()
        self.item_ids = self.items["item_id"].to_numpy()
        self.tie_ranks = self.items["tie_rank"].to_numpy()
        self._by_id = np.argsort(self.item_ids)
        self._sorted_ids = self.item_ids[self._by_id]

    def scores(self, queries: pa.RecordBatch, seen: SparseRows | None) -> ScoreBlocks:
        """Return the score matrix in blocks, with one row per query and one column per item."""
        raise NotImplementedError

    def best(
        self, queries: pa.RecordBatch, seen: SparseRows | None, least: np.ndarray
    ) -> SparseRows:
        """Return the indices and scores of each query's top-k unseen items scoring >= ``least``."""
        return top_k(self.scores(queries, seen), queries["k"].to_numpy(), least, seen)

    def tiles(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Batch similarly sized queries into tiles, with fewer per tile for larger queries."""
        column_names = queries.schema.names
        sizes = [
            list_lengths(queries[name])
            for name in _LIST_COLUMNS
            if name in column_names
        ]
        if "k" in column_names:
            sizes.append(queries["k"].to_numpy())
        sort_indices = np.lexsort(sizes)
        costs = np.clip(
            np.max(sizes, axis=0)[sort_indices] // _ENTRIES_PER_ROW, 1, self.tile_rows
        )
        _, tile_offsets = np.unique(
            (costs.cumsum() - 1) // self.tile_rows, return_index=True
        )
        return (queries.take(rows) for rows in np.split(sort_indices, tile_offsets[1:]))

    def locate(self, item_ids: pa.ListArray) -> SparseRows:
        """Map item ids to column indices, dropping ids that are not in this shard."""
        id_lists = SparseRows.from_lists(item_ids)
        item_indices = self._by_id.take(
            np.searchsorted(self._sorted_ids, id_lists.columns), mode="clip"
        )
        in_shard = self.item_ids[item_indices] == id_lists.columns
        return SparseRows(id_lists.lengths, item_indices, id_lists.values).where(
            in_shard
        )

    def rank(self, queries: pa.RecordBatch, key: str, least: float) -> pa.RecordBatch:
        """Return a ranked list for each query with at least one candidate in this shard.

        Queries may include ``seen`` items to exclude and a ``floor`` score reached in other shards.
        """
        seen = self.locate(queries["seen"]) if "seen" in queries.schema.names else None
        if "floor" in queries.schema.names:
            least = np.maximum(
                least, queries["floor"].to_numpy() - 10.0**-SCORE_DECIMALS
            )
        top_items = self.best(queries, seen, least)
        columns = {
            key: queries[key],
            "k": queries["k"],
            "item_ids": top_items.to_lists(self.item_ids[top_items.columns]),
            "scores": top_items.to_lists(top_items.values),
            "tie_ranks": top_items.to_lists(self.tie_ranks[top_items.columns]),
        }
        return pa.record_batch(columns).filter(top_items.lengths > 0)


class DotProductScorer(Scorer):
    def __init__(self, items: pa.Table) -> None:
        super().__init__(items)
        self._blocks = [
            block.copy() for block in column_blocks(self.vectors(self.items).T)
        ]

    @staticmethod
    def vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return to_matrix(rows["features"])

    def scores(self, queries: pa.RecordBatch, seen: SparseRows | None) -> ScoreBlocks:
        query_vectors = self.vectors(queries)
        return ScoreBlocks(query_vectors @ block for block in self._blocks)


class CosineScorer(DotProductScorer):
    @staticmethod
    def vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return unit_rows(to_matrix(rows["features"]))


class SharedRankingScorer(Scorer):
    """Scorer for a query-independent ``score``, where only the top few items are candidates."""

    order = [("score", "descending"), *Scorer.order]

    def scores(self, queries: pa.RecordBatch, seen: SparseRows | None) -> ScoreBlocks:
        top_scores = self.items["score"].to_numpy()[
            : compute_search_depths(queries, seen).max()
        ]
        return ScoreBlocks(
            np.tile(block, (len(queries), 1)) for block in column_blocks(top_scores)
        )


class TextScorer(Scorer):
    """Cosine scorer for sparse unit vectors. A query's vector defaults to its seen items' mean.

    Short queries scan the posting lists of their terms. Long queries share a term with nearly every
    item, so they are prefiltered with a float32 matrix product and only top candidates are rescored.
    """

    def __init__(self, items: pa.Table, n_terms: int) -> None:
        super().__init__(items)
        self.n_terms = n_terms
        self.vectors = SparseRows.from_lists(self.items["terms"], self.items["weights"])
        # All weights are positive, so this bounds the relative error of a float32 score.
        self._error = (self.vectors.lengths.max() + 2) * float(np.finfo(np.float32).eps)

    def best(
        self, queries: pa.RecordBatch, seen: SparseRows | None, least: np.ndarray
    ) -> SparseRows:
        query_vectors = self._directions(queries, seen)
        k = queries["k"].to_numpy()
        if self._follows_postings(query_vectors):
            return top_k_by_row(self._posting_scores(query_vectors), k, least, seen)
        depths = compute_search_depths(queries, seen)
        rescore = partial(self._rescore, query_vectors.dense(self.n_terms), depths)
        approx_scores = ScoreBlocks(
            self._screen(query_vectors, depths), 2 * self._error, rescore
        )
        return top_k(approx_scores, k, least, seen)

    def promising(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Keep queries whose upper bound, from this shard's max term weights, reaches ``floor``."""
        query_vectors = SparseRows.from_lists(queries["terms"], queries["weights"])
        upper_bounds = query_vectors.row_sums(
            query_vectors.values * self._peaks[query_vectors.columns]
        )
        thresholds = np.maximum(
            queries["floor"].to_numpy() - 2 * 10.0**-SCORE_DECIMALS, 0
        )
        can_improve = upper_bounds >= thresholds * query_vectors.norms()
        return queries if can_improve.all() else queries.filter(can_improve)

    def profiles(self, queries: pa.RecordBatch, key: str) -> pa.RecordBatch:
        """Return the mean vector of each query's ``seen`` items."""
        seen = self.locate(queries["seen"])
        sums = self._sum_of(seen)
        terms = sums.to_lists(sums.columns.astype(np.int32))
        weights = sums.to_lists(sums.values / np.repeat(seen.lengths, sums.lengths))
        columns = {
            key: queries[key],
            "n_items": seen.lengths,
            "terms": terms,
            "weights": weights,
        }
        return pa.record_batch(columns)

    def score_chosen(self, queries: pa.RecordBatch, key: str) -> pa.RecordBatch:
        """Score each query's ``chosen`` items, returning one row per query-item pair."""
        seen = self.locate(queries["seen"]) if "seen" in queries.schema.names else None
        query_vectors = self._directions(queries, seen).dense(self.n_terms)
        chosen = self.locate(queries["chosen"])
        columns = {
            key: queries[key].take(chosen.rows),
            "item_id": self.item_ids[chosen.columns],
            "score": self._cosines(query_vectors, chosen.rows, chosen.columns),
        }
        return pa.record_batch(columns)

    def _directions(
        self, queries: pa.RecordBatch, seen: SparseRows | None
    ) -> SparseRows:
        if "terms" in queries.schema.names:
            return SparseRows.from_lists(
                queries["terms"], queries["weights"]
            ).unit_rows()
        return self._sum_of(seen).unit_rows()

    def _sum_of(self, item_lists: SparseRows) -> SparseRows:
        n_items = len(self.item_ids)
        flat_indices, counts = np.unique(
            item_lists.rows * n_items + item_lists.columns, return_counts=True
        )
        rows, columns = np.divmod(flat_indices, n_items)
        item_vectors = self.vectors.take(columns)
        lengths = np.bincount(rows, item_vectors.lengths, len(item_lists)).astype(
            np.int64
        )
        weights = item_vectors.values * np.repeat(counts, item_vectors.lengths)
        sums = SparseRows(lengths, item_vectors.columns, weights).dense(self.n_terms)
        return SparseRows.from_dense(sums, sums > 0)

    def _follows_postings(self, query_vectors: SparseRows) -> bool:
        posting_budget = len(query_vectors) * len(self.vectors.values) / _POSTING_COST
        posting_budget -= len(query_vectors.columns) * _POSTINGS_PER_LOOKUP
        return (
            posting_budget >= 0
            and self._doc_counts[query_vectors.columns].sum() <= posting_budget
        )

    def _posting_scores(self, query_vectors: SparseRows) -> Iterator[np.ndarray]:
        """Yield scores one query at a time, so they are ranked while still in the CPU cache."""
        posting_lists, weights = self._postings
        for start, end in pairwise(query_vectors.offsets):
            doc_counts = self._doc_counts[query_vectors.columns[start:end]]
            if not doc_counts.any():
                yield np.zeros(len(self.item_ids))
                continue
            terms = query_vectors.columns[start:end].tolist()
            products = np.repeat(query_vectors.values[start:end], doc_counts)
            products *= np.concatenate([weights[term] for term in terms])
            item_indices = np.concatenate(
                [posting_lists[term] for term in terms], dtype=np.intp
            )
            yield np.bincount(item_indices, products, len(self.item_ids))

    def _screen(
        self, query_vectors: SparseRows, depths: np.ndarray
    ) -> Iterable[np.ndarray]:
        """Estimate scores for at least ``depths`` items per query. This implementation scores all."""
        queries_by_term = query_vectors.by_column(self.n_terms)
        return (block.times_dense(queries_by_term).T for block in self._blocks)

    def _rounded_up(self, columns: np.ndarray) -> SparseRows:
        """Return float32 item vectors, rounded up so they never underestimate the exact score."""
        item_vectors = self.vectors.take(columns)
        terms = item_vectors.columns.astype(np.min_scalar_type(self.n_terms))
        weights = (item_vectors.values * (1 + self._error)).astype(np.float32)
        return SparseRows(item_vectors.lengths, terms, weights)

    def _rescore(
        self,
        query_vectors: np.ndarray,
        depths: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        """Return exact scores, or -inf for items whose earlier duplicates already fill the top-k."""
        scores = np.full(len(rows), -np.inf)
        needs_rescore = self._n_earlier_copies[columns] < depths[rows]
        scores[needs_rescore] = self._cosines(
            query_vectors, rows[needs_rescore], columns[needs_rescore]
        )
        return scores

    def _cosines(
        self, query_vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        cosines = np.empty(len(rows))
        chunk_ids = self.vectors.lengths[columns].cumsum() // WORKING_ENTRIES
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(rows)]
        ):
            item_vectors = self.vectors.take(columns[start:end])
            flat_indices = (
                np.repeat(rows[start:end] * self.n_terms, item_vectors.lengths)
                + item_vectors.columns
            )
            cosines[start:end] = item_vectors.row_sums(
                query_vectors.take(flat_indices) * item_vectors.values
            )
        return cosines

    @cached_property
    def _peaks(self) -> np.ndarray:
        max_weights = np.zeros(self.n_terms)
        np.maximum.at(max_weights, self.vectors.columns, self.vectors.values)
        return max_weights

    @cached_property
    def _doc_counts(self) -> np.ndarray:
        return np.bincount(self.vectors.columns, minlength=self.n_terms)

    @cached_property
    def _postings(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Inverted index from each term to the items that contain it and their weights."""
        by_term = self.vectors.transposed(self.n_terms)
        split_offsets = by_term.offsets[1:-1]
        return np.split(by_term.columns, split_offsets), np.split(
            by_term.values, split_offsets
        )

    @cached_property
    def _blocks(self) -> list[SparseRows]:
        return [
            self._rounded_up(block)
            for block in column_blocks(np.arange(len(self.item_ids)))
        ]

    @cached_property
    def _n_earlier_copies(self) -> np.ndarray:
        occurrences = Counter()
        duplicate_counts = np.zeros(len(self.item_ids), np.int64)
        terms = self.vectors.columns
        weights = self.vectors.values
        # Only vectors with the same weight sum can be duplicates.
        unique_sums = np.unique_all(self.vectors.row_sums(weights))
        for row in np.flatnonzero(unique_sums.counts[unique_sums.inverse_indices] > 1):
            start, end = self.vectors.offsets[row : row + 2]
            vector_key = terms[start:end].tobytes() + weights[start:end].tobytes()
            duplicate_counts[row] = occurrences[vector_key]
            occurrences[vector_key] += 1
        return duplicate_counts


def compute_search_depths(
    queries: pa.RecordBatch, seen: SparseRows | None
) -> np.ndarray:
    """Return how many candidates each query needs to guarantee ``k`` unseen results."""
    return queries["k"].to_numpy().astype(np.int64) + (
        0 if seen is None else seen.lengths
    )
