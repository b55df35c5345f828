"""Multi-shard search: each task holds a batch of queries and scans the shards sequentially.

Shuffling queries to shards would replicate each query once per shard it needs. Instead, queries are
shuffled once and tasks read the shards from shared storage. A task holds one batch and one shard in
memory at a time, and receives a bounded number of queries.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.cluster import SizeThreshold, task_count
from tastemill.functions.arrays import (
    SparseRows,
    flat_values,
    list_lengths,
    concat_ranges,
    rebatch_by_cost,
    round_half_up,
)
from tastemill.functions.vectors import SCORE_DECIMALS
from tastemill.operators.search.shards import BYTES_PER_ENTRY, ScorerFactory
from tastemill.operators.side_tables import SideTable

RANKED_LISTS_SCHEMA = "query long, item_ids array<long>, scores array<double>"

# Estimated task memory per query: its row, each top-k result slot, and each shard's upper bound.
_BYTES_PER_QUERY = 64
_BYTES_PER_RESULT_SLOT = 64
_BYTES_PER_BOUND = 64
# Every task sets up every shard. A smaller fraction of TASK_QUERIES does not amortize that cost.
_MIN_TASK_FRACTION = 1 / 4
# Below this fraction, shard setup would take longer than the search itself.
_SHORT_TASK_FRACTION = 1 / 16
_FLOAT_SLACK = 1e-9

# Prepares a tile of queries for the scorer and returns it with the IDs of the shards it needs.
RouteFn = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, Iterable[int]]]
# Returns a query-by-shard matrix of upper bounds on item scores.
UpperBoundsFn = Callable[[pa.RecordBatch], np.ndarray]


def compute_scan_task_count(
    spark: SparkSession, n_queries: int, n_items: int = 0
) -> int:
    """Return the number of scan tasks, rounded up to full waves to avoid stragglers.

    If each query scores all ``n_items``, the queries per task decrease as the item count grows.
    """
    n_cores = spark.sparkContext.defaultParallelism
    tasks_by_queries = n_queries / SizeThreshold.TASK_QUERIES.of(spark)
    tasks_by_pairs = min(
        n_queries * n_items / SizeThreshold.TASK_PAIRS.of(spark),
        tasks_by_queries / _SHORT_TASK_FRACTION,
    )
    target_tasks = max(
        1,
        tasks_by_queries,
        tasks_by_pairs,
        min(task_count(spark), tasks_by_queries / _MIN_TASK_FRACTION),
    )
    return math.ceil(target_tasks / n_cores) * n_cores


def repartition_by_query(df: DataFrame, n_tasks: int) -> DataFrame:
    # Partition by ID: Spark could replace a shuffle by key with an earlier join's, and coalesce it.
    return df.repartitionById(n_tasks, F.expr(f"int(pmod(xxhash64(query), {n_tasks}))"))


@dataclass(frozen=True)
class ShardScan:
    """Shard scan for text, where a shard's weights must be read to know if a query can skip it."""

    shards: SideTable
    n_items: int
    make_scorer: ScorerFactory
    route: RouteFn
    query_bytes: int
    least: float

    def lists(self, queries: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ranked lists for rows of ``query``, ``k``, ``terms``, ``weights`` and ``seen``."""
        # Halve the memory budget, since splitting a batch into tiles temporarily holds two copies.
        for batch in rebatch_by_cost(queries, self._n_bytes, self.query_bytes // 2):
            top_k, (tiles, shard_ids) = _RunningLists(batch), self._routed(batch)
            del batch
            for shard_id in shard_ids:
                self._visit(shard_id, tiles, top_k)
                pa.default_memory_pool().release_unused()
            del tiles
            yield top_k.lists()
        pa.default_memory_pool().release_unused()

    def _n_bytes(self, queries: pa.RecordBatch) -> np.ndarray:
        return _estimate_query_bytes(queries, "terms", self.n_items)

    def _routed(self, batch: pa.RecordBatch) -> tuple[list[pa.RecordBatch], list[int]]:
        # Query tiling does not depend on the scorer's items, so a single item is enough.
        scorer = self.make_scorer(self.shards.piece(min(self.shards.files))[:1])
        tiles, required_shards = zip(*map(self.route, scorer.tiles(batch)))
        return list(tiles), sorted(
            set().union(*required_shards) & self.shards.files.keys()
        )

    def _visit(
        self, shard_id: int, tiles: list[pa.RecordBatch], top_k: "_RunningLists"
    ) -> None:
        scorer = self.make_scorer(self.shards.piece(shard_id))
        candidate_tiles = filter(len, map(scorer.promising, top_k.with_floors(tiles)))
        if results := [
            scorer.rank(tile, "query", self.least) for tile in candidate_tiles
        ]:
            top_k.offer(pa.Table.from_batches(results))


@dataclass(frozen=True)
class PrunedShardScan:
    """Shard scan that uses known score ``bounds`` to avoid reading shards that no query needs.

    Each query first searches the shard with its highest upper bound. Its k-th best score so far is
    the pruning threshold: it scores another shard only if that shard's bound reaches the threshold.
    """

    shards: SideTable
    n_items: int
    make_scorer: ScorerFactory
    bounds: UpperBoundsFn
    best_tie_ranks: np.ndarray
    query_bytes: int
    least: float

    def lists(self, queries: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ranked lists for rows of ``query``, ``k``, ``features`` and ``seen``."""
        # Halve the memory budget, since sorting a batch temporarily holds two copies.
        for batch in rebatch_by_cost(queries, self._n_bytes, self.query_bytes // 2):
            yield self._search(batch.sort_by("query"))
        pa.default_memory_pool().release_unused()

    def _n_bytes(self, queries: pa.RecordBatch) -> np.ndarray:
        bounds_bytes = self.shards.count * _BYTES_PER_BOUND
        return _estimate_query_bytes(queries, "features", self.n_items) + bounds_bytes

    def _search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        top_k = _RunningLists(batch)
        upper_bounds = self.bounds(batch)
        best_shard_ids = upper_bounds.argmax(axis=1)
        for shard_id in self.shards.files:
            self._visit(shard_id, batch, best_shard_ids == shard_id, top_k)
        for shard_id in self.shards.files:
            can_improve = self._promising(shard_id, upper_bounds[:, shard_id], top_k)
            self._visit(
                shard_id, batch, can_improve & (best_shard_ids != shard_id), top_k
            )
        return top_k.lists()

    def _promising(
        self, shard_id: int, upper_bounds: np.ndarray, top_k: "_RunningLists"
    ) -> np.ndarray:
        upper_bounds = upper_bounds + np.abs(upper_bounds) * _FLOAT_SLACK
        rounded_bounds = round_half_up(upper_bounds + _FLOAT_SLACK, SCORE_DECIMALS)
        thresholds, tie_ranks = top_k.floors()
        wins_tie = self.best_tie_ranks[shard_id] < tie_ranks
        return (upper_bounds >= self.least) & (
            (rounded_bounds > thresholds) | (rounded_bounds == thresholds) & wins_tie
        )

    def _visit(
        self,
        shard_id: int,
        batch: pa.RecordBatch,
        query_mask: np.ndarray,
        top_k: "_RunningLists",
    ) -> None:
        if query_mask.any():
            scorer = self.make_scorer(self.shards.piece(shard_id))
            shard_queries = batch.append_column("floor", top_k.floors()[0]).filter(
                query_mask
            )
            results = [
                scorer.rank(tile, "query", self.least)
                for tile in scorer.tiles(shard_queries)
            ]
            top_k.offer(pa.Table.from_batches(results))


def _estimate_query_bytes(
    queries: pa.RecordBatch, vector_col: str, n_items: int
) -> np.ndarray:
    n_entries = list_lengths(queries[vector_col]) + list_lengths(queries["seen"])
    n_result_slots = np.clip(queries["k"].to_numpy().astype(np.int64), 0, n_items)
    return (
        n_entries * BYTES_PER_ENTRY
        + n_result_slots * _BYTES_PER_RESULT_SLOT
        + _BYTES_PER_QUERY
    )


class _RunningLists:
    """The running top-k results for each query in a batch."""

    def __init__(self, queries: pa.Table) -> None:
        sorted_queries = queries.select(["query", "k"]).sort_by("query")
        self._keys, self._k = (column.to_numpy() for column in sorted_queries.columns)
        empty = np.zeros(0, np.int64)
        self._best = SparseRows(np.zeros(len(queries), np.int64), empty, np.zeros(0))
        self._tie_ranks = empty

    def floors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and tie rank to beat to enter each top-k list, ordered by ``query``."""
        is_full = self._best.lengths == self._k
        thresholds = np.full(len(self._k), -np.inf)
        last_indices = self._best.offsets[1:][is_full] - 1
        tie_ranks = np.zeros(len(self._k), np.int64)
        thresholds[is_full], tie_ranks[is_full] = (
            self._best.values[last_indices],
            self._tie_ranks[last_indices],
        )
        return thresholds, tie_ranks

    def with_floors(self, tiles: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add a ``floor`` column with the minimum score needed to enter each query's top k."""
        thresholds, _ = self.floors()
        for tile in tiles:
            yield tile.append_column(
                "floor", thresholds[self._keys.searchsorted(tile["query"])]
            )

    def offer(self, candidates: pa.Table) -> None:
        if not len(candidates):
            return
        query_indices = np.repeat(
            self._keys.searchsorted(candidates["query"]),
            list_lengths(candidates["item_ids"]),
        )
        row_indices = np.append(self._best.rows, query_indices)
        item_ids = np.append(self._best.columns, flat_values(candidates["item_ids"]))
        scores = np.append(self._best.values, flat_values(candidates["scores"]))
        tie_ranks = np.append(self._tie_ranks, flat_values(candidates["tie_ranks"]))
        counts = np.bincount(row_indices, minlength=len(self._k))
        lengths = np.minimum(counts, self._k)
        top_indices = np.lexsort((tie_ranks, -scores, row_indices))[
            concat_ranges(counts.cumsum() - counts, lengths)
        ]
        self._best = SparseRows(lengths, item_ids[top_indices], scores[top_indices])
        self._tie_ranks = tie_ranks[top_indices]

    def lists(self) -> pa.RecordBatch:
        top_k = self._best
        item_ids = top_k.to_lists(top_k.columns)
        scores = top_k.to_lists(top_k.values)
        results = pa.record_batch(
            {"query": self._keys, "item_ids": item_ids, "scores": scores}
        )
        return results.filter(top_k.lengths > 0)
