"""Solve for user or item factors while holding the opposite side's factors fixed.

This is one half-step of alternating least squares (ALS), in double precision. The normal equations
are additive, so a hot key is pre-aggregated across tasks and only its partial sums are shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import (
    SizeThreshold,
    cached,
    materialize,
    scratch_path,
    task_count,
)
from tastemill.functions.arrays import (
    SparseRows,
    flat_values,
    from_matrix,
    list_lengths,
    rebatch_by_cost,
    to_matrix,
)
from tastemill.functions.vectors import sum_arrays
from tastemill.operators.factor_model import FactorModel, shape
from tastemill.operators.matrix_sums import sum_over_batches
from tastemill.operators.side_tables import (
    PrepartitionedTable,
    KeyedTable,
    partition_for_key,
)
from tastemill.operators.skew import (
    HotKeys,
    estimate_vector_bytes,
    lookup_join,
    estimate_vector_lookup_size,
)
from tastemill.sources.files import ScratchFolder

_OPPOSITE_KEY = {"user_id": "item_id", "item_id": "user_id"}

# Below this many ratings per block, task startup overhead exceeds compute time.
_SMALL_BLOCK_ROWS = 50_000
# Above this many ratings per block, the aggregation may spill to disk.
_LARGE_BLOCK_ROWS = 3_000_000
# A group's partial sums use as much memory as this many ratings.
_RATINGS_PER_GROUP = 25

# Maps a block's grouped ratings and the fixed factors they reference to result batches.
BlockFunction = Callable[[Iterable[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]]


class FixedFactors:
    """The factors held fixed during an ALS half-step, materialized once.

    They are broadcast if within the threshold, and otherwise written to a side table. Exiting the
    context releases either, so write any dependent results first, and access ``rows`` before
    exiting if the factors are needed later. Factors still partitioned into their solver's
    ``n_blocks`` are written without a shuffle.
    """

    def __init__(
        self,
        vectors: DataFrame,
        key: str,
        n_vectors: int,
        rank: int,
        n_blocks: int | None = None,
    ) -> None:
        self.spark = vectors.sparkSession
        self.rank = rank
        self.shared = None
        vectors = vectors.select(key, "features")
        if (
            0
            < estimate_vector_lookup_size(n_vectors, rank)
            <= SizeThreshold.BROADCAST_ROWS.of(self.spark)
        ):
            self._table = vectors.toArrow().combine_chunks()
            self.shared = self.spark.sparkContext.broadcast(self._table)
        else:
            self._folder = ScratchFolder(self.spark, scratch_path(self.spark))
            if n_blocks:
                self.stored = PrepartitionedTable(
                    vectors, key, n_blocks, self._folder.path
                )
            else:
                n_bytes = estimate_vector_bytes(n_vectors, rank)
                self.stored = KeyedTable(vectors, key, n_bytes, self._folder.path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self.shared:
            self.shared.destroy()
        else:
            self._folder.discard()

    @cached_property
    def rows(self) -> DataFrame:
        if self.shared:
            return self.spark.createDataFrame(self._table)
        return materialize(self.stored.rows(self.spark))

    def gram_matrix(self) -> np.ndarray:
        """Compute the Gram matrix Y'Y over all factors."""
        if self.shared:
            return _gram_matrix(self._table)
        return sum_over_batches(
            self.stored.rows(self.spark), _gram_matrix, (self.rank, self.rank)
        )


class SideSolver:
    """Solver for one side's factors, keyed by ``owner`` (``user_id`` or ``item_id``).

    Ratings are partitioned into blocks by ``owner``, with hot keys salted across blocks. Within
    ``resident``, ratings are not reshuffled: the fixed factors are broadcast or looked up by the
    task that needs them. Only the partial sums of hot keys are shuffled.
    """

    def __init__(self, ratings: DataFrame, owner: str) -> None:
        spark = ratings.sparkSession
        n_ratings = ratings.count()
        self.owner = owner
        self.partner = _OPPOSITE_KEY[owner]
        self.n_ratings = n_ratings
        hot_keys = HotKeys(ratings, [owner])
        n_waves = math.ceil(n_ratings / _LARGE_BLOCK_ROWS / task_count(spark)) or 1
        n_tasks = min(n_waves * task_count(spark), n_ratings // _SMALL_BLOCK_ROWS + 1)
        regular, skewed = hot_keys.split(
            ratings.selectExpr("user_id", "item_id", "double(rating) rating")
        )
        self.n_blocks, self._hot_groups = n_tasks, None
        self._groups = self._grouped(
            regular, n_tasks, partition_for_key(owner, n_tasks), owner
        )
        if hot_keys.found:
            n_tasks = min(n_tasks, hot_keys.n_salts)
            block_id = F.expr(f"int(pmod(xxhash64({owner}, salt), {n_tasks}))")
            self._hot_groups = self._grouped(
                hot_keys.salted(skewed), n_tasks, block_id, owner, "salt"
            )

    @contextmanager
    def resident(self) -> Iterator[Self]:
        """Cache the rating blocks on the executors for the duration of the context."""
        with ExitStack() as stack:
            for groups in (self._groups, self._hot_groups):
                if groups is not None:
                    stack.enter_context(cached(groups))
            yield self

    def solve(
        self, fixed: FixedFactors, reg_param: float, implicit: bool = False
    ) -> DataFrame:
        """Return ``n_ratings``, ``features`` and ``squared_error`` for each ``owner`` id.

        Ids with no rating that matches a fixed factor are omitted. With ``implicit``, ratings are
        counts that raise the confidence in a preference of 1, all other pairs have preference 0,
        and ``squared_error`` is not meaningful.
        """
        owner, rank = self.owner, fixed.rank
        background = fixed.gram_matrix() if implicit else np.zeros((rank, rank))
        accumulate = partial(
            _accumulate_normal_equations, owner=owner, implicit=implicit
        )
        solve = partial(
            _solve_normal_equations,
            owner=owner,
            reg_param=reg_param,
            background=background,
        )
        solution_schema = f"{owner} long, n_ratings long, features array<double>, squared_error double"

        regular = _map_blocks(
            self._groups,
            fixed,
            lambda *args: map(solve, accumulate(*args)),
            solution_schema,
        )
        if self._hot_groups is None:
            return regular
        n_sums = (rank + 1) * (rank + 2) // 2
        sums_schema = f"{owner} long, n_ratings long, sums array<double>"
        return regular.union(
            _map_blocks(self._hot_groups, fixed, accumulate, sums_schema)
            .groupBy(owner)
            .agg(
                F.sum("n_ratings").alias("n_ratings"),
                sum_arrays("sums", n_sums).alias("sums"),
            )
            .mapInArrow(lambda batches: map(solve, batches), solution_schema)
        )

    def _grouped(
        self, ratings: DataFrame, n_tasks: int, block_id: Column, *keys: str
    ) -> DataFrame:
        return (
            ratings.withColumn("block", block_id)
            .repartitionById(n_tasks, "block")
            .groupBy("block", *keys)
            .agg(F.expr(f"collect_list(struct({self.partner}, rating)) AS entries"))
            .select(self.owner, f"entries.{self.partner}", "entries.rating")
        )


def _map_blocks(
    groups: DataFrame, fixed: FixedFactors, block_fn: BlockFunction, schema: str
) -> DataFrame:
    if broadcast := fixed.shared:
        return groups.mapInArrow(
            lambda batches: block_fn(batches, broadcast.value), schema
        )
    side_table = fixed.stored
    max_cost = SizeThreshold.TASK_ROWS.of(fixed.spark)

    def estimate_cost(batch: pa.RecordBatch) -> np.ndarray:
        return list_lengths(batch[side_table.key]) + _RATINGS_PER_GROUP

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_cost(batches, estimate_cost, max_cost):
            if factors := side_table.fetch(
                pc.list_flatten(block[side_table.key]).drop_null().to_numpy()
            ):
                yield from block_fn([block], factors)

    return groups.mapInArrow(process_partition, schema)


def fold_in(
    ratings: DataFrame, model: FactorModel, reg_param: float, owner: str
) -> DataFrame:
    """Compute factors for ids missing from ``model``, using its factors for the opposite side."""
    factors_by_key = {"user_id": model.users, "item_id": model.items}
    existing = factors_by_key[owner]
    opposite_factors = factors_by_key[_OPPOSITE_KEY[owner]]
    new_id_ratings = materialize(
        lookup_join(ratings, existing.select(owner), owner, "left_anti")
    )
    with FixedFactors(
        opposite_factors, _OPPOSITE_KEY[owner], *shape(opposite_factors)
    ) as fixed:
        solution = SideSolver(new_id_ratings, owner).solve(fixed, reg_param)
        return materialize(solution.drop("squared_error"))


def _accumulate_normal_equations(
    batches: Iterable[pa.RecordBatch], fixed: pa.Table, owner: str, implicit: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of Z'Z per group, where each row of Z is [fixed vector, target]."""
    ids = fixed[_OPPOSITE_KEY[owner]].combine_chunks()
    vectors = to_matrix(fixed["features"])
    triu_indices = np.triu_indices(vectors.shape[1] + 1)
    for batch in filter(len, batches):
        raw_ratings = SparseRows.from_lists(
            batch[_OPPOSITE_KEY[owner]], batch["rating"]
        )
        indices = pc.index_in(raw_ratings.columns, ids).fill_null(-1).to_numpy()
        ratings = SparseRows(raw_ratings.lengths, indices, raw_ratings.values).where(
            indices >= 0
        )
        sums = np.zeros((len(ratings), len(triu_indices[0])))
        for rows, factor_indices, values in ratings.stacks:
            inputs = vectors.take(factor_indices, axis=0)
            targets = values[:, :, None]
            if implicit:
                # Scale so that Z'Z holds the sums of count * y y' and of (1 + count) * y.
                inputs = inputs * np.sqrt(targets)
                targets = (1 + targets) / np.sqrt(targets)
            z = np.concatenate([inputs, targets], axis=2)
            sums[rows] = (z.swapaxes(1, 2) @ z)[:, *triu_indices]
        totals = {
            owner: batch[owner],
            "n_ratings": ratings.lengths,
            "sums": from_matrix(sums),
        }
        yield pa.record_batch(totals).filter(ratings.lengths > 0)


def _solve_normal_equations(
    totals: pa.RecordBatch, owner: str, reg_param: float, background: np.ndarray
) -> pa.RecordBatch:
    rank = len(background)
    triu_rows, triu_cols = np.triu_indices(rank + 1)
    moments = np.empty((len(totals), rank + 1, rank + 1))
    sums = flat_values(totals["sums"]).reshape(-1, len(triu_rows))
    moments[:, triu_rows, triu_cols] = moments[:, triu_cols, triu_rows] = sums
    penalties = reg_param * totals["n_ratings"].to_numpy()[:, None, None] * np.eye(rank)
    normal_matrices = moments[:, :rank, :rank] + background + penalties
    vectors = np.linalg.solve(normal_matrices, moments[:, :rank, rank:])[:, :, 0]
    residual_weights = np.column_stack([vectors, np.full(len(totals), -1.0)])
    errors = np.einsum("ni,nij,nj->n", residual_weights, moments, residual_weights)
    columns = [
        totals[owner],
        totals["n_ratings"],
        from_matrix(vectors),
        np.maximum(errors, 0.0),
    ]
    return pa.record_batch(
        columns, names=[owner, "n_ratings", "features", "squared_error"]
    )


def _gram_matrix(factors: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = to_matrix(factors["features"])
    return vectors.T @ vectors
