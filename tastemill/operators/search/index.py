"""Exact top-k search that prunes shards that cannot improve a query's results."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import SizeThreshold, run_concurrently, materialize
from tastemill.functions.arrays import slice_batch
from tastemill.functions.top_k import MIN_SCORE
from tastemill.operators.ordering import top_per_group
from tastemill.operators.search.scorers import Scorer
from tastemill.operators.search.shards import (
    BYTES_PER_ENTRY,
    BYTES_PER_ITEM,
    ScorerFactory,
    Shards,
)
from tastemill.operators.search.sweep import (
    RANKED_LISTS_SCHEMA,
    PrunedShardScan,
    UpperBoundsFn,
    repartition_by_query,
    compute_scan_task_count,
)
from tastemill.operators.skew import shuffle_join

_MAX_TIE_RANK = 2**63 - 1
_TIE_WINNERS_CELL = -(2**31)
_TIE_WINNERS_SHARD_FRACTION = 1 / 16


class ItemIndex(ABC):
    """Index of items with an ``item_id``, a unique ``tie_rank`` (lower wins ties) and a vector.

    If the items fit the index size limit, they are searched as one broadcast shard. Otherwise they
    are partitioned into multiple shards, and the subclass defines how those are searched.
    """

    vector_columns: tuple[str, ...]
    make_scorer: ScorerFactory

    def __init__(self, items: DataFrame, *extra_columns: str) -> None:
        items = items.selectExpr(
            "item_id",
            "bigint(tie_rank) AS tie_rank",
            *self.vector_columns,
            *extra_columns,
        )
        length_expr = f"size({self.vector_columns[0]})"
        size_stats = items.selectExpr("count(*)", f"coalesce(sum({length_expr}), 0)")
        self.n_items, self.n_entries = size_stats.first()
        max_bytes = SizeThreshold.INDEX_BYTES.of(items.sparkSession)
        if (
            self.n_entries * BYTES_PER_ENTRY + self.n_items * BYTES_PER_ITEM
            <= max_bytes
        ):
            self.shards = Shards(items.withColumn("shard", F.lit(0)), 1, self.n_items)
        else:
            n_bytes = F.expr(f"{length_expr} * {BYTES_PER_ENTRY} + {BYTES_PER_ITEM}")
            self.shards = self._cut(items.withColumn("n_bytes", n_bytes), max_bytes)

    def search(
        self,
        queries: DataFrame,
        key: str,
        seen: DataFrame | None = None,
        least: float = MIN_SCORE,
    ) -> DataFrame:
        """Return ranked lists for ``queries``, each with a unique ``key``, ``k`` and a vector.

        Scores are rounded before ranking. Items that score below ``least`` or that the query has
        already seen are excluded. Pass seen items either as ``key`` and ``item_id`` rows in
        ``seen``, or as a short array in a ``seen`` column of ``queries``.
        """
        if seen is not None:
            seen = self.shards.item_lists(seen, key, "seen")
        if self.shards.count > 1:
            return self._search_shards(queries, key, seen, least)
        shard_queries = _join_seen_items(
            queries.withColumn("shard", F.lit(0)), key, seen
        )
        return self._rank(shard_queries, key, least).select(key, "item_ids", "scores")

    def _rank(
        self, shard_queries: DataFrame, key: str, least: float = MIN_SCORE
    ) -> DataFrame:
        return rank_per_shard(self.shards, self.make_scorer, shard_queries, key, least)

    def _sweep_rows(
        self, queries: DataFrame, key: str, seen: DataFrame | None
    ) -> DataFrame:
        """Return one row per ``query`` with its ``k``, vector and full list of ``seen`` items."""
        if "seen" not in queries.columns and seen is not None:
            seen_by_query = seen.groupBy(key).agg(
                F.flatten(F.collect_list("seen")).alias("seen")
            )
            queries = shuffle_join(queries, seen_by_query, key, "left")
        return queries.selectExpr(
            f"bigint({key}) AS query",
            "int(k) AS k",
            *self.vector_columns,
            "seen" if "seen" in queries.columns else "NULL::array<long> AS seen",
        )

    @abstractmethod
    def _cut(self, items: DataFrame, max_bytes: int) -> Shards:
        """Partition the items into shards of at most ``max_bytes``."""

    @abstractmethod
    def _search_shards(
        self, queries: DataFrame, key: str, seen: DataFrame | None, least: float
    ) -> DataFrame:
        """Run ``search`` over multiple shards, given one list of ``seen`` items per key and shard."""


class BoundedIndex(ItemIndex):
    """An index that prunes shards using the score upper bounds that ``_cut`` sets in ``_bounds``.

    Each query is shuffled once, regardless of how many shards are pruned.
    """

    _bounds: UpperBoundsFn

    def _search_shards(
        self, queries: DataFrame, key: str, seen: DataFrame | None, least: float
    ) -> DataFrame:
        spark = queries.sparkSession
        query_rows, shards, min_tie_ranks = run_concurrently(
            spark,
            lambda: materialize(self._sweep_rows(queries, key, seen)),
            lambda: self.shards.stored,
            lambda: self.shards.summarize(F.min("tie_rank"), _MAX_TIE_RANK),
        )
        max_query_bytes = SizeThreshold.QUERY_BYTES.of(spark)
        scan = PrunedShardScan(
            shards,
            self.n_items,
            self.make_scorer,
            self._bounds,
            min_tie_ranks,
            max_query_bytes,
            least,
        )
        repartitioned = repartition_by_query(
            query_rows, compute_scan_task_count(spark, query_rows.count())
        )
        return repartitioned.mapInArrow(
            scan.lists, RANKED_LISTS_SCHEMA
        ).withColumnRenamed("query", key)


def assign_cells_with_tie_priority(
    items: DataFrame, cell: Column, shard_bytes: int
) -> DataFrame:
    """Add a ``cell`` column, reserving the first cell for the items with the lowest ``tie_rank``.

    A zero-vector query scores all items equally, so this puts its entire top-k in the first shard.
    """
    n_priority_items = max(
        1, int(shard_bytes / BYTES_PER_ITEM * _TIE_WINNERS_SHARD_FRACTION)
    )
    rank_cutoff = (
        items.select("tie_rank")
        .orderBy("tie_rank")
        .limit(n_priority_items)
        .agg(F.max("tie_rank"))
    )
    has_priority = F.col("tie_rank") <= rank_cutoff.first()[0]
    return items.withColumn(
        "cell", F.when(has_priority, _TIE_WINNERS_CELL).otherwise(cell)
    )


def tiled_udf_column(
    tile_fn: Callable[[pa.RecordBatch], pa.Array], return_type: str, *columns: str
) -> Column:
    """Build an Arrow UDF column that applies ``tile_fn`` to ``columns``, one row tile at a time."""

    @F.arrow_udf(return_type)
    def apply_to_tiles(rows: pa.Array) -> pa.Array:
        tiles = slice_batch(pa.RecordBatch.from_struct_array(rows), Scorer.tile_rows)
        return pa.concat_arrays([tile_fn(tile) for tile in tiles])

    # Mark the UDF nondeterministic so the optimiser does not evaluate it again inside a filter.
    return apply_to_tiles.asNondeterministic()(F.struct(*columns))


def rank_per_shard(
    shards: Shards,
    make_scorer: ScorerFactory,
    shard_queries: DataFrame,
    key: str,
    least: float,
) -> DataFrame:
    """Return a ranked list for each query-shard pair."""
    return shards.scan(
        shard_queries.withColumn("k", F.expr("int(k)")),
        key,
        make_scorer,
        partial(Scorer.rank, key=key, least=least),
        f"{key} long, k int, item_ids array<long>, scores array<double>, tie_ranks array<long>",
    )


def merge_ranked_lists(ranked_lists: DataFrame, key: str) -> DataFrame:
    """Merge per-shard ranked lists into one top-k list per key."""
    candidates = ranked_lists.select(
        key, "k", F.inline(F.arrays_zip("item_ids", "scores", "tie_ranks"))
    )
    return (
        top_per_group(candidates, key, [F.desc("scores"), "tie_ranks"], F.col("k"))
        .groupBy(key)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(item_rank, item_ids, scores))) AS entries"
            )
        )
        .select(key, "entries.item_ids", "entries.scores")
    )


def _join_seen_items(
    shard_queries: DataFrame, key: str, seen: DataFrame | None
) -> DataFrame:
    return (
        shard_queries
        if seen is None
        else shard_queries.join(seen, [key, "shard"], "left")
    )
