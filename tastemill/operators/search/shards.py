"""Split an item table into shards that fit in task memory, and join queries to those shards."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextvars import copy_context
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.cluster import (
    SizeThreshold,
    broadcast,
    materialize,
    scratch_path,
    repartition_for_compute,
    task_count,
)
from tastemill.operators.search.scorers import Scorer
from tastemill.operators.side_tables import SideTable
from tastemill.operators.skew import lookup_join

# Estimated task memory per item: its vector entries, plus its column in a score matrix tile.
BYTES_PER_ENTRY = 12
BYTES_PER_ITEM = 512

# Caps the size of every per-shard summary.
MAX_SHARDS = 65_536
# Scoring tasks vary in duration, so run a few waves of them to balance the load.
_TASK_WAVES = 3

ScorerFactory = Callable[[pa.Table], Scorer]
ShardQueryFn = Callable[[Scorer, pa.RecordBatch], pa.RecordBatch]


def assign_partitions_by_size(
    df: DataFrame, key: str, output_col: str, target_bytes: int, mix_cells: bool = True
) -> tuple[DataFrame, int]:
    """Assign rows to partitions of about ``target_bytes`` each, in ``cell`` order.

    Cells come from a small fixed range. Each gets a contiguous range of the total ``n_bytes``, and
    each ``key`` hashes to an offset within its cell's range, so a large cell is split across many
    partitions. If ``mix_cells`` is false, every cell starts a new partition. Returns the rows with
    their partition ID in ``output_col``, and the number of partitions.
    """
    cell_sizes = (
        df.groupBy("cell").agg(F.sum("n_bytes").alias("span")).toArrow().sort_by("cell")
    )
    spans = cell_sizes["span"].to_numpy()
    if not mix_cells:
        spans = np.ceil(spans / target_bytes).astype(np.int64) * target_bytes
    cell_ranges = pa.table(
        {"cell": cell_sizes["cell"], "span": spans, "start": spans.cumsum() - spans}
    )
    partition_id = F.expr(
        f"int((start + pmod(xxhash64({key}), span)) div {target_bytes})"
    )
    joined_df = df.join(
        F.broadcast(df.sparkSession.createDataFrame(cell_ranges)), "cell"
    )
    assigned_df = joined_df.withColumn(output_col, partition_id).drop(
        "span", "start", "n_bytes"
    )
    return assigned_df, math.ceil(spans.sum() / target_bytes)


class Shards:
    """``items`` split into ``count`` size-limited shards, identified by the ``shard`` column."""

    def __init__(self, items: DataFrame, n_shards: int, n_items: int) -> None:
        self.spark = items.sparkSession
        self.items = items
        self.count = n_shards
        self.n_items = n_items
        # Lazily created resources must be scoped to the shards, not a stream's first micro-batch.
        self._scope = copy_context()

    @classmethod
    def cut(cls, items: DataFrame, target_bytes: int, mix_cells: bool = True) -> Self:
        """Build shards of about ``target_bytes`` each with ``assign_partitions_by_size``."""
        sharded_df, n_shards = assign_partitions_by_size(
            items, "item_id", "shard", target_bytes, mix_cells
        )
        if n_shards > MAX_SHARDS:
            raise ValueError(
                f"the items need {n_shards} shards, but {MAX_SHARDS} are the most;"
                f" raise {SizeThreshold.INDEX_BYTES.key} and the executors' memory with it"
            )
        sharded_df = materialize(sharded_df)
        return cls(sharded_df, n_shards, sharded_df.count())

    def new_folder(self) -> str:
        """Return a scratch path with the same lifetime as the shards."""
        return self._scope.copy().run(scratch_path, self.spark)

    @cached_property
    def stored(self) -> SideTable:
        """The shards, persisted as files that any task can read."""
        return SideTable(
            self.items, "tie_rank", F.col("shard"), self.count, self.new_folder()
        )

    def summarize(self, agg_expr: Column, default: float) -> np.ndarray:
        """Aggregate the items of each shard, using ``default`` for empty shards."""
        aggregated = self.items.groupBy("shard").agg(agg_expr.alias("value")).toArrow()
        values = np.full(self.count, default)
        values[aggregated["shard"].to_numpy()] = aggregated["value"].to_numpy()
        return values

    def item_lists(self, pairs: DataFrame, key: str, output_col: str) -> DataFrame:
        """Collect indexed item IDs per key and shard, so list size is bounded by shard size."""
        item_shards = self.items.select("item_id", "shard")
        return (
            lookup_join(
                pairs.select(key, "item_id"), item_shards, "item_id", size=self.n_items
            )
            .groupBy(key, "shard")
            .agg(F.collect_list("item_id").alias(output_col))
        )

    def scan(
        self,
        queries: DataFrame,
        key: str,
        make_scorer: ScorerFactory,
        query_fn: ShardQueryFn,
        schema: str,
    ) -> DataFrame:
        """Apply ``query_fn`` to tiles of ``queries``, where each row targets one ``shard``.

        A single shard is broadcast. Multiple shards are cogrouped with their queries and replicated
        once for every few thousand queries, so that a hot shard is spread across many tasks.
        """

        def process_batches(
            batches: Iterable[pa.RecordBatch], items: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            scorer = None
            for batch in batches:
                if len(batch) and len(items):
                    scorer = scorer or make_scorer(items)
                    yield from (query_fn(scorer, tile) for tile in scorer.tiles(batch))

        if self.count == 1:
            broadcast_items = self._broadcast
            return repartition_for_compute(queries, key).mapInArrow(
                lambda batches: process_batches(batches, broadcast_items.value), schema
            )

        def process_group(query_group: pa.Table, items: pa.Table) -> pa.Table:
            batches = list(process_batches(query_group.to_batches(), items))
            return pa.Table.from_batches(batches) if batches else pa.table({})

        grouped_queries, grouped_items = self._salted(queries, key)
        return grouped_queries.cogroup(grouped_items).applyInArrow(
            process_group, schema
        )

    def _salted(self, queries: DataFrame, key: str) -> list[GroupedData]:
        """Group queries and shard replicas by salt, where each salt belongs to exactly one shard.

        Groups are few and large, so they are assigned to tasks round-robin rather than by hash.
        """
        size_exprs = [
            f"coalesce(size({name}), 0)"
            for name, dtype in queries.dtypes
            if "array" in dtype
        ]
        n_bytes = F.expr(
            f"sum({' + '.join(size_exprs)}) * {BYTES_PER_ENTRY} AS n_bytes"
        )
        shard_load = queries.groupBy("shard").agg(F.count("*").alias("count"), n_bytes)
        shard_load = shard_load.toArrow().sort_by("shard")
        query_counts = shard_load["count"].to_numpy()
        n_tasks = task_count(self.spark)
        group_size = min(
            SizeThreshold.TASK_QUERIES.of(self.spark), query_counts.sum() // n_tasks + 1
        )
        n_salts_by_bytes = shard_load[
            "n_bytes"
        ].to_numpy() / SizeThreshold.QUERY_BYTES.of(self.spark)
        n_salts = np.ceil(
            np.maximum(query_counts / group_size, n_salts_by_bytes)
        ).astype(np.int64)
        salts = {
            "shard": shard_load["shard"],
            "n_salts": n_salts,
            "last_salt": n_salts.cumsum() - 1,
        }
        salts = F.broadcast(self.spark.createDataFrame(pa.table(salts)))

        query_salt_expr = f"int(last_salt - pmod(xxhash64({key}), n_salts)) AS salt"
        all_salts_expr = (
            "explode(sequence(int(last_salt - n_salts + 1), int(last_salt))) AS salt"
        )
        salted_queries = queries.join(salts, "shard").selectExpr(
            *queries.columns, query_salt_expr
        )
        replicated_items = self.items.join(salts, "shard").selectExpr(
            *self.items.columns, all_salts_expr
        )
        # toDF assigns new column IDs to avoid ambiguity when both sides derive from the same table.
        sides = salted_queries, replicated_items.toDF(*replicated_items.columns)
        n_partitions = int(np.clip(n_salts.sum(), 1, _TASK_WAVES * n_tasks))
        return [
            side.repartitionById(n_partitions, "salt").groupBy("salt") for side in sides
        ]

    @cached_property
    def _broadcast(self) -> Broadcast:
        sorted_items = self.items.toArrow().sort_by("tie_rank").combine_chunks()
        return self._scope.copy().run(broadcast, self.spark, sorted_items)
