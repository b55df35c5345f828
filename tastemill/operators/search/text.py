"""Cosine search over sparse unit vectors, stored as parallel arrays ``terms`` and ``weights``."""

from collections.abc import Iterator
from functools import partial
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import SizeThreshold, run_concurrently, materialize, task_count
from tastemill.functions.top_k import MIN_SCORE
from tastemill.operators.search.index import ItemIndex
from tastemill.operators.search.profiles import Batches, ProfileBuilder
from tastemill.operators.search.scorers import TextScorer
from tastemill.operators.search.shards import (
    BYTES_PER_ENTRY,
    BYTES_PER_ITEM,
    Shards,
    assign_partitions_by_size,
)
from tastemill.operators.search.sweep import (
    RANKED_LISTS_SCHEMA,
    RouteFn,
    ShardScan,
    repartition_by_query,
    compute_scan_task_count,
)
from tastemill.operators.side_tables import KeyedTable
from tastemill.operators.skew import lookup_join

_SHARDS_PER_LIMIT = 2
_LOOKUPS_PER_LIMIT = 3


class TextIndex(ItemIndex):
    """An index of item vectors with positive weights and term indices below ``n_terms``.

    Items are sharded by their highest-weighted term. Each query scans the shards and skips those
    with which it shares no terms. If all shards use the same vocabulary, use approximate search to
    keep the cost per query low.

    A ``history`` DataFrame has a key column and ``item_id``. Duplicate rows each count, and items
    missing from the index are ignored.
    """

    vector_columns = ("terms", "weights")

    def __init__(self, items: DataFrame, n_terms: int, *extra_cols: str) -> None:
        self.n_terms = max(1, n_terms)
        self.make_scorer = partial(TextScorer, n_terms=self.n_terms)
        self._builder, self._making_builder = None, Lock()
        super().__init__(items, *extra_cols)

    def profiles(self, history: DataFrame, key: str) -> DataFrame:
        """Return each key's mean vector over its ``n_items`` history entries found in the index."""
        if self.shards.count > 1:
            builder = self._profile_builder()
            columns = ["query", "n_items", *self.vector_columns]
            entries = _repartition_and_sort(
                _to_query_entries(history, key), task_count(history.sparkSession)
            )
            return entries.mapInArrow(
                lambda batches: (
                    batch.select(columns) for batch in builder.profiles(batches)
                ),
                "query long, n_items long, terms array<int>, weights array<double>",
            ).withColumnRenamed("query", key)
        return self.shards.scan(
            self.shards.item_lists(history, key, "seen"),
            key,
            self.make_scorer,
            partial(TextScorer.profiles, key=key),
            f"{key} long, n_items long, terms array<int>, weights array<double>",
        )

    def recommend(self, queries: DataFrame, history: DataFrame, key: str) -> DataFrame:
        """Return the ``k`` unseen items most similar to each queried key's history profile."""
        queries = queries.select(key, "k")
        if self.shards.count > 1:
            spark = queries.sparkSession
            n_queries, builder, shard_scan = run_concurrently(
                spark, queries.count, self._profile_builder, self._sweep
            )
            if n_queries <= SizeThreshold.BROADCAST_ROWS.of(spark):
                history = lookup_join(
                    history, queries.select(key), key, "left_semi", n_queries
                )
            # Union queries in as header rows; a join would shuffle and sort the history again.
            headers = queries.selectExpr(f"bigint({key}) AS query", "NULL", "int(k)")
            entries = _to_query_entries(history, key, "NULL AS k").union(
                headers.where("query IS NOT NULL")
            )
            ranked_lists = _repartition_and_sort(
                entries, self._n_tasks(n_queries)
            ).mapInArrow(
                lambda batches: shard_scan.lists(
                    builder.profiles(_filter_requested_entries(batches))
                ),
                RANKED_LISTS_SCHEMA,
            )
            return ranked_lists.withColumnRenamed("query", key)
        # Each task has all the items, so profiles are built locally and never shuffled.
        shard_queries = self.shards.item_lists(history, key, "seen").join(queries, key)
        return self._rank(shard_queries, key).select(key, "item_ids", "scores")

    def similarities(self, pairs: DataFrame, history: DataFrame, key: str) -> DataFrame:
        """Score distinct (``key``, ``item_id``) pairs, skipping unknown keys and items."""
        if self.shards.count > 1:
            entries = _to_query_entries(history, key, "false AS is_chosen").union(
                _to_query_entries(pairs, key, "true AS is_chosen")
            )
            sorted_entries = _repartition_and_sort(
                entries, task_count(pairs.sparkSession), "is_chosen"
            )
            return sorted_entries.mapInArrow(
                self._profile_builder().similarities,
                "query long, item_id long, score double",
            ).withColumnRenamed("query", key)
        seen_items = self.shards.item_lists(history, key, "seen").drop("shard")
        return self.shards.scan(
            self.shards.item_lists(pairs, key, "chosen").join(seen_items, key),
            key,
            self.make_scorer,
            partial(TextScorer.score_chosen, key=key),
            f"{key} long, item_id long, score double",
        )

    def _profile_builder(self) -> ProfileBuilder:
        with self._making_builder:
            if self._builder is None:
                n_bytes = (
                    self.n_entries * BYTES_PER_ENTRY + self.n_items * BYTES_PER_ITEM
                )
                vectors = self.shards.items.select("item_id", *self.vector_columns)
                item_table = KeyedTable(
                    vectors, "item_id", n_bytes, self.shards.new_folder()
                )
                memory_budget = (
                    SizeThreshold.INDEX_BYTES.of(self.shards.spark)
                    // _LOOKUPS_PER_LIMIT
                )
                lookup_batch_size = memory_budget * self.n_items // n_bytes + 1
                self._builder = ProfileBuilder(
                    item_table, self.n_terms, lookup_batch_size
                )
        return self._builder

    def _sweep(self, least: float = MIN_SCORE) -> ShardScan:
        shards = self.shards.stored
        max_query_bytes = SizeThreshold.QUERY_BYTES.of(self.shards.spark)
        return ShardScan(
            shards,
            self.n_items,
            self.make_scorer,
            self._route(),
            max_query_bytes,
            least,
        )

    def _n_tasks(self, n_queries: int) -> int:
        return compute_scan_task_count(self.shards.spark, n_queries, self._n_scored())

    def _n_scored(self) -> int:
        """Estimate the number of items scored per query."""
        return self.n_items

    def _route(self) -> RouteFn:
        all_shard_ids = range(self.shards.count)
        return lambda tile: (tile, all_shard_ids)

    def _cut(self, items: DataFrame, max_bytes: int) -> Shards:
        if "cell" not in items.columns:
            top_term_expr = (
                "get(terms, int(array_position(weights, array_max(weights))) - 1)"
            )
            items = items.withColumn("cell", F.expr(f"coalesce({top_term_expr}, -1)"))
        return Shards.cut(items, max_bytes // _SHARDS_PER_LIMIT)

    def _search_shards(
        self, queries: DataFrame, key: str, seen: DataFrame | None, least: float
    ) -> DataFrame:
        query_df = self._sweep_rows(queries, key, seen).withColumn("n_bytes", F.lit(1))
        spark = queries.sparkSession
        query_df = query_df.withColumn("cell", self._query_cell())
        query_df, shard_scan = run_concurrently(
            spark, partial(materialize, query_df), partial(self._sweep, least)
        )
        n_queries = query_df.count()
        queries_per_task = n_queries // self._n_tasks(n_queries) + 1
        partitioned_df, n_tasks = assign_partitions_by_size(
            query_df, "query", "task", queries_per_task
        )
        partitioned_df = partitioned_df.repartitionById(max(1, n_tasks), "task")
        return partitioned_df.mapInArrow(
            shard_scan.lists, RANKED_LISTS_SCHEMA
        ).withColumnRenamed("query", key)

    def _query_cell(self) -> Column:
        """Return the cell used to co-locate queries that need mostly the same shards."""
        return F.lit(0)


def _to_query_entries(pairs: DataFrame, key: str, *extra_exprs: str) -> DataFrame:
    entries = pairs.selectExpr(
        f"bigint({key}) AS query", "bigint(item_id) AS item_id", *extra_exprs
    )
    return entries.where("query IS NOT NULL AND item_id IS NOT NULL")


def _filter_requested_entries(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Keep entries that follow their query's header row (null ``item_id``), adding its ``k``."""
    headers = None
    for batch in filter(len, batches):
        new_headers = batch.filter(batch["item_id"].is_null())
        headers = (
            pa.concat_batches([headers[-1:], new_headers]) if headers else new_headers
        )
        header_indices = pc.index_in(batch["query"], headers["query"])
        entries = batch.drop_columns("k").append_column(
            "k", headers["k"].take(header_indices)
        )
        yield entries.filter(
            pc.and_(header_indices.is_valid(), batch["item_id"].is_valid())
        )


def _repartition_and_sort(entries: DataFrame, n_tasks: int, *order: str) -> DataFrame:
    return repartition_by_query(entries, n_tasks).sortWithinPartitions(
        "query", *order, "item_id"
    )
