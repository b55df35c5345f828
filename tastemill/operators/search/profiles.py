"""Build taste profiles over a multi-shard catalogue within the task that uses them.

Only ids are shuffled. Each task receives ``query`` and ``item_id`` rows sorted by query, and looks
up the item vectors in bounded batches, regardless of the length of any one history.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.arrays import (
    WORKING_ENTRIES,
    SparseRows,
    flat_values,
    rebatch_by_cost,
)
from tastemill.operators.search.scorers import Scorer
from tastemill.operators.side_tables import KeyedTable

Batches = Iterable[pa.RecordBatch]


class _ProfileTile(NamedTuple):
    """Entries with their vectors, query indices (``owners``) and running history totals per query."""

    entries: pa.RecordBatch
    vectors: SparseRows
    owners: np.ndarray
    sums: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class ProfileBuilder:
    items: KeyedTable
    n_terms: int
    entries_at_a_time: int

    def profiles(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each query's mean vector, ``n_items``, ``seen`` items and passthrough columns."""
        pending_profile = None
        for tile in self._tiles(batches):
            seen = tile.entries["item_id"].to_numpy()
            if (
                pending_profile
                and pending_profile["query"][0] == tile.entries["query"][0]
            ):
                seen = np.append(flat_values(pending_profile["seen"]), seen)
            elif pending_profile:
                yield pending_profile
            sums = SparseRows.from_dense(tile.sums, tile.sums > 0)
            query_offsets = np.flatnonzero(np.diff(tile.owners, prepend=-1))
            queries = tile.entries.drop_columns("item_id").take(query_offsets)
            columns = dict(zip(queries.schema.names, queries.columns)) | {
                "n_items": tile.counts,
                "terms": sums.to_lists(sums.columns.astype(np.int32)),
                "weights": sums.to_lists(
                    sums.values / np.repeat(tile.counts, sums.lengths)
                ),
                "seen": SparseRows(tile.counts, seen, seen).to_lists(seen),
            }
            profiles = pa.record_batch(columns)
            pending_profile = profiles[-1:]
            if len(profiles) > 1:
                yield profiles[:-1]
        if pending_profile:
            yield pending_profile

    def similarities(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the cosine similarity between each ``is_chosen`` entry and its preceding history."""
        for entries, vectors, query_indices, sums, counts in self._tiles(batches):
            chosen_indices = np.flatnonzero(
                ~_all_true_mask(entries) & (counts[query_indices] > 0)
            )
            chosen = vectors.take(chosen_indices)
            query_indices = query_indices[chosen_indices]
            dot_products = chosen.row_sums(
                sums[query_indices[chosen.rows], chosen.columns] * chosen.values
            )
            norms = np.sqrt(np.einsum("ij,ij->i", sums, sums))[query_indices]
            scores = pa.array(dot_products / np.where(norms > 0, norms, 1.0))
            yield entries.select(["query", "item_id"]).take(
                chosen_indices
            ).append_column("score", scores)

    def _tiles(self, batches: Batches) -> Iterator[_ProfileTile]:
        last_tile = None
        for entries, vectors, query_indices in self._with_vectors(batches):
            is_history = _all_true_mask(entries)
            lengths = np.bincount(query_indices, vectors.lengths).astype(np.int64)
            weights = vectors.values * np.repeat(is_history, vectors.lengths)
            sums = SparseRows(lengths, vectors.columns, weights).dense(self.n_terms)
            counts = np.bincount(query_indices[is_history], minlength=len(sums))
            if last_tile and last_tile.entries["query"][-1] == entries["query"][0]:
                sums[0] += last_tile.sums[-1]
                counts[0] += last_tile.counts[-1]
            last_tile = _ProfileTile(entries, vectors, query_indices, sums, counts)
            yield last_tile

    def _with_vectors(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, SparseRows, np.ndarray]]:
        """Yield tiles of entries, vectors and zero-based query indices, skipping unknown items."""
        for entries in rebatch_by_cost(
            batches, lambda batch: np.ones(len(batch)), self.entries_at_a_time
        ):
            if not (items := self.items.fetch(entries["item_id"].to_numpy())):
                continue
            item_indices = pc.index_in(
                entries["item_id"], items["item_id"].combine_chunks()
            )
            entries = entries.filter(item_indices.is_valid())
            item_indices = item_indices.drop_null().to_numpy()
            items = SparseRows.from_lists(items["terms"], items["weights"])
            _, query_indices = np.unique(
                entries["query"].to_numpy(), return_inverse=True
            )
            tile_ids = (
                query_indices // Scorer.tile_rows
                + items.lengths[item_indices].cumsum() // WORKING_ENTRIES
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(tile_ids)) + 1), len(entries)]
            ):
                tile_slice = slice(start, end)
                yield entries[tile_slice], items.take(
                    item_indices[tile_slice]
                ), query_indices[tile_slice] - query_indices[start]
        pa.default_memory_pool().release_unused()


def _all_true_mask(entries: pa.RecordBatch) -> np.ndarray:
    if "is_chosen" in entries.schema.names:
        return ~entries["is_chosen"].to_numpy(zero_copy_only=False)
    return np.ones(len(entries), bool)
