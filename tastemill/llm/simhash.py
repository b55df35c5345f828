"""Near-duplicate detection with SimHash: group texts by the Hamming distance of their fingerprints.

Fingerprints are deduplicated before the search, so exact copies count once. The bits are split into
``radius + 2`` blocks. Fingerprints within the radius match on at least two whole blocks, so they
share a bucket for some pair of blocks. A bucket that is too large for one task is split recursively
on its remaining bits. No match is missed, and each task emits a spanning forest instead of all pairs.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import materialize
from tastemill.llm.columns import WORD_PATTERN, attach_column, or_empty, sliding_windows
from tastemill.llm.components import connected_components
from tastemill.llm.kernels.bit_slices import (
    find_hamming_pairs,
    majority_bits,
    find_component_roots,
)
from tastemill.llm.kernels.texts import group_offsets, sizes_to_offsets, chunk_segments
from tastemill.operators.skew import lookup_join, salted_join

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FINGERPRINTS_PER_TASK = 20_000
_HASHES_PER_CHUNK = 1 << 15


def with_fingerprints(
    docs: DataFrame, *keep_cols: str, shingle_words: int = 3
) -> DataFrame:
    """Return ``keep_cols`` and the 64-bit SimHash ``fingerprint`` of each row's ``text``.

    ASCII letters are lowercased and every shingle, including duplicates, is hashed with XXH64. A bit
    is set if it is set in more than half of the hashes. A text with fewer than ``shingle_words``
    words is treated as one shingle. A text that is null or has no words gets fingerprint 0.
    """
    lowercased = F.translate(
        or_empty("text"), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    tokenized = docs.select(
        F.struct(*keep_cols).alias("kept"),
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    shingle_hashes = sliding_windows(
        "words", shingle_words, lambda *words: F.xxhash64(F.concat_ws(" ", *words))
    )
    full_text_hash = F.array(F.xxhash64(F.array_join("words", " ")))
    hashes = F.when(
        F.size("words").between(1, shingle_words - 1), full_text_hash
    ).otherwise(shingle_hashes)
    return tokenized.select(
        "kept.*",
        F.arrow_udf(_majority_fingerprints, "bigint")(hashes).alias("fingerprint"),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, crowd: int = 2048
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint`` and near-duplicate group.

    Fingerprints within Hamming distance ``radius`` share an edge, and each connected component is a
    group. ``group_size`` is its row count, ``root`` its lowest fingerprint and ``component_id`` its
    smallest ``doc_id``. Null ids are ignored unless all ids in the group are null. Rows are matched
    on text only, even if they share an id. Buckets with more than ``crowd`` fingerprints are split,
    which does not affect the result.
    """
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    fingerprinted = materialize(
        with_fingerprints(hashed, "doc_id", "text_hash", shingle_words=shingle_words)
    )
    edges = find_fingerprint_edges(
        fingerprinted.select("fingerprint").distinct(), radius, crowd
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = lookup_join(fingerprinted, roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = materialize(
        with_roots.groupBy("root")
        .agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return lookup_join(with_roots, groups, "root", "left").select(
        *fingerprinted.columns,
        "root",
        F.coalesce("n", F.lit(1)).alias("group_size"),
        F.coalesce("smallest", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, preserving all columns.

    Exactly one row per group is kept even if ids are null or duplicated. Null ids sort last, and
    ties are broken by a hash of the text, then by a hash of the whole row.
    """
    groups = near_duplicate_groups(docs, **options).where("group_size > 1")
    members = materialize(
        groups.groupBy("root", F.struct("doc_id", "text_hash").alias("key")).count()
    )
    canonical_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key")).alias(
        "first"
    )
    dedup_labels = materialize(
        lookup_join(
            members, materialize(members.groupBy("root").agg(canonical_key)), "root"
        )
        .where("key != first OR count > 1")
        .selectExpr("key", "if(key = first, 'tied', 'dropped') AS value")
    )
    join_key = F.struct("row.doc_id", F.xxhash64("row.text").alias("text_hash"))
    labeled = attach_column(
        docs.select(F.struct("*").alias("row")), join_key, dedup_labels, "verdict"
    )
    deduplicated = labeled.where("verdict IS NULL").select("row")
    if not dedup_labels.where("value = 'tied'").isEmpty():
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            labeled.where("verdict = 'tied'")
            .groupBy(join_key)
            .agg(canonical_row)
            .select("row")
        )
    return deduplicated.select("row.*")


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int, crowd: int
) -> DataFrame:
    """Return edges between distinct fingerprints with the same components as all pairs within ``radius``."""
    if not 0 <= radius <= 10:
        raise ValueError("radius must be from 0 to 10")
    # Any bucket above this size has enough unmasked bits for at least one per block.
    crowd = max(crowd, 1 << radius + 1)
    oversized = fingerprints.selectExpr("fingerprint", "0L AS mask")
    masks = [0]
    candidates, n_candidates = None, 0
    while masks:
        bucketed = materialize(_refine_buckets(oversized, masks, radius))
        mask_counts = (
            bucketed.groupBy("mask", F.col("count") > crowd).agg(F.count("*")).collect()
        )
        masks = [mask for mask, is_oversized, _ in mask_counts if is_oversized]
        n_candidates += sum(
            count for _, is_oversized, count in mask_counts if not is_oversized
        )
        oversized = bucketed.where(F.col("count") > crowd)
        within_limit = bucketed.where(F.col("count") <= crowd)
        candidates = candidates.union(within_limit) if candidates else within_limit

    def find_edges(table: pa.Table) -> pa.Table:
        return _spanning_edges(table, radius)

    task_id = F.pmod(
        F.xxhash64("mask", "bits"), F.lit(n_candidates // _FINGERPRINTS_PER_TASK + 1)
    )
    return (
        candidates.withColumn("task", task_id)
        .groupBy("task")
        .applyInArrow(find_edges, "a bigint, b bigint")
    )


def _refine_buckets(df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each row into the sub-buckets of its ``mask``, dropping single-row buckets."""
    entries = (
        F.lit(part) for mask in masks for part in (mask, _refine_mask(mask, radius))
    )
    refined_masks = F.create_map(*entries).cast("map<bigint, array<bigint>>")[
        F.col("mask")
    ]
    exploded = df.select("fingerprint", F.explode(refined_masks).alias("mask"))
    exploded = exploded.withColumn("bits", F.expr("fingerprint & mask"))
    shared_buckets = exploded.groupBy("mask", "bits").count().where("count > 1")
    return salted_join(exploded, shared_buckets, ["mask", "bits"])


def _refine_mask(mask: int, radius: int) -> list[int]:
    unmasked_bits = np.array(
        [1 << bit for bit in range(64) if not mask >> bit & 1], np.uint64
    )
    blocks = [
        int(block.sum().view(np.int64))
        for block in np.array_split(unmasked_bits, radius + 2)
    ]
    return [mask | block_a | block_b for block_a, block_b in combinations(blocks, 2)]


def _spanning_edges(table: pa.Table, radius: int) -> pa.Table:
    table = table.sort_by([("mask", "ascending"), ("bits", "ascending")])
    fingerprints = table["fingerprint"].to_numpy()
    bucket_offsets = group_offsets(table["mask"].to_numpy(), table["bits"].to_numpy())
    left, right = find_hamming_pairs(
        fingerprints.view(np.uint64), bucket_offsets, radius
    )
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = nodes[
        find_component_roots(len(nodes), node_indices[left], node_indices[right])
    ]
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _majority_fingerprints(hashes: pa.Array) -> pa.Array:
    values = hashes.flatten().to_numpy().view(np.uint64)
    offsets = sizes_to_offsets(hashes.value_lengths().to_numpy())
    result = np.zeros(len(hashes), np.uint64)
    for rows in chunk_segments(offsets, _HASHES_PER_CHUNK):
        chunk_offsets = offsets[rows.start : rows.stop + 1]
        result[rows] = majority_bits(
            values[chunk_offsets[0] : chunk_offsets[-1]],
            chunk_offsets - chunk_offsets[0],
        )
    return pa.array(result.view(np.int64))
