"""Exact substring deduplication: remove every long substring that occurs more than once.

A corpus-wide suffix array would not fit in one task, and is unnecessary because identical windows
have identical anchors (see ``kernels.fragments``). Spark counts the anchors, extracts the fragments
of repeated anchors and groups them by anchor. Each task then builds the Burrows-Wheeler transform
and longest common prefixes of its collection column by column (``kernels.collection_bwt``) and uses
them to find repeats. A skewed anchor, with too many fragments for one task, is not sorted directly:
its distinct fragments are searched recursively with longer anchors.

Anchors are compared by a 64-bit hash, and duplicate fragments are identified by a 128-bit hash.
All other bytes of a window are compared directly.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.cluster import materialize, scratch_path, task_count
from tastemill.llm.columns import or_empty
from tastemill.llm.kernels import fragments
from tastemill.llm.kernels.texts import PackedTexts
from tastemill.llm.storage import SharedFolder, freeing_shuffles
from tastemill.operators.skew import salted_join, shuffle_join

_INITIAL_WIDTH = 256
_WIDTH_REDUCTION_FACTOR = 8
_FRAGMENTS_PER_BUCKET = 20_000
_WAVES = 8
_CHUNK_BYTES = 1 << 20
_BATCH_FRAGMENTS = 1 << 15


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 400, crowd: int = 2048, work_dir: str | None = None
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs at multiple positions.

    ``docs`` must have ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed UTF-8 byte ranges, end
    exclusive) and ``kept`` (the remaining bytes, which may include partial characters). All
    occurrences are removed, including overlapping ones and those within a single text. Null text is
    treated as empty. Ids may be null or duplicated, and a duplicate row counts as another
    occurrence. Anchors with more than ``crowd`` fragments are split, which does not affect the
    result.

    Intermediate files are written to ``work_dir``, which defaults to the shared scratch folder.
    """
    if length < fragments.ANCHOR_ID_BYTES:
        raise ValueError(f"length must be at least {fragments.ANCHOR_ID_BYTES}")
    spark = docs.sparkSession
    text = or_empty("text")
    key = F.unhex(
        F.md5(F.concat(or_empty(F.col("doc_id").cast("string")), F.lit(" "), text))
    )
    strings = docs.select("doc_id", key.alias("key"), text.cast("binary").alias("data"))
    width = min(_INITIAL_WIDTH, fragments.max_fragment_width(length), length * 2 // 3)
    with freeing_shuffles(spark):
        folder = SharedFolder.at(spark, work_dir or scratch_path(spark))
        runs = _find_repeated_windows(
            strings.drop("doc_id"), length, width, crowd, folder
        )
        duplicate_ranges = _merge_ranges(
            runs.withColumn("end", F.col("end") + (length - 1))
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
        spans = materialize(
            duplicate_ranges.groupBy("key").agg(sorted_spans.alias("spans"))
        )
    return shuffle_join(strings, spans, "key", "left").select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.arrow_udf(_remove_spans, "binary")("data", "spans").alias("kept"),
    )


def _find_repeated_windows(
    strings: DataFrame, length: int, width: int, crowd: int, folder: SharedFolder
) -> DataFrame:
    """Return runs of positions where a repeated window starts, as ``key``, ``start`` and ``end``."""
    schema = "key binary, first int, count int, lead int, anchor bigint"
    fragment_refs = materialize(
        strings.mapInArrow(partial(_cut, length=length, width=width), schema)
    )
    known_repeats = fragment_refs.where("anchor IS NULL").selectExpr(
        "key", "first", "first + count"
    )
    candidates = _find_shared_fragments(
        strings, fragment_refs.where("anchor IS NOT NULL"), length, width, crowd
    )
    counts_by_skew = dict(candidates.groupBy("crowded").count().collect())
    length = fragments.contracted_length(width)
    n_tasks = task_count(strings.sparkSession)
    n_buckets = max(counts_by_skew.get(False, 0) // _FRAGMENTS_PER_BUCKET, n_tasks)
    buckets = candidates.where("NOT crowded").select(
        "key", "first", "data", F.expr(f"int(pmod(anchor, {n_buckets})) AS bucket")
    )

    def find_repeats(bucket: pa.Table) -> pa.Table:
        return _search_bucket(bucket, length, folder)

    schema = "key binary, start bigint, end bigint"
    # Buckets are few and expensive, so assign them to partitions round-robin instead of by hash.
    partitioned = buckets.repartitionById(min(n_buckets, _WAVES * n_tasks), "bucket")
    runs = (
        partitioned.groupBy("bucket")
        .applyInArrow(find_repeats, schema)
        .union(known_repeats)
    )
    if True not in counts_by_skew:
        return runs

    skewed = candidates.where("crowded").withColumn("digest", F.unhex(F.md5("data")))
    capped_copies = (
        skewed.groupBy("digest", "data")
        .count()
        .selectExpr(
            "digest AS key", "explode(array_repeat(data, int(least(count, 2)))) AS data"
        )
    )
    reduced_width = max(1, width // _WIDTH_REDUCTION_FACTOR)
    fragment_runs = _find_repeated_windows(
        materialize(capped_copies), length, reduced_width, crowd, folder
    )
    fragment_runs = materialize(
        _merge_ranges(fragment_runs).withColumnRenamed("key", "digest")
    )
    skewed_runs = salted_join(
        skewed.select("key", "first", "digest"), fragment_runs, ["digest"]
    )
    return runs.union(skewed_runs.selectExpr("key", "first + start", "first + end"))


def _find_shared_fragments(
    strings: DataFrame, fragment_refs: DataFrame, length: int, width: int, crowd: int
) -> DataFrame:
    """Return the contracted fragments with a repeated anchor. Bytes are extracted only for these."""
    # At width 1 the anchor is the whole window, and its copies have already been capped at two.
    is_skewed = (F.col("count") > crowd) & F.lit(length > fragments.ANCHOR_ID_BYTES)
    shared_anchors = fragment_refs.groupBy("anchor").count().where("count > 1")
    refs_by_key = (
        salted_join(
            fragment_refs,
            shared_anchors.select("anchor", is_skewed.alias("crowded")),
            ["anchor"],
        )
        .groupBy("key")
        .agg(
            F.collect_set(
                F.struct("first", "count", "lead", "anchor", "crowded")
            ).alias("cuts")
        )
    )
    schema = "key binary, first int, anchor bigint, crowded boolean, data binary"
    extract = partial(_extract_fragments, length=length, width=width)
    return materialize(
        shuffle_join(strings, refs_by_key, "key").mapInArrow(extract, schema)
    )


def _cut(
    batches: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments to search, plus null-anchor rows for window runs that duplicate them."""
    for batch in batches:
        for rows, strings in PackedTexts.of(batch["data"]).pieces(_CHUNK_BYTES):
            keys, fragment_refs = batch["key"][rows], fragments.cut(
                strings, length, width
            )
            fragment_refs, repeats = fragments.split_excess_copies(
                strings, fragment_refs, length
            )
            int_columns = {
                name: vars(fragment_refs)[name].astype(np.int32)
                for name in ("first", "count", "lead")
            }
            fragment_batch = pa.record_batch(
                {
                    "key": keys.take(fragment_refs.owner),
                    **int_columns,
                    "anchor": fragment_refs.anchor,
                }
            )
            first = repeats.starts - strings.offsets[repeats.owners]
            nulls = pa.nulls(len(repeats.ends))
            runs = [
                keys.take(repeats.owners),
                first,
                repeats.ends - repeats.starts,
                nulls,
                nulls,
            ]
            runs = pa.record_batch(runs, fragment_batch.schema.names).cast(
                fragment_batch.schema
            )
            yield pa.concat_batches([fragment_batch, runs])


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, strings in PackedTexts.of(batch["data"]).pieces(_CHUNK_BYTES):
            ref_lists = batch["cuts"][rows]
            parent_indices = ref_lists.value_parent_indices()
            flat_refs = ref_lists.flatten()
            for offset in range(0, len(flat_refs), _BATCH_FRAGMENTS):
                row_indices = parent_indices.slice(offset, _BATCH_FRAGMENTS)
                first, count, lead, anchor, is_skewed = flat_refs.slice(
                    offset, len(row_indices)
                ).flatten()
                fragment_refs = fragments.Fragments(
                    *(c.to_numpy() for c in (row_indices, first, count, lead, anchor))
                )
                data = fragments.contract_fragments(
                    strings, fragment_refs, length, width
                )
                yield pa.record_batch(
                    [
                        batch["key"][rows].take(row_indices),
                        first,
                        anchor,
                        is_skewed,
                        data,
                    ],
                    ["key", "first", "anchor", "crowded", "data"],
                )


def _search_bucket(bucket: pa.Table, length: int, folder: SharedFolder) -> pa.Table:
    """Find a bucket's repeated windows, searching each distinct fragment once with its count."""
    encoded = bucket["data"].combine_chunks().dictionary_encode()
    distinct = PackedTexts.of(encoded.dictionary)
    counts = np.bincount(encoded.indices)
    runs = fragments.find_repeated_windows(distinct, counts, length, *folder.resolve())
    run_lists = pa.LargeListArray.from_arrays(runs.offsets, np.arange(len(runs.starts)))
    run_lists = run_lists.take(encoded.indices)
    row_indices = run_lists.value_parent_indices().to_numpy()
    run_indices = run_lists.flatten().to_numpy()
    shift = (
        bucket["first"].to_numpy()[row_indices]
        - distinct.offsets[runs.owners[run_indices]]
    )
    starts = runs.starts[run_indices] + shift
    ends = runs.ends[run_indices] + shift
    return pa.table(
        {"key": bucket["key"].take(row_indices), "start": starts, "end": ends}
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent ranges for each key."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("number", F.count_if("opens").over(window))
        .groupBy("key", "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("number")
    )


def _remove_spans(data: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict] | None) -> bytes:
        boundaries = [
            0,
            *(offset for span in text_spans or () for offset in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    return pa.array(
        map(remove_from_text, data.to_pylist(), spans.to_pylist()), pa.binary()
    )
