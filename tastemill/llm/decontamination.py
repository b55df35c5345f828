"""Benchmark decontamination: find the documents that contain a test item, with built-in functions.

An item is short and a document long, so their Jaccard similarity says little. The measure here is
containment: the share of the item's word shingles that the document has too. It is searched with
bottom-k MinHash sketches whose lengths are set per size partition:

1. Items are partitioned by their number of shingles, in powers of two. A partition's sketch length
   is a little more than its largest item may lack, so a document that contains an item must have
   some of its sketch. The search therefore misses nothing. Shingles that many items share, such as
   those of a question's template, rank last, or they would pair each item with every quoting text.
2. A document's size tells which partitions it is large enough to contain. Its own sketch is its
   lowest hashes, up to the highest one in those partitions' sketches, and so grows with its size.
3. Pairs whose sketches share enough hashes are verified on the shingles themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import materialize
from tastemill.llm.columns import attach_column, filter_rows, or_empty, sliding_windows
from tastemill.operators.skew import lookup_join, shuffle_join

# Words are compared without case and punctuation, which quoting often changes.
_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# A candidate shares at least this many hashes, so one common phrase does not make it one.
_MIN_SHARED_HASHES = 3

# A shingle is common if more items than this have it.
_COMMON_HASH_THRESHOLD = 8


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Add, or replace, ``leaks``: the items of which a row's text holds ``threshold`` or more.

    ``docs`` has ``doc_id`` and ``text``, and ``benchmark`` has ``item_id`` and ``text``. ``leaks``
    is an array of ``item_id`` and exact ``containment``, sorted by id and empty for a clean
    document. A text that is null or shorter than a shingle matches nothing. Ids may be null or
    repeated: each row is judged by its own text, and repeated benchmark rows count once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    texts = docs.select(key.alias("key"), "text")
    items = materialize(_sketch_items(benchmark, threshold, shingle_words))
    candidates = materialize(_find_candidates(texts, items, shingle_words))
    leaks = materialize(
        _verify_candidates(candidates, texts, items, shingle_words)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("item_id", "containment"))).alias(
                "value"
            )
        )
    )
    marked = attach_column(docs, key, leaks, "leaks", size=candidates.count())
    return marked.withColumn("leaks", F.coalesce("leaks", F.array()))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``mark_contaminated`` finds clean."""
    return filter_rows(
        docs,
        lambda rows: mark_contaminated(rows, benchmark, **options).where(
            "size(leaks) = 0"
        ),
    )


def _tokenize(rows: DataFrame, *kept: str) -> DataFrame:
    words = F.regexp_extract_all(F.lower(or_empty("text")), F.lit(_WORD_PATTERN), 0)
    return rows.select(*kept, words.alias("words"))


def _shingles(size: int) -> Column:
    return F.array_distinct(
        sliding_windows("words", size, lambda *words: F.concat_ws(" ", *words))
    )


def _sketch_items(
    benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Each item's shingles and sketch, and how many of either a containing document must have."""

    def needed(size: Column) -> Column:
        return F.ceil(size * F.lit(str(threshold)).cast("decimal(10, 9)")).cast("int")

    distinct = benchmark.select("item_id", "text").distinct()
    named = distinct.withColumn(
        "item", F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    )
    hashes = F.sort_array(
        F.array_distinct(sliding_windows("words", shingle_words, F.xxhash64))
    )
    items = _tokenize(named, "item").select(
        "item", _shingles(shingle_words).alias("shingles"), hashes.alias("hashes")
    )
    items = _order_common_hashes_last(materialize(items))
    size = F.size("shingles")
    partition = F.length(F.bin(size))
    largest = (F.pow(2, partition) - 1).cast("int")
    sketch = F.slice("hashes", 1, largest - needed(largest) + _MIN_SHARED_HASHES)
    return items.select(
        "item",
        "shingles",
        partition.alias("partition"),
        needed(size).alias("needed"),
        sketch.alias("sketch"),
        (F.size(sketch) - size + needed(size)).alias("needed_hashes"),
    )


def _order_common_hashes_last(items: DataFrame) -> DataFrame:
    """Reorder ``hashes``, so that a sketch takes common ones only where it lacks others."""
    held = items.select("item", F.explode("hashes"))
    common = materialize(
        held.groupBy("col").count().where(F.col("count") > _COMMON_HASH_THRESHOLD)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "col")))["col"].alias(
        "common"
    )
    of_items = lookup_join(held, common, "col").groupBy("item").agg(rarest_first)
    reordered = F.concat(F.array_except("hashes", "common"), "common")
    joined = shuffle_join(items, of_items, "item", "left")
    return joined.withColumn("hashes", F.coalesce(reordered, "hashes"))


def _find_candidates(
    texts: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """The pairs of ``key`` and ``item`` whose sketches share enough hashes."""
    index = items.select(
        "item", "partition", "needed", "needed_hashes", F.explode("sketch")
    )
    partitions = (
        index.groupBy("partition")
        .agg(
            F.min("needed").alias("needed"),
            F.max("col").alias("ceiling"),
            F.count("*").alias("n"),
        )
        .collect()
    )
    n_shingles = F.size("words") - (shingle_words - 1)
    ceilings = [F.when(n_shingles >= row.needed, row.ceiling) for row in partitions]
    ceiling = F.array_max(F.array(F.lit(None).cast("long"), *ceilings))
    sketch = F.filter(
        sliding_windows("words", shingle_words, F.xxhash64),
        lambda h: h <= F.col("ceiling"),
    )
    hashes = (
        _tokenize(texts, "key")
        .withColumn("ceiling", ceiling)
        .select("key", F.explode(sketch))
    )
    postings = index.select("col", "item", "needed_hashes")
    return (
        lookup_join(hashes, postings, "col", size=sum(row.n for row in partitions))
        .groupBy("key", "item", "needed_hashes")
        .count()
        .where("count >= needed_hashes")
        .select("key", "item")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """The candidates that reach the threshold. A document is shingled once for all its items."""
    suspects = lookup_join(
        texts, candidates.select("key").distinct(), "key", "left_semi"
    ).distinct()
    present = _tokenize(suspects, "key").select(
        "key", F.explode(_shingles(shingle_words))
    )
    shingles = items.select(
        "item", "needed", F.size("shingles").alias("size"), F.explode("shingles")
    )
    return (
        shuffle_join(
            lookup_join(candidates, shingles, "item"),
            present,
            ["key", "col"],
            "left_semi",
        )
        .groupBy("key", "item", "needed", "size")
        .count()
        .where("count >= needed")
        .selectExpr("key", "item.item_id", "count / size AS containment")
    )
