"""Ranked lists: one row per user, item or request with parallel ``item_ids`` and ``scores``.

Keys for which a model returns no results are omitted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import materialize
from tastemill.operators.skew import lookup_join, shuffle_join

COLLABORATIVE = "collaborative"
CONTENT = "content"


def or_empty(array_col: str) -> Column:
    return F.coalesce(array_col, F.array())


def scored_items() -> Column:
    """Zip a list into (``item_id``, ``score``) structs; empty for unmatched outer join rows."""
    zipped = F.arrays_zip(or_empty("item_ids"), or_empty("scores"))
    return zipped.cast("array<struct<item_id: bigint, score: double>>")


def explode_lists(lists: DataFrame, *keys: str) -> DataFrame:
    """Explode lists into rows of ``keys``, 1-based ``item_rank``, ``item_id`` and ``score``."""
    entries = lists.select(*keys, F.posexplode(F.arrays_zip("item_ids", "scores")))
    return entries.selectExpr(
        *keys, "pos + 1 AS item_rank", "col.item_ids AS item_id", "col.scores AS score"
    )


def explode_neighbour_lists(lists: DataFrame) -> DataFrame:
    """Explode item-to-item lists into one row per item and neighbour."""
    return explode_lists(lists.withColumnRenamed("item_id", "owner"), "owner").toDF(
        "item_id", "neighbour_rank", "neighbour_id", "score"
    )


def with_recommendations(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Add each request's list as ``recommendations``, defaulting to an empty array."""
    joined = shuffle_join(
        requests, lists.select("request_id", "item_ids"), "request_id", "left"
    )
    return joined.withColumn("recommendations", or_empty("item_ids")).drop("item_ids")


def search_once_per_user(
    requests: DataFrame, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ranked lists for requests whose results depend only on the user.

    Search once per user with their largest ``k``, then truncate the result to each request's ``k``.
    """
    lists = materialize(search(requests.groupBy("user_id").agg(F.max("k").alias("k"))))
    n_entries = lists.agg(F.sum(F.size("item_ids"))).first()[0] or 0
    queries = requests.select("request_id", "user_id", "k")
    top_k = [F.slice(name, 1, "k").alias(name) for name in ("item_ids", "scores")]
    return lookup_join(queries, lists, "user_id", size=n_entries).select(
        "request_id", "user_id", *top_k
    )


def find_underfilled_queries(
    queries: DataFrame, lists: DataFrame, key: str
) -> DataFrame:
    """Return the queries whose list is missing or shorter than their ``k``."""
    lengths = lists.selectExpr(key, "size(item_ids) AS n_listed")
    return (
        queries.join(lengths, key, "left")
        .where("coalesce(n_listed, 0) < k")
        .drop("n_listed")
    )


def blend(
    queries: DataFrame, primary: DataFrame, fallback: DataFrame, key: str
) -> DataFrame:
    """Backfill ``primary`` lists from ``fallback``, skipping duplicates and truncating to ``k``.

    Every query gets a row. Items keep the score from their source list, and ``n_first`` is the
    number of items taken from ``primary``.
    """
    joined = queries.select(key, "k")
    for prefix, lists in (("first", primary), ("second", fallback)):
        ids_col = f"{prefix}_ids"
        scores_col = f"{prefix}_scores"
        renamed = lists.select(key, "item_ids", "scores").toDF(key, ids_col, scores_col)
        joined = shuffle_join(joined, renamed, key, "left").withColumns(
            {ids_col: or_empty(ids_col), scores_col: or_empty(scores_col)}
        )
    added_scores = (
        "transform(added, id -> second_scores[array_position(second_ids, id) - 1])"
    )
    return joined.withColumn(
        "added", F.array_except("second_ids", "first_ids")
    ).selectExpr(
        key,
        "slice(concat(first_ids, added), 1, k) AS item_ids",
        f"slice(concat(first_scores, {added_scores}), 1, k) AS scores",
        "least(size(first_ids), k) AS n_first",
    )


def explode_blended_lists(blended: DataFrame, key: str) -> DataFrame:
    """Explode blended collaborative and content lists, tagging each item's source ``branch``."""
    branch = F.when(F.col("item_rank") <= F.col("n_first"), COLLABORATIVE).otherwise(
        CONTENT
    )
    return explode_lists(blended, key, "n_first").select(
        key, "item_rank", "item_id", branch.alias("branch"), "score"
    )
