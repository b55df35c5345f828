"""Item-to-item nearest neighbour search that avoids pairwise comparison of duplicate vectors."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import materialize
from tastemill.operators.ordering import top_per_group
from tastemill.operators.skew import lookup_join

# Up to this many duplicates per result slot, searching a group is cheaper than deduplicating it.
DUPLICATES_PER_RESULT_SLOT = 100

# Takes items and queries and returns ranked lists keyed by ``item_id``.
SearchFn = Callable[[DataFrame, DataFrame], DataFrame]


def items_to_queries(
    items: DataFrame, vector_columns: Sequence[str], k: int
) -> DataFrame:
    """Convert each item into a top-``k`` query that excludes the item itself."""
    return items.selectExpr(
        "item_id", *vector_columns, f"{k} AS k", "array(item_id) AS seen"
    )


def find_nearest_neighbours(
    items: DataFrame, vector_columns: Sequence[str], k: int, search: SearchFn
) -> DataFrame:
    """Return a ranked list of each item's ``k`` nearest neighbours, excluding the item itself.

    Among items with identical vectors, only the first k by ``tie_rank`` can be another vector's
    neighbours, and all the rest have the same neighbours as item k + 1. Large groups are therefore
    reduced to k + 1 items, and the last one's results are reused for the remaining duplicates.
    """
    vector_counts = items.groupBy(F.xxhash64(*vector_columns)).count()
    if vector_counts.where(f"count > {DUPLICATES_PER_RESULT_SLOT * k}").isEmpty():
        return search(items, items_to_queries(items, vector_columns, k))

    hashed_items = items.withColumn(
        "vector_id", F.sha2(F.to_json(F.struct(*vector_columns)), 256)
    )
    candidates = materialize(
        top_per_group(hashed_items, "vector_id", ["tie_rank"], k + 1)
    )
    ranked_lists = materialize(
        search(candidates, items_to_queries(candidates, vector_columns, k))
    )
    representatives = candidates.where(f"item_rank = {k + 1}").select(
        "item_id", "vector_id"
    )
    lists_by_vector = materialize(
        representatives.join(ranked_lists, "item_id").drop("item_id")
    )
    duplicates = materialize(
        hashed_items.join(candidates, "item_id", "left_anti").select(
            "item_id", "vector_id"
        )
    )
    reused_lists = lookup_join(
        duplicates, lists_by_vector, "vector_id", size=lists_by_vector.count() * k
    )
    return ranked_lists.unionByName(reused_lists.drop("vector_id"))
