"""Dense 32-bit indices for 64-bit user and item ids."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import run_concurrently
from tastemill.operators.ordering import number_rows
from tastemill.operators.skew import lookup_join

SIDES = ("user", "item")
MAX_IDS = 2**31


@dataclass(frozen=True)
class IdMap:
    """Id-to-index mapping. ``table`` has ``{side}_id``, ``{side}_index`` and ``n_ratings``."""

    side: str
    table: DataFrame
    size: int

    @classmethod
    def from_counts(cls, counts: DataFrame, side: str, first_index: int = 0) -> Self:
        """Assign indices by descending rating count, then lexicographically by id (10 before 9)."""
        order = [F.desc("n_ratings"), F.expr(f"string({side}_id)")]
        numbered, size = number_rows(counts, order, "position")
        if first_index + size > MAX_IDS:
            raise OverflowError(
                f"there are more {side}s than a 32-bit index can number"
            )
        index_expr = f"int(position + {first_index}) AS {side}_index"
        return cls(
            side, numbered.selectExpr(f"{side}_id", index_expr, "n_ratings"), size
        )

    @classmethod
    def from_pairs(cls, pairs: DataFrame, side: str) -> Self:
        return cls.from_counts(count_ratings_per_id(pairs, side), side)


def count_ratings_per_id(pairs: DataFrame, side: str) -> DataFrame:
    """Count ratings per user or item id, given distinct user-item ``pairs``."""
    return pairs.groupBy(f"{side}_id").agg(F.expr("count(*) AS n_ratings"))


def build_id_maps(pairs: DataFrame) -> list[IdMap]:
    """Build the user and item id maps, in that order."""
    steps = (partial(IdMap.from_pairs, pairs, side) for side in SIDES)
    return run_concurrently(pairs.sparkSession, *steps)


def map_new_ids(stored: DataFrame, pairs: DataFrame, side: str) -> IdMap:
    """Map the ids in ``pairs`` that are missing from ``stored``, starting after its last index."""
    unmapped = count_ratings_per_id(pairs, side).join(stored, f"{side}_id", "left_anti")
    return IdMap.from_counts(unmapped, side, first_index=stored.count())


def index_ratings(ratings: DataFrame, *id_maps: IdMap) -> DataFrame:
    """Build the training matrix by replacing ids with indices. Unmapped ratings are dropped."""
    indexed = ratings
    for id_map in id_maps:
        indices = id_map.table.drop("n_ratings")
        indexed = lookup_join(
            indexed, indices, f"{id_map.side}_id", size=id_map.size, origin=ratings
        )
    return indexed.selectExpr("user_index", "item_index", "float(rating) AS rating")


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union users and items, with ``side``, ``source_id`` and, if indexed, ``dense_index``."""
    users, items = (
        df.selectExpr(f"'{side}' AS side", "*").withColumnsRenamed(
            {f"{side}_id": "source_id", f"{side}_index": "dense_index"}
        )
        for side, df in zip(SIDES, (users, items))
    )
    return users.unionByName(items, allowMissingColumns=True)


def select_side(combined: DataFrame, side: str) -> DataFrame:
    """Extract one side from the output of ``union_sides`` and restore its column names."""
    renames = {"source_id": f"{side}_id", "dense_index": f"{side}_index"}
    return combined.where(f"side = '{side}'").drop("side").withColumnsRenamed(renames)
