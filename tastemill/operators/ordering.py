"""Ranking and row numbering without a single-partition global sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.cluster import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() counts each partition's rows from 0 in its lowest 33 bits.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def number_rows(df: DataFrame, order: Order, output_col: str) -> tuple[DataFrame, int]:
    """Return ``df`` with 0-based row numbers, and its row count. ``order`` must have no ties.

    Rows are range-partitioned and numbered locally, then offset by the size of earlier partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*", "spark_partition_id() AS part", f"{_ROW_IN_PARTITION} AS serial"
        )
    )
    sizes = dict(partitioned.groupBy("part").count().collect())
    n_partitions = max(sizes, default=0) + 1
    offsets = list(
        accumulate((sizes.get(part, 0) for part in range(n_partitions)), initial=0)
    )
    row_number = f"array({', '.join(f'{offset}L' for offset in offsets)})[part] + serial AS {output_col}"
    return partitioned.selectExpr(*df.columns, row_number), offsets[-1]


def top_per_group(
    df: DataFrame, key: str, order: Order, limit: int | Column
) -> DataFrame:
    """Keep the top ``limit`` rows per key by ``order`` and add a 1-based ``item_rank``.

    With a constant limit, Spark truncates each group before the shuffle, so hot keys cause no
    skew. Pass a column only when the groups are already small.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("item_rank", rank).where(F.col("item_rank") <= limit)


def hash_sample(df: DataFrame, key: str, limit: int, seed: int = 0) -> DataFrame:
    """Take a deterministic uniform sample of at most ``limit`` rows. Keys must be unique."""
    return df.orderBy(F.xxhash64(F.lit(seed), key), key).limit(limit)
