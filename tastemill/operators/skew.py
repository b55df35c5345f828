"""Skew-tolerant joins and grouping, for when one user or item has a large share of the rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import SizeThreshold

# Caps the broadcast list of hot keys. Any key past the cap has under 0.001% of the rows.
MAX_HOT_KEYS = 100_000

# Key counts are estimated from a sample with about this many rows per task's worth of input.
_SAMPLED_PER_TASK = 200

_NUMBERS_PER_NARROW_ROW = 16
_BYTES_PER_NUMBER = 8


class HotKeys:
    """The keys with more rows than one task should process, and the number of salts each needs.

    Hot keys are detected by sampling, which affects only load balancing and never the results.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        spark = df.sparkSession
        self.keys = list(keys)
        rows_per_task = SizeThreshold.TASK_ROWS.of(spark)
        sample_fraction = min(1.0, _SAMPLED_PER_TASK / rows_per_task)
        hot_keys = (
            df.select(*keys)
            .sample(sample_fraction, seed=0)
            .groupBy(*keys)
            .agg(
                F.expr(
                    f"ceil(count(*) / {sample_fraction * rows_per_task}D) AS n_salts"
                )
            )
            .where("n_salts > 1")
            .orderBy(F.desc("n_salts"))
            .limit(MAX_HOT_KEYS)
            .select(F.struct(*keys).alias("hot_key"), "n_salts")
            .toArrow()
        )
        self.found = hot_keys.num_rows > 0
        self.n_salts = sum(hot_keys["n_salts"].to_pylist())
        self._hot = F.broadcast(spark.createDataFrame(hot_keys)) if self.found else None

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a ``salt`` column hashed from the row's values, so task retries are deterministic."""
        salt = F.pmod(F.xxhash64(*df.columns), F.col("n_salts"))
        return self._with_salt_counts(df).withColumn("salt", salt).drop("n_salts")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        with_counts_df = self._with_salt_counts(df)
        is_hot = F.col("n_salts") > 1
        return with_counts_df.where(~is_hot).drop("n_salts"), with_counts_df.where(
            is_hot
        ).drop("n_salts")

    def replicated(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every ``salt`` of its key."""
        salt = F.expr("explode(sequence(0L, n_salts - 1))")
        return self._with_salt_counts(df).withColumn("salt", salt).drop("n_salts")

    def _with_salt_counts(self, df: DataFrame) -> DataFrame:
        if not self.found:
            return df.withColumn("n_salts", F.lit(1))
        joined_df = df.join(self._hot, F.struct(*self.keys) == F.col("hot_key"), "left")
        return joined_df.drop("hot_key").fillna({"n_salts": 1})


def apply_with_shared_shuffle(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, reusing a single shuffle on ``keys`` for all of its steps.

    No group may span multiple key values. Only rows with hot keys are reshuffled at each step.
    """
    regular_df, hot_df = HotKeys(df, keys).split(df)
    return transform(regular_df.repartition(*keys)).union(transform(hot_df))


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a sort-merge hint so that neither side is broadcast.

    Spark estimates the size of exploded rows and Python UDF output from their input, so it would
    otherwise broadcast tables that are thousands of times larger than estimated.
    """
    return left.join(
        right.hint("merge"), keys if isinstance(keys, str) else list(keys), how
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``facts`` to spread them across tasks.

    Detecting hot keys takes a pass over ``facts``, or over an ``origin`` that is cheaper to read
    and has a similar row count per key.
    """
    hot_keys = HotKeys(facts if origin is None else origin, keys)
    if not hot_keys.found:
        return shuffle_join(facts, dimension, keys, how)
    joined_df = shuffle_join(
        hot_keys.salted(facts), hot_keys.replicated(dimension), [*keys, "salt"], how
    )
    return joined_df.drop("salt")


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    size: int | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``dimension`` with few narrow rows per key.

    Uses a broadcast join if the dimension is within the broadcast threshold, else ``salted_join``.
    ``size`` is the dimension's row count, if known, or its total number of array elements if rows
    vary in width.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    size = dimension.count() if size is None else size
    if size <= SizeThreshold.BROADCAST_ROWS.of(facts.sparkSession):
        return facts.join(F.broadcast(dimension), keys, how)
    return salted_join(facts, dimension, keys, how, origin)


def estimate_vector_lookup_size(n_vectors: int, length: int) -> int:
    """Estimate the ``lookup_join`` ``size`` for a table of vectors, whose rows may be wide."""
    return n_vectors * max(1, math.ceil(length / _NUMBERS_PER_NARROW_ROW))


def estimate_vector_bytes(n_vectors: int, length: int) -> int:
    """Estimate the size in bytes of a table of double-precision vectors and their IDs."""
    return n_vectors * (length + 1) * _BYTES_PER_NUMBER


def flag_known_keys(
    facts: DataFrame, known_keys: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col``: whether ``key`` is in ``known_keys``, which must be distinct."""
    flags_df = known_keys.selectExpr(key, f"true AS {flag_col}")
    return lookup_join(facts, flags_df, key, "left").fillna({flag_col: False})
