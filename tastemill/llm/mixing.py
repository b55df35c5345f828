"""Mixing sources to target weights, with built-in functions only.

Documents are reduced to one row per source before any shuffle, so a dominant source costs nothing
extra. The sources are never collected either, and may be as many as there are web hosts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import materialize
from tastemill.llm.columns import (
    WORD_PATTERN,
    attach_column,
    or_empty,
    deterministic_uniform,
)
from tastemill.operators.ordering import number_rows


def word_count(text: Column | str) -> Column:
    return F.regexp_count(or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """One row of ``source`` and ``source_size`` per source. Null is a source like any other."""
    total = F.coalesce(F.sum(size), F.lit(0)).alias("source_size")
    return materialize(docs.groupBy("source").agg(total))


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Deal the ``weights`` out to the sources again and again, by code point and with null last."""
    numbered, _ = number_rows(sources, [F.asc_nulls_last("source")], "number")
    weight = F.lit([float(weight) for weight in weights])[
        F.col("number") % len(weights)
    ]
    return numbered.select("source", "source_size", weight.alias("weight"))


def plan_mix(sources: DataFrame, scale: float, max_rate: float) -> DataFrame:
    """Add each source's ``target`` size and the repetition ``rate`` that reaches it.

    The sources share ``scale`` times their total ``source_size`` by ``weight``. No target exceeds
    ``max_rate`` times its source; the excess is shared among the others, or is left unused once all
    are full. A source without size or weight gets the target and rate 0.
    """
    cap = max_rate * F.col("source_size")
    weight = F.coalesce("weight", F.lit(0.0))
    level, n_full = 0.0, None
    while True:
        is_full = cap <= level * weight
        total, taken, open_weight, count = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_full, cap).otherwise(0)),
            F.sum(F.when(~is_full, weight)),
            F.count_if(is_full),
        ).first()
        if count == n_full or not open_weight:
            break
        level = max(level, (scale * total - taken) / open_weight)
        n_full = count
    target = F.least(cap, level * weight).cast("double")
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def standard_plan(docs: DataFrame, size: Column) -> DataFrame:
    """Weights 5, 2 and 1 in turn, half as much again as the corpus, and no source beyond twice."""
    sources = with_cyclic_weights(source_sizes(docs, size), (5, 2, 1))
    return plan_mix(sources, scale=1.5, max_rate=2)


def with_plan(docs: DataFrame, plan: DataFrame, name: str = "plan") -> DataFrame:
    """Add, or replace, the struct ``name``: the plan's row for the document's source."""
    key = F.struct("source")
    return attach_column(
        docs, key, plan.select(key.alias("key"), F.struct("*").alias("value")), name
    )


def resample_sources(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row floor(rate) times, and once more with the probability of the rate's fraction.

    The draw is a hash of the ``seed``, ``source`` and ``doc_id``, so reruns agree, and rows that
    share those, null ids included, are drawn alike. ``copy`` is added or replaced, and counts a
    row's copies from 0. Sources that the plan lacks give no rows.
    """
    rate = F.coalesce(F.col("copy").rate, F.lit(0.0))
    extra = deterministic_uniform(F.lit(seed), "source", "doc_id") < rate - F.floor(
        rate
    )
    copies = F.array_repeat(F.lit(0), (F.floor(rate) + extra.cast("int")).cast("int"))
    numbers = F.explode(F.transform(copies, lambda _, number: number))
    return with_plan(docs, plan, "copy").withColumn("copy", numbers)
