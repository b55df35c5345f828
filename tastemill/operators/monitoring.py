"""Service metrics: throughput, errors, latency, and active user and item counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.cluster import materialize
from tastemill.functions.times import (
    MINUTE,
    period_number,
    utc_date,
    utc_hour,
    utc_month,
)
from tastemill.operators.ratings import has_ids
from tastemill.operators.skew import lookup_join

# The quantile sketch has a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_SKETCH_PRECISION = 15


def finite_duration() -> Column:
    return F.expr("if(abs(duration_ms) < double('Infinity'), duration_ms, NULL)")


def _traffic_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_responses"),
        F.expr("count_if(http_status >= 500) AS n_failed"),
    ]


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, one column per entry in ``percentiles``.

    Spark's exact percentile collects a group's values in one task. To avoid that, a sketch first
    bounds the result. Values outside the bounds only need counting, and few fall within them.
    """
    df = df.where(F.col(column).isNotNull()).select(*keys, column)
    margin = 3 / _QUANTILE_ACCURACY
    quantiles = (
        p / 100 + offset for p in percentiles.values() for offset in (-margin, margin)
    )
    probabilities = [min(1.0, max(0.0, quantile)) for quantile in quantiles]
    sketch = F.percentile_approx(column, probabilities, _QUANTILE_ACCURACY)
    bounds = materialize(df.groupBy(*keys).agg(sketch.alias("edges")))
    clamped = ", ".join(
        f"{p}, least(greatest({column}, edges[{2 * i}]), edges[{2 * i + 1}])"
        for i, p in enumerate(percentiles.values())
    )
    window = Window.partitionBy(*keys, "percent")
    running_count = F.sum("count").over(window.orderBy(column))
    n_values = F.sum("count").over(window)
    return (
        lookup_join(df, bounds, keys)
        .selectExpr(
            *keys, f"stack({len(percentiles)}, {clamped}) AS (percent, {column})"
        )
        .groupBy(*keys, "percent", column)
        .count()
        .withColumn("reached", running_count * 100 >= n_values * F.col("percent"))
        .where("reached")
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"min(if(percent = {p}, {column}, NULL)) {n}")
                for n, p in percentiles.items()
            )
        )
    )


def daily_health(responses: DataFrame) -> DataFrame:
    """Compute response counts, peak load and exact latency percentiles per stage and UTC day."""
    keys = ["stage", "served_on"]
    facts = materialize(
        responses.select(
            "stage",
            "http_status",
            utc_date("served_at").alias("served_on"),
            period_number("served_at", MINUTE).alias("minute"),
            F.expr("coalesce(array_size(shown_items), 0) AS n_shown"),
            finite_duration().alias("duration_ms"),
        )
    )
    count_cols = ["n_responses", "n_rejected", "n_failed", "n_empty"]
    daily_traffic = (
        facts.groupBy(*keys, "minute")
        .agg(
            *_traffic_aggregates(),
            F.expr("count_if(http_status BETWEEN 400 AND 499) AS n_rejected"),
            F.expr("count_if(http_status = 200 AND n_shown = 0) AS n_empty"),
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            (F.sum("n_failed") / F.sum("n_responses")).alias("error_rate"),
            F.max("n_responses").alias("peak_per_minute"),
        )
    )
    latencies = exact_percentiles(
        facts, keys, "duration_ms", {"p50_ms": 50, "p99_ms": 99}
    )
    return daily_traffic.join(latencies, keys, "left")


def hourly_health(responses: DataFrame) -> DataFrame:
    """Compute response counts and latency per stage and UTC hour. Also supports streaming input."""
    return responses.groupBy("stage", utc_hour("served_at").alias("hour_start")).agg(
        *_traffic_aggregates(),
        F.expr("count_if(http_status >= 500) / count(*) AS error_rate"),
        F.avg(finite_duration()).alias("mean_ms"),
        F.max(finite_duration()).alias("max_ms"),
    )


def monthly_latency(responses: DataFrame) -> DataFrame:
    """Compute approximate median and tail latency per stage and UTC month."""
    percentiles = (50, 95, 99)
    sketch = F.percentile_approx(
        "duration_ms", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        responses.where(finite_duration().isNotNull())
        .groupBy("stage", utc_month("served_at").alias("month_start"))
        .agg(
            F.count("*").alias("n_timed"),
            *(sketch[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)),
        )
    )


def active_counts(interactions: DataFrame) -> DataFrame:
    """Estimate distinct user, item and pair counts per UTC month and overall, in one scan."""
    exprs = {
        "n_users": "user_id",
        "n_items": "item_id",
        "n_pairs": "xxhash64(user_id, item_id)",
    }
    sketches = materialize(
        interactions.where(has_ids())
        .groupBy(utc_month("ts").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(F.expr(v), _SKETCH_PRECISION).alias(n)
                for n, v in exprs.items()
            ),
        )
    )
    overall = sketches.agg(
        F.lit("all").alias("period_name"),
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in exprs),
    )
    monthly = sketches.where("month IS NOT NULL").select(
        F.date_format("month", "yyyy-MM").alias("period_name"), "n_rows", *exprs
    )
    # Union each sketch with itself so the estimate depends only on its registers, not on row order.
    estimates = (
        F.hll_sketch_estimate(F.hll_union(name, name)).alias(name) for name in exprs
    )
    return monthly.unionByName(overall).select("period_name", "n_rows", *estimates)
