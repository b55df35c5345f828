"""Derive current ratings from raw interaction events and report the dropped events."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import materialize
from tastemill.operators.skew import apply_with_shared_shuffle

PAIR_KEY = ["user_id", "item_id"]
EVENT_COLUMNS = [*PAIR_KEY, "rating", "ts"]
RATING_VALUES = range(1, 6)
VERDICTS = (
    "missing_user",
    "missing_item",
    "missing_rating",
    "bad_rating",
    "repeated",
    "superseded",
    "kept",
)

# Pack the timestamp and rating into one integer that sorts by both. max() over an integer uses
# hash aggregation, whereas max() over a struct would sort every partition first.
_NULL_TS_SENTINEL = -(2**59)
_RECENCY_EXPR = f"coalesce(unix_micros(ts), {_NULL_TS_SENTINEL}) * 8 + rating"
_UNPACK_RECENCY_EXPRS = (
    "int(recency & 7) AS rating",
    f"timestamp_micros(nullif(shiftright(recency, 3), {_NULL_TS_SENTINEL})) AS ts",
)


def has_ids() -> Column:
    return F.expr("user_id IS NOT NULL AND item_id IS NOT NULL")


def is_valid_rating() -> Column:
    return has_ids() & F.col("rating").between(min(RATING_VALUES), max(RATING_VALUES))


def rejection_reason() -> Column:
    """Return the reason an event fails rating validation, or null if it is valid."""
    return (
        F.when(F.isnull("user_id"), "missing_user")
        .when(F.isnull("item_id"), "missing_item")
        .when(F.isnull("rating"), "missing_rating")
        .when(~is_valid_rating(), "bad_rating")
    )


def invalid_events(interactions: DataFrame) -> DataFrame:
    return interactions.withColumn("verdict", rejection_reason()).where(
        "verdict IS NOT NULL"
    )


def rated_pairs(interactions: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs with a valid rating."""
    return interactions.where(is_valid_rating()).select(PAIR_KEY).distinct()


def seen_pairs(interactions: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs with any event, rated or not."""
    return interactions.where(has_ids()).select(PAIR_KEY).distinct()


def latest_ratings(interactions: DataFrame) -> DataFrame:
    """Return each pair's latest valid rating. Null timestamps sort first; higher ratings win ties."""
    return _latest_recency(interactions, "recency").selectExpr(
        *PAIR_KEY, *_UNPACK_RECENCY_EXPRS
    )


def first_ratings(interactions: DataFrame) -> DataFrame:
    """Return each pair's earliest valid rating, which is unaffected by later events."""
    min_recency = F.expr(f"min({_RECENCY_EXPR}) AS recency")
    return (
        interactions.where(is_valid_rating())
        .groupBy(PAIR_KEY)
        .agg(min_recency)
        .selectExpr(*PAIR_KEY, *_UNPACK_RECENCY_EXPRS)
    )


def merge_ratings(current_ratings: DataFrame, new_events: DataFrame) -> DataFrame:
    """Upsert raw events into current ratings, with the ``outcome`` for each pair."""
    return (
        current_ratings.selectExpr(*PAIR_KEY, f"{_RECENCY_EXPR} AS held")
        .join(_latest_recency(new_events, "offered"), PAIR_KEY, "full")
        .withColumn("recency", F.greatest("held", "offered"))
        .selectExpr(
            *PAIR_KEY,
            *_UNPACK_RECENCY_EXPRS,
            "CASE WHEN held IS NULL THEN 'inserted' WHEN offered > held THEN 'updated'"
            " ELSE 'unchanged' END AS outcome",
        )
    )


def _latest_recency(interactions: DataFrame, alias: str) -> DataFrame:
    return (
        interactions.where(is_valid_rating())
        .groupBy(PAIR_KEY)
        .agg(F.expr(f"max({_RECENCY_EXPR}) AS {alias}"))
    )


def split_by_date(
    interactions: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split events into those before a UTC date and the rest, including null timestamps."""
    is_before_cutoff = F.col("ts") < F.lit(datetime.combine(cutoff_date, time(), UTC))
    return interactions.where(is_before_cutoff), interactions.where(
        ~is_before_cutoff | F.isnull("ts")
    )


def dropped_events(interactions: DataFrame) -> DataFrame:
    """Return invalid, duplicate and superseded events with a ``verdict`` and ``n_rows`` count."""
    events = materialize(
        interactions.groupBy(EVENT_COLUMNS).agg(F.expr("count(*) AS n_rows"))
    )
    valid_events = events.where(is_valid_rating())
    duplicates = valid_events.where("n_rows > 1").selectExpr(
        *EVENT_COLUMNS, "n_rows - 1", "'repeated'"
    )
    superseded = (
        valid_events.withColumn("recency", F.expr(_RECENCY_EXPR))
        .join(_latest_recency(events, "recency"), [*PAIR_KEY, "recency"], "left_anti")
        .selectExpr(*EVENT_COLUMNS, "1L", "'superseded'")
    )
    return invalid_events(events).union(duplicates).union(superseded)


def count_verdicts(interactions: DataFrame, dropped: DataFrame) -> DataFrame:
    """Count rows per verdict, including zero counts. Rows not dropped count as ``kept``."""
    input_rows = interactions.selectExpr("'kept' AS verdict", "1L AS n_rows", "ts")
    adjustments = dropped.selectExpr("stack(2, verdict, n_rows, 'kept', -n_rows)", "ts")
    zero_counts = interactions.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(VERDICTS))), F.lit(0), F.lit(None)
    )
    agg_exprs = F.expr("sum(n_rows) AS n_rows"), F.expr(
        "sum(if(ts IS NULL, n_rows, 0)) n_without_ts"
    )
    return (
        input_rows.union(adjustments)
        .union(zero_counts)
        .groupBy("verdict")
        .agg(*agg_exprs)
    )


def count_events(interactions: DataFrame) -> DataFrame:
    """Return the deduplicated event count and first and last timestamps per user-item pair."""
    return apply_with_shared_shuffle(
        interactions.where(has_ids()), PAIR_KEY, _aggregate_distinct_events
    )


def _aggregate_distinct_events(events: DataFrame) -> DataFrame:
    return (
        events.distinct()
        .groupBy(PAIR_KEY)
        .agg(
            F.count("*").alias("n_events"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
