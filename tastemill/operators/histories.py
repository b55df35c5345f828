"""Build an ordered list of rated items for each user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.times import HOUR, period_number
from tastemill.operators.ordering import top_per_group
from tastemill.operators.ratings import PAIR_KEY, latest_ratings
from tastemill.operators.skew import HotKeys


def full_histories(interactions: DataFrame) -> DataFrame:
    """Return one row per user with all rated items, ordered by latest rating timestamp.

    Even a very active user's row must be built in a single task. When there are hot keys, ratings
    are first sorted in parallel in hourly buckets, so that task only concatenates sorted runs.
    """
    ratings = latest_ratings(interactions)
    history = F.expr("sort_array(collect_list(struct(ts, item_id))).item_id AS history")
    last_ts = F.max("ts").alias("last_ts")
    if HotKeys(interactions, ["user_id"]).found:
        histories = (
            ratings.groupBy("user_id", period_number("ts", HOUR).alias("hour"))
            .agg(history, last_ts)
            .groupBy("user_id")
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list(struct(hour, history))).history) history"
                ),
                F.max("last_ts").alias("last_ts"),
            )
        )
    else:
        histories = ratings.groupBy("user_id").agg(history, last_ts)
    return histories.select(
        "user_id", "history", F.size("history").alias("n_items"), "last_ts"
    )


def recent_histories(ratings: DataFrame, length: int) -> DataFrame:
    """Return each user's ``length`` most recently rated items (``history``) and their ``times``."""
    latest = ratings.groupBy(PAIR_KEY).agg(F.max("ts").alias("ts"))
    return (
        top_per_group(latest, "user_id", [F.desc_nulls_last("ts"), "item_id"], length)
        .groupBy("user_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(item_rank, item_id, ts))) AS entries"
            )
        )
        .selectExpr("user_id", "entries.item_id AS history", "entries.ts AS times")
    )
