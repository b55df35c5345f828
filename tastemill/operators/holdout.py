"""Deterministic train/test split of the ratings."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import run_concurrently, materialize
from tastemill.operators.ratings import PAIR_KEY, first_ratings
from tastemill.operators.skew import flag_known_keys


def is_held_out() -> Column:
    """Return an overflow-safe predicate for the 10% of pairs whose ids sum to a multiple of 10."""
    return F.expr("(pmod(user_id, 10) + pmod(item_id, 10)) % 10 = 0")


def train_test_split(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into train and test sets by id alone, so assignment is stable across runs."""
    return ratings.where(~is_held_out()), ratings.where(is_held_out())


def prune_timestamps(ratings: DataFrame) -> DataFrame:
    """Null out timestamps unused by ``get_holdout_exposure``, as timestamps dominate storage."""
    return ratings.withColumn("ts", F.when(is_held_out(), F.col("ts")))


def get_holdout_exposure(ratings: DataFrame) -> dict | None:
    """Return the latest holdout timestamp in a model's ratings, or None if no pair is held out."""
    holdout_stats = ratings.where(is_held_out()).selectExpr(
        "count(*)", "max(unix_micros(ts))"
    )
    n_seen, until_micros = holdout_stats.first()
    return {"until_micros": until_micros} if n_seen else None


def filter_unseen(
    test: DataFrame, interactions: DataFrame, exposure: dict | None
) -> DataFrame:
    """Keep the test ratings of pairs first rated after a model's ``exposure`` cutoff."""
    if exposure is None:
        return test
    unseen_pairs = first_ratings(interactions.where(is_held_out())).where(
        "ts IS NOT NULL"
    )
    if exposure["until_micros"] is not None:
        unseen_pairs = unseen_pairs.where(
            F.unix_micros("ts") > exposure["until_micros"]
        )
    return materialize(test.join(unseen_pairs, PAIR_KEY, "left_semi"))


def mark_cold(test: DataFrame, train: DataFrame) -> DataFrame:
    """Add an ``is_cold`` flag for test ratings whose user or item is not in the training set."""
    steps = (partial(materialize, train.select(key).distinct()) for key in PAIR_KEY)
    users, items = run_concurrently(train.sparkSession, *steps)
    flagged = flag_known_keys(test, users, "user_id", "has_user")
    flagged = flag_known_keys(flagged, items, "item_id", "has_item")
    return flagged.selectExpr(*test.columns, "NOT (has_user AND has_item) AS is_cold")
