"""Offline model evaluation metrics on held-out ratings."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import materialize
from tastemill.operators.factor_model import FactorModel
from tastemill.operators.id_maps import IdMap, count_ratings_per_id
from tastemill.operators.lists import explode_lists, or_empty
from tastemill.operators.ratings import PAIR_KEY
from tastemill.operators.skew import shuffle_join

MIN_RELEVANT_RATING = 4


def rmse(prediction: Column) -> Column:
    """Return an aggregate expression for RMSE against ``rating``; null for empty input."""
    error = prediction - F.col("rating")
    return F.sqrt(F.avg(error * error))


def mean_rating(ratings: DataFrame) -> float | None:
    return ratings.agg(F.avg("rating")).first()[0]


def rating_errors(model: FactorModel, ratings: DataFrame, guess: float | None) -> dict:
    """Count scorable ratings and compute RMSE on them for the model and a constant ``guess``."""
    errors = model.predict(ratings).agg(
        F.count("*").alias("n_scored"),
        rmse(F.lit(guess).cast("double")).alias("baseline_rmse"),
        rmse(F.col("prediction")).alias("rmse"),
    )
    return errors.first().asDict()


def compare_errors(
    production: FactorModel, candidate: FactorModel, ratings: DataFrame
) -> dict:
    """Compare RMSE on ratings both models can score; ``promoted`` if the candidate's is lower."""
    scored = production.predict(ratings).withColumnRenamed("prediction", "incumbent")
    errors = candidate.predict(scored).agg(
        F.count("*").alias("n_compared"),
        rmse(F.col("incumbent")).alias("production_rmse"),
        rmse(F.col("prediction")).alias("candidate_rmse"),
    )
    comparison = errors.selectExpr(
        "*", "(candidate_rmse < production_rmse) IS TRUE AS promoted"
    )
    return comparison.first().asDict()


def popularity_baseline(items: DataFrame, ratings: DataFrame) -> DataFrame:
    """Assign ``items`` a baseline ``score`` that ranks them by rating count."""
    counts = items.join(
        count_ratings_per_id(ratings, "item"), "item_id", "left"
    ).fillna({"n_ratings": 0})
    ranked = IdMap.from_counts(counts, "item").table
    return ranked.selectExpr(
        "item_id", "item_index AS tie_rank", "-item_index AS score"
    )


def relevant_pairs(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating") >= MIN_RELEVANT_RATING).select(PAIR_KEY)


def ranking_metrics(
    lists: DataFrame, users: DataFrame, relevant: DataFrame, k: int
) -> DataFrame:
    """Return one row of mean precision, recall and NDCG at ``k`` for ``users``, plus item coverage.

    Users without a list count as having no hits. Users without a relevant item are excluded.
    """
    recommendations = materialize(explode_lists(lists, "user_id"))
    hits = (
        recommendations.join(relevant, PAIR_KEY)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_hits"), F.expr("sum(1 / log2(item_rank + 1)) AS gain")
        )
    )
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = F.element_at(ideal_dcgs, F.least("n_relevant", F.lit(k)).cast("int"))
    return (
        relevant.groupBy("user_id")
        .agg(F.count("*").alias("n_relevant"))
        .join(users, "user_id", "left_semi")
        .join(hits, "user_id", "left")
        .fillna(0)
        .agg(
            F.count("*").alias("n_users"),
            F.avg(F.col("n_hits") / k).alias(f"precision_at_{k}"),
            F.avg(F.col("n_hits") / F.col("n_relevant")).alias(f"recall_at_{k}"),
            F.avg(F.col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
        )
        .withColumn(
            "n_items_listed", recommendations.agg(F.count_distinct("item_id")).scalar()
        )
    )


def compare_top_lists(
    production: FactorModel, staging: FactorModel, k: int
) -> DataFrame:
    """Report which models contain each user and the overlap between their top-``k`` lists."""
    production_lists, staging_lists = (
        shuffle_join(model.users, model.recommend_all(k), "user_id", "left").select(
            "user_id", or_empty("item_ids").alias(name)
        )
        for name, model in (("old", production), ("new", staging))
    )
    known_to = F.when(F.isnull("new"), "production_only").when(
        F.isnull("old"), "staging_only"
    )
    same_top_item = F.coalesce(F.get("old", 0) == F.get("new", 0), F.lit(False))
    return production_lists.join(staging_lists, "user_id", "full").select(
        "user_id",
        known_to.otherwise("both").alias("known_to"),
        F.array_size(F.array_intersect("old", "new")).alias("n_shared"),
        F.when(known_to.isNull(), same_top_item).alias("same_first"),
    )
