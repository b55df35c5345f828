"""Monthly data drift metrics and model retraining alerts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.cluster import run_concurrently, materialize
from tastemill.functions.times import utc_month
from tastemill.operators.factor_model import FactorModel
from tastemill.operators.metrics import rmse
from tastemill.operators.ratings import RATING_VALUES, is_valid_rating
from tastemill.operators.skew import apply_with_shared_shuffle
from tastemill.operators.tfidf import (
    count_terms,
    broadcast_vocabulary,
    remove_stop_words,
)
from tastemill.settings import AlertSettings

# The only alert that applies to the text model.
NEW_WORDS = "new_words"


def rating_shift(interactions: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each month's ratings against all prior months."""
    bins = {f"n_{value}": value for value in RATING_VALUES}
    first_month = F.min("month_start").over(Window.partitionBy("user_id"))
    bin_counts = [
        F.expr(f"count_if(rating = {value}) AS {name}") for name, value in bins.items()
    ]

    def count_by_user_and_month(events: DataFrame) -> DataFrame:
        month = utc_month("ts").alias("month_start")
        return events.distinct().groupBy("user_id", month).agg(*bin_counts)

    valid_ratings = interactions.where(is_valid_rating() & F.isnotnull("ts"))
    monthly_counts = (
        apply_with_shared_shuffle(valid_ratings, ["user_id"], count_by_user_and_month)
        .withColumn("is_new", F.col("month_start") == first_month)
        .groupBy("month_start")
        .agg(
            *(F.sum(name).alias(name) for name in bins),
            F.count_if("is_new").alias("n_new_users"),
        )
        .withColumn("n_ratings", F.expr(" + ".join(bins)))
    )
    psi = F.lit(0.0)
    for name in bins:
        current_share = F.expr(f"({name} + 1) / (n_ratings + {len(bins)})")
        baseline_share = (_prior_months_sum(name) + 1) / (
            _prior_months_sum("n_ratings") + len(bins)
        )
        psi += (current_share - baseline_share) * F.log(current_share / baseline_share)
    rating_sum = " + ".join(f"{value} * {name}" for name, value in bins.items())
    mean_rating = F.expr(f"({rating_sum}) / n_ratings AS mean_rating")
    return monthly_counts.select(
        "month_start", "n_ratings", mean_rating, psi.alias("psi"), "n_new_users"
    )


def error_by_month(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Compute monthly prediction coverage and error for each model ``stage``."""
    dated_ratings = (
        ratings.where("ts IS NOT NULL")
        .withColumn("month_start", utc_month("ts"))
        .drop("ts")
    )
    dated_ratings, stages = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(dated_ratings),
        users.select("stage").distinct().collect,
    )

    def predict_for_stage(stage: str | None) -> DataFrame:
        model = FactorModel(
            *(factors.where(F.col("stage") == stage) for factors in (users, items))
        )
        return model.predict(dated_ratings).withColumn(
            "stage", F.lit(stage).cast("string")
        )

    errors = (
        reduce(
            DataFrame.union,
            map(predict_for_stage, [row.stage for row in stages] or [None]),
        )
        .groupBy("stage", "month_start")
        .agg(
            F.expr("count(*) AS n_scored"),
            rmse(F.col("prediction")).alias("rmse"),
            F.expr("avg(prediction - rating) AS mean_error"),
        )
    )
    monthly_counts = dated_ratings.groupBy("month_start").agg(
        F.expr("count(*) AS n_ratings")
    )
    calendar = monthly_counts.agg(F.collect_list(F.struct("*"))).scalar()
    return (
        users.select("stage")
        .distinct()
        .withColumn("calendar", calendar)
        .select("stage", F.inline("calendar"))
        .join(errors, ["stage", "month_start"], "left")
        .fillna({"n_scored": 0})
    )


def vocabulary_coverage(
    updates: DataFrame, vocabulary: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Compute monthly out-of-vocabulary statistics for incoming item descriptions."""
    unique_updates = updates.dropDuplicates(["update_id"]).withColumn(
        "month_start", utc_month("updated_at")
    )
    terms = count_terms(unique_updates, ["update_id", "month_start"], "description")
    token_stats = (
        remove_stop_words(terms, stop_words)
        .join(broadcast_vocabulary(vocabulary), "term", "left")
        .groupBy("month_start")
        .agg(
            F.expr("sum(n_occurrences) AS n_tokens"),
            F.expr("sum(if(idf IS NULL, n_occurrences, 0)) AS n_unknown"),
            F.expr("count(DISTINCT if(idf IS NULL, term, NULL)) AS n_unknown_terms"),
            F.expr("count(DISTINCT if(idf IS NULL, NULL, update_id)) AS n_covered"),
        )
    )
    return (
        unique_updates.groupBy("month_start")
        .agg(F.expr("count(*) AS n_updates"))
        .join(token_stats, "month_start", "left")
        .fillna(0)
        .withColumn("unknown_share", F.try_divide("n_unknown", "n_tokens"))
        .withColumn("n_zero_vectors", F.expr("n_updates - n_covered"))
        .drop("n_covered")
    )


def out_of_vocabulary_rates(
    corpus: DataFrame, stop_words: DataFrame, *vocabularies: DataFrame
) -> list[float | None]:
    """Return the share of description tokens missing from each vocabulary (None if no tokens)."""
    terms = remove_stop_words(
        count_terms(corpus, ["item_id"], "description"), stop_words
    )
    term_counts = materialize(
        terms.groupBy("term").agg(F.sum("n_occurrences").alias("n"))
    )
    oov_rate = F.expr("sum(if(idf IS NULL, n, 0)) / sum(n)")
    joined = (
        term_counts.join(broadcast_vocabulary(vocabulary), "term", "left")
        for vocabulary in vocabularies
    )
    return [df.agg(oov_rate).first()[0] for df in joined]


def retraining_reasons(
    rating_drift: DataFrame,
    errors: DataFrame,
    oov_stats: DataFrame,
    thresholds: AlertSettings,
) -> DataFrame:
    """Flag monthly threshold breaches in the three drift reports. ``errors`` must hold one stage."""
    baseline_rmse = F.sqrt(_prior_months_ratio("rmse * rmse * n_scored", "n_scored"))
    coverage = F.try_divide("n_scored", "n_ratings")
    monthly_metrics = (
        rating_drift.select("month_start", "psi")
        .join(errors, "month_start", "full")
        .join(oov_stats, "month_start", "full")
        .withColumn("rmse_ratio", F.try_divide("rmse", baseline_rmse))
        .withColumn(
            "coverage_drop", _prior_months_ratio("n_scored", "n_ratings") - coverage
        )
        .withColumn(
            "unknown_words_rise",
            F.col("unknown_share") - _prior_months_ratio("n_unknown", "n_tokens"),
        )
    )
    alert_rules = {
        "psi": (thresholds.max_psi, "rating_drift"),
        "rmse_ratio": (thresholds.max_rmse_ratio, "model_error"),
        "coverage_drop": (thresholds.max_coverage_drop, "lost_coverage"),
        "unknown_words_rise": (thresholds.max_unknown_words_rise, NEW_WORDS),
    }
    alerts = (
        F.when(F.col(name) > threshold, reason)
        for name, (threshold, reason) in alert_rules.items()
    )
    reasons = F.array_compact(F.array(*alerts))
    return monthly_metrics.select(
        "month_start",
        *alert_rules,
        reasons.alias("reasons"),
        (F.size(reasons) > 0).alias("retrain"),
    )


def _prior_months_sum(expression: str) -> Column:
    """Sum over all prior months. The unpartitioned window is safe with only one row per month."""
    prior_months = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.expr(f"sum({expression})").over(prior_months)


def _prior_months_ratio(numerator: str, denominator: str) -> Column:
    return F.try_divide(_prior_months_sum(numerator), _prior_months_sum(denominator))
