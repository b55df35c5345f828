"""Jobs that monitor serving health and data drift."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import drift, monitoring
from tastemill.operators.id_maps import SIDES
from tastemill.operators.ratings import latest_ratings
from tastemill.plans import alerts, models
from tastemill.plans.run import RunContext
from tastemill.settings import DEFAULTS, Settings


def serving_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each stage's daily throughput, errors, empty responses and latency.

    Returns one row per ``stage`` and ``served_on`` date. The ``p50_ms`` and ``p99_ms`` percentiles
    are exact.
    """
    with RunContext.of("serving_health", spark, data_dir, settings) as run:
        return run.publish(monitoring.daily_health(_read_deduplicated_responses(run)))


def latency_percentiles_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each stage's median and tail latency per month.

    A single-pass sketch is accurate enough to track trends. Returns ``stage``, ``month_start``,
    ``n_timed``, ``p50_ms``, ``p95_ms`` and ``p99_ms``.
    """
    with RunContext.of("latency_percentiles_approx", spark, data_dir, settings) as run:
        return run.publish(
            monitoring.monthly_latency(_read_deduplicated_responses(run))
        )


def active_counts_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct counts of active users, items and user-item pairs, per month and overall.

    Sketches avoid the shuffle of an exact distinct count, with an error of about 1%. Returns
    ``period_name``, ``n_rows`` (exact), ``n_users``, ``n_items`` and ``n_pairs``.
    """
    with RunContext.of("active_counts_approx", spark, data_dir, settings) as run:
        return run.publish(monitoring.active_counts(run.read("interactions")))


def rating_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each month's distribution of ratings with that of all earlier months.

    Returns ``month_start``, ``n_ratings``, ``mean_rating``, ``n_new_users`` and the population
    stability index ``psi``, which is 0 for no change.
    """
    with RunContext.of("rating_drift", spark, data_dir, settings) as run:
        return run.publish(drift.rating_shift(run.read("interactions")))


def model_error_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track the monthly coverage and prediction error of each stage's factor model.

    Returns ``stage``, ``month_start``, ``n_ratings``, ``n_scored`` (ratings with a prediction),
    ``rmse`` and the signed ``mean_error``.
    """
    with RunContext.of("model_error_drift", spark, data_dir, settings) as run:
        users, items = (models.load_factors_for_all_stages(run, side) for side in SIDES)
        ratings = latest_ratings(run.read("interactions"))
        return run.publish(drift.error_by_month(ratings, users, items))


def vocabulary_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track the monthly out-of-vocabulary rate of new item text.

    Returns one row per ``month_start``, with the out-of-vocabulary rate ``unknown_share`` and
    ``n_zero_vectors``, the number of updates that the text model maps to a zero vector.
    """
    with RunContext.of("vocabulary_drift", spark, data_dir, settings) as run:
        return run.publish(alerts.vocabulary_coverage(run))


def retraining_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag months where rating drift, model error, coverage or new terms call for retraining.

    Returns ``month_start``, the four metrics, and ``retrain``, which is true if any metric breaches
    its configured threshold. ``reasons`` lists the breaches: rating_drift, model_error,
    lost_coverage or new_words.
    """
    with RunContext.of("retraining_alerts", spark, data_dir, settings) as run:
        return run.publish(alerts.monthly_alerts(run))


def _read_deduplicated_responses(run: RunContext) -> DataFrame:
    return run.read("response_log").dropDuplicates(["response_id"])
