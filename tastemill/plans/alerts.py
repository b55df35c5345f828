"""Monthly retraining alerts, published by one job and acted on by another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import run_concurrently
from tastemill.operators import drift
from tastemill.operators.id_maps import SIDES
from tastemill.operators.ratings import latest_ratings
from tastemill.plans import models
from tastemill.plans.run import RunContext


def monthly_alerts(run: RunContext, ratings: DataFrame | None = None) -> DataFrame:
    """Compute monthly retraining alerts. Pass the current ``ratings`` to avoid recomputing them."""
    events = run.read("interactions")
    stage = F.lit(run.settings.serving.stage)
    ratings = latest_ratings(events) if ratings is None else ratings
    users, items = (
        models.factors(run, side).withColumn("stage", stage) for side in SIDES
    )
    errors, coverage = run_concurrently(
        run.spark,
        lambda: drift.error_by_month(ratings, users, items),
        lambda: vocabulary_coverage(run),
    )
    return drift.retraining_reasons(
        drift.rating_shift(events), errors, coverage, run.settings.alerts
    )


def vocabulary_coverage(run: RunContext) -> DataFrame:
    updates = run.read("catalog_updates")
    stop_words = run.read("stop_words")
    return drift.vocabulary_coverage(updates, models.vocabulary(run), stop_words)
