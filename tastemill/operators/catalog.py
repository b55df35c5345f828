"""Apply updates to the item catalogue and find coverage gaps between it and the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.text import has_token

ITEM_FIELDS = ["title", "description", "genres"]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each item's latest update, breaking ties by highest ``update_id``. Supports streaming."""
    update = F.struct("update_id", "updated_at", *ITEM_FIELDS)
    return (
        updates.where("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(F.max_by(update, F.struct("updated_at", "update_id")).alias("latest"))
        .select("item_id", "latest.*")
    )


def merge_updates(catalog: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert ``get_latest_updates`` output into the catalogue, overwriting all fields, even with nulls."""
    existing = catalog.select("item_id", F.struct(*ITEM_FIELDS).alias("stored"))
    has_update = F.col("update_id").isNotNull()
    fields = [
        F.when(has_update, F.col(name)).otherwise(F.col(f"stored.{name}")).alias(name)
        for name in ITEM_FIELDS
    ]
    outcome = (
        F.when(F.isnull("stored"), "inserted")
        .when(has_update, "updated")
        .otherwise("unchanged")
    )
    return existing.join(latest_updates, "item_id", "full").select(
        "item_id", *fields, "update_id", outcome.alias("outcome")
    )


def find_coverage_gaps(
    catalog: DataFrame, rated_pairs: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """Return items that are missing a catalogue row, usable text, factors or ratings."""
    catalog_flags = catalog.select(
        "item_id",
        F.lit(True).alias("in_catalog"),
        has_token("description").alias("has_text"),
    )
    factor_flags = item_factors.select("item_id", F.lit(True).alias("has_factors"))
    rater_counts = rated_pairs.groupBy("item_id").agg(F.count("*").alias("n_raters"))
    return (
        catalog_flags.join(factor_flags, "item_id", "full")
        .join(rater_counts, "item_id", "full")
        .fillna(
            {
                "in_catalog": False,
                "has_text": False,
                "has_factors": False,
                "n_raters": 0,
            }
        )
        .where("NOT (in_catalog AND has_text AND has_factors AND n_raters > 0)")
    )
