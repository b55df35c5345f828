"""Parse and validate incoming requests into one row each, with ``k`` and a ``status``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.request_json import decoded_request
from tastemill.operators.skew import flag_known_keys


def is_ok() -> Column:
    return F.col("status") == "ok"


def validate_requests(requests: DataFrame, default_k: int) -> DataFrame:
    """Deduplicate by ``request_id``, fill in a missing ``k`` and add the validation ``status``."""
    status = F.when(F.isnull("user_id"), "missing_user").when(F.col("k") < 1, "bad_k")
    return (
        requests.dropDuplicates(["request_id"])
        .fillna({"k": default_k})
        .withColumn("status", status.otherwise("ok"))
    )


def validate_routed_requests(
    requests: DataFrame, default_k: int, known_users: DataFrame | None = None
) -> DataFrame:
    """Apply ``validate_requests`` to requests that select a model with ``use_content_based``.

    If ``known_users`` is given, factor model requests for other users are marked ``unknown_user``.
    """
    renamed = requests.withColumnRenamed("num_recommendations", "k")
    validated = validate_requests(
        renamed.fillna({"use_content_based": False}), default_k
    )
    if known_users is None:
        return validated
    status_expr = "if(status = 'ok' AND NOT (use_content_based OR is_known), 'unknown_user', status)"
    flagged = flag_known_keys(validated, known_users, "user_id", "is_known")
    return flagged.withColumn("status", F.expr(status_expr)).drop("is_known")


def decode_bodies(bodies: DataFrame, default_k: int) -> DataFrame:
    """Add ``status``, ``user_id``, ``history`` and ``k`` from each raw JSON ``body``."""
    decoded = bodies.withColumn("request", decoded_request("body", default_k))
    return decoded.select(*bodies.columns, "request.*")


def rejected_bodies(decoded: DataFrame) -> DataFrame:
    """Return the raw bodies that failed validation, with the reason in ``status``."""
    return decoded.where(~is_ok()).select("body_id", "received_at", "body", "status")


def explode_history(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each request's history into one row per non-null entry, keeping duplicates."""
    exploded = requests.select(
        "request_id", *extra_columns, F.explode("history").alias("item_id")
    )
    return exploded.where("item_id IS NOT NULL")
