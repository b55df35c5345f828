"""Input table schemas, and batch and streaming readers that validate against them."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemill.sources.files import Location

_ITEM_TEXT_SCHEMA = "title string, description string, genres string"

SCHEMAS = {
    "interactions": "user_id bigint, item_id bigint, rating int, ts timestamp",
    "catalog_items": f"item_id bigint, {_ITEM_TEXT_SCHEMA}",
    "catalog_updates": f"update_id bigint, updated_at timestamp, item_id bigint, {_ITEM_TEXT_SCHEMA}",
    "stop_words": "word string",
    "user_factors": "user_id bigint, stage string, features array<float>",
    "item_factors": "item_id bigint, stage string, features array<float>",
    "hybrid_requests": (
        "request_id bigint, received_at timestamp, user_id bigint, history array<bigint>, k int"
    ),
    "routed_requests": (
        "request_id bigint, received_at timestamp, user_id bigint,"
        " num_recommendations int, use_content_based boolean"
    ),
    "request_bodies": "body_id bigint, received_at timestamp, body string",
    "response_log": (
        "response_id bigint, served_at timestamp, user_id bigint, stage string,"
        " http_status int, duration_ms double, shown_items array<bigint>"
    ),
    "exploration_log": (
        "impression_id bigint, served_at timestamp, user_id bigint, item_id bigint,"
        " display_prob double, clicked boolean, watch_seconds int"
    ),
}

# Stored types that can be read losslessly as each declared type. TIMESTAMP_NTZ is treated as UTC.
_COMPATIBLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "timestamp": {"timestamp_ntz"},
}


class BadInput(ValueError):
    """An input table is missing or unreadable, lacks a column or has an incompatible type."""


class MissingInputError(BadInput):
    """An input table's path does not exist."""


def read_input(
    spark: SparkSession, table: str, path: str, schema: str | None = None
) -> DataFrame:
    """Validate and read the Parquet data at ``path``; ``schema`` defaults to ``SCHEMAS[table]``."""
    schema = schema or SCHEMAS[table]
    _validate_schema(spark, table, path, schema)
    return spark.read.schema(schema).parquet(path)


def stream_input(
    spark: SparkSession, table: str, path: str, max_files: int
) -> DataFrame:
    """Read the input ``table`` as a file stream, with at most ``max_files`` per micro-batch."""
    source = Location(spark, path)
    if source.children() or not source.exists():
        _validate_schema(spark, table, path, SCHEMAS[table])
    if source.is_file():
        # The file source accepts only directories and globs, so match the single file with a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(path)


def _validate_schema(spark: SparkSession, table: str, path: str, schema: str) -> None:
    try:
        stored_types = dict(spark.read.parquet(path).dtypes)
    except (AnalysisException, Py4JJavaError) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() == "PATH_NOT_FOUND"
        ):
            raise MissingInputError(
                f"{table} at {path} cannot be read: nothing is there"
            ) from error
        raise BadInput(f"{table} at {path} cannot be read as Parquet") from error
    mismatches = []
    for column in StructType.fromDDL(schema):
        expected = column.dataType.simpleString()
        actual = stored_types.get(column.name)
        if actual is None:
            mismatches.append(f"column {column.name} is missing")
        elif actual != expected and actual not in _COMPATIBLE_TYPES.get(expected, ()):
            mismatches.append(f"column {column.name} is {actual}, not {expected}")
    if mismatches:
        raise BadInput(f"{table} at {path}: {'; '.join(mismatches)}")
