"""Schemas and readers for the input tables of the corpus jobs."""

from pyspark.sql import DataFrame

from tastemill.plans.run import RunContext
from tastemill.sources.inputs import read_input

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(run: RunContext, table: str, *columns: str) -> DataFrame:
    """Read ``columns`` (default: all declared), failing if any is missing or has the wrong type."""
    column_types = dict(column.split() for column in SCHEMAS[table].split(","))
    schema = ", ".join(
        f"{name} {column_types[name]}" for name in columns or column_types
    )
    return read_input(run.spark, table, run.path(table), schema)


def read_texts(run: RunContext, *extra_cols: str) -> DataFrame:
    return read_table(run, "documents", "doc_id", "text", *extra_cols)
