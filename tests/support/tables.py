"""Helpers for writing input tables and comparing results as plain Python rows."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.sources.inputs import SCHEMAS


def write_file(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    schema = StructType.fromDDL(
        SCHEMAS[table_name].replace("timestamp", "timestamp_ntz")
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        write_file(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Convert rows and nested structs to Python tuples, with timestamps as naive UTC datetimes."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [_normalize_value(row) for row in arrow_table.to_pylist()]


def to_ranked_lists(ranked: DataFrame | pa.Table) -> dict[int, list[tuple[int, float]]]:
    """Group (key, rank, item, score) rows into a list per key. Ranks must be consecutive from 1."""
    rankings = defaultdict(list)
    for key, rank, item, score in sorted(to_tuples(ranked)):
        rankings[key].append((item, score))
        assert rank == len(
            rankings[key]
        ), f"{key} has rank {rank} in place {len(rankings[key])}"
    return dict(rankings)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, tolerating float error from summation order."""
    expected_rows = (
        to_tuples(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else list(expected)
    )
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (to_tuples(actual), expected_rows)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _approx_equal(left, right)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(value: Any) -> str:
    if isinstance(value, tuple | list):
        return ",".join(map(_sort_key, value))
    return "" if isinstance(value, float) else repr(value)


def _approx_equal(left: Any, right: Any) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right
