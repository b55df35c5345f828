"""Versioned outputs: a job writes its tables to a new directory, then commits with a manifest.

    <dataset>/v00000002-1f0c9a3e/<table>/part-*.parquet
    <dataset>/v00000002-1f0c9a3e/_manifest.json

Readers use the latest directory that has a manifest. An interrupted run therefore leaves the
previous version in place, a rerun supersedes its partial output, and nothing is ever overwritten.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tastemill.cluster import run_concurrently
from tastemill.sources.files import Location

MANIFEST = "_manifest.json"
RESULT_TABLE = "result"
# Lossless Parquet options for long sparse vectors: ascending indices are delta-encoded.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}
_VERSION_NAME_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")


@dataclass
class Version:
    """The tables of one dataset version, with provenance metadata in ``record``."""

    spark: SparkSession
    path: str
    schemas: dict[str, str] = field(default_factory=dict)
    record: dict[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def read(self, table: str = RESULT_TABLE) -> DataFrame:
        path = f"{self.path}/{table}"
        if table not in self.schemas or not Location(self.spark, path).exists():
            raise FileNotFoundError(f"{self.path} has no table {table}")
        return self.spark.read.schema(self.schemas[table]).parquet(path)

    def write(self, table: str, df: DataFrame, **options: str) -> DataFrame:
        """Write a table as Parquet and return a DataFrame backed by the written files."""
        df.write.options(**options).parquet(f"{self.path}/{table}")
        self.schemas[table] = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        return self.read(table)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.write, *table) for table in tables.items())
        )


class Dataset:
    """A versioned output. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._last_number: int | None = None

    def version(self, name: str) -> Version | None:
        """Return the named version, or None if it has not been committed."""
        manifest_file = Location(self.spark, f"{self.path}/{name}/{MANIFEST}")
        if not manifest_file.exists():
            return None
        manifest = manifest_file.read_json()
        return Version(
            self.spark, f"{self.path}/{name}", manifest["schemas"], manifest["record"]
        )

    def history(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first."""
        return filter(None, map(self.version, self._folders()))

    def latest(self) -> Version | None:
        return next(self.history(), None)

    def read(self, table: str = RESULT_TABLE) -> DataFrame:
        """Read a table from the latest committed version."""
        if (version := self.latest()) is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return version.read(table)

    @contextmanager
    def new_version(self, **record: Any) -> Iterator[Version]:
        """Create a version and commit it if the block exits without an exception."""
        path = f"{self.path}/v{self._next_number():08d}-{uuid.uuid4().hex[:8]}"
        version = Version(self.spark, path, record=record)
        yield version
        Location(self.spark, f"{path}/{MANIFEST}").create_json(
            {
                "committed": datetime.now(UTC),
                "schemas": version.schemas,
                "record": version.record,
            }
        )

    def _next_number(self) -> int:
        """Allocate the next version number.

        The directory is listed only once, because a streaming job adds thousands of versions.
        """
        if self._last_number is None:
            numbers = (
                int(_VERSION_NAME_PATTERN.fullmatch(name)[1])
                for name in self._folders()
            )
            self._last_number = max(numbers, default=0)
        self._last_number += 1
        return self._last_number

    def _folders(self) -> list[str]:
        names = Location(self.spark, self.path).children()
        return sorted(filter(_VERSION_NAME_PATTERN.fullmatch, names), reverse=True)
