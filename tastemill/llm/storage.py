"""Direct file I/O from Spark tasks, in a folder shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from tastemill.sources.files import Location

# Map Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SharedFolder:
    """A folder identified by a fully qualified URI that resolves identically on every node."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Resolve ``path`` as Spark does, creating the folder if it does not exist."""
        location = Location(spark, path)
        location.make_folder()
        return cls(location.uri())

    @property
    def mounted_path(self) -> str | None:
        """The local filesystem path for a ``file:`` URI, or None for any other scheme."""
        scheme, _, path = self.uri.partition(":")
        return f"/{path.lstrip('/')}" if scheme == "file" else None

    def resolve(self) -> tuple[FileSystem, str]:
        if self.mounted_path:
            return LocalFileSystem(), self.mounted_path
        scheme, _, rest = self.uri.partition(":")
        return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")

    def open(self, name: str) -> pa.NativeFile:
        fs, path = self.resolve()
        return fs.open_input_file(f"{path}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically, even if two attempts of a task run concurrently."""
        fs, path = self.resolve()
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as sink:
            yield sink
        fs.move(temp_path, f"{path}/{name}")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a query's shuffle files as soon as its result is written.

    Otherwise they remain until garbage collection, and corpus-sized shuffles accumulate on disk.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
