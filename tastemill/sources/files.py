"""Small-file operations on any file system that Spark supports (HDFS, object stores, local)."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def children(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def n_matches(self) -> int:
        """Count the files and directories that match the path as a glob pattern."""
        return len(self._system.globStatus(self._path) or [])

    def n_bytes(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def signature(self) -> int | None:
        """Hash the path, size and modification time of every file at or under this location."""
        files_df = self._spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(value, indent=2, default=str).encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self.path}")


class ScratchFolder(Location):
    """A randomly named temporary directory. This library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        super().__init__(spark, f"{parent_dir}/scratch-{uuid.uuid4().hex}")

    def new_table_path(self) -> str:
        return f"{self.path}/{uuid.uuid4().hex}"

    def discard(self) -> None:
        self._system.delete(self._path, True)
