"""A model registry that tracks published versions and the version each stage serves."""

from typing import Self

from pyspark.sql import SparkSession

from tastemill.sources.datasets import Dataset, Version
from tastemill.sources.files import Location


class ModelUnavailable(RuntimeError):
    """A model that a job needs cannot be loaded."""


class ModelRegistry:
    """Stores models as datasets under one directory, and stages as logs of version pointers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @classmethod
    def under(cls, spark: SparkSession, output_dir: str) -> Self:
        """Return the registry shared by all jobs that write to ``output_dir``."""
        return cls(spark, f"{output_dir.rstrip('/')}/models")

    def model(self, name: str) -> Dataset:
        return Dataset(self.spark, f"{self.path}/{name}")

    def version(self, name: str, version: str | None = None) -> Version:
        """Return a published version of the model, defaulting to the latest."""
        resolved = (
            self.model(name).version(version) if version else self.model(name).latest()
        )
        if resolved is None:
            raise ModelUnavailable(
                f"model {name} has no published version {version or 'at all'}"
            )
        return resolved

    def find(self, name: str, fingerprint: str) -> Version | None:
        """Return the latest version whose inputs and settings match ``fingerprint``, if any."""
        versions = self.model(name).history()
        return next(
            (v for v in versions if v.record.get("fingerprint") == fingerprint), None
        )

    def promote(self, name: str, version: str, stage: str) -> None:
        """Promote a published version to ``stage``. Promoting an older one rolls the stage back."""
        with self._stage(name, stage).new_version(
            version=self.version(name, version).name
        ):
            pass

    def in_service(self, name: str, stage: str) -> Version | None:
        """Return the version most recently promoted to ``stage``, if any."""
        pointer = self._stage(name, stage).latest()
        return pointer and self.version(name, pointer.record["version"])

    def stages(self, name: str) -> dict[str, Version]:
        """Map each of the model's active stages to the version it serves."""
        stage_names = Location(self.spark, f"{self.path}/{name}/stages").children()
        return {
            stage: version
            for stage in stage_names
            if (version := self.in_service(name, stage))
        }

    def _stage(self, name: str, stage: str) -> Dataset:
        return Dataset(self.spark, f"{self.path}/{name}/stages/{stage}")
