"""Job run context: input and output locations, and the cleaned inputs shared across jobs."""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.cluster import run_concurrently, materialize, scratch_scope, shared_dir
from tastemill.operators.holdout import prune_timestamps
from tastemill.operators.ratings import is_valid_rating, latest_ratings, rated_pairs
from tastemill.operators.requests import validate_requests, is_ok
from tastemill.settings import Settings
from tastemill.sources.datasets import Dataset, Version
from tastemill.sources.files import Location
from tastemill.sources.inputs import read_input, stream_input
from tastemill.sources.registry import ModelRegistry

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunContext:
    """Context for one job run. Input paths default to ``<data_dir>/<table>.parquet``."""

    job: str
    spark: SparkSession
    data_dir: str
    output_dir: str
    settings: Settings
    _inputs: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    @contextmanager
    def of(
        cls, job: str, spark: SparkSession, data_dir: str, settings: Settings
    ) -> Iterator[Self]:
        """Yield a run context for the job and clean up its intermediate tables on exit."""
        output_dir = (
            settings.output_dir or f"{shared_dir(spark)}/output-{uuid.uuid4().hex}"
        )
        log.info("%s reads from %s and writes to %s", job, data_dir, output_dir)
        with scratch_scope(spark):
            yield cls(
                job, spark, str(data_dir).rstrip("/"), output_dir.rstrip("/"), settings
            )

    @property
    def k(self) -> int:
        return self.settings.serving.default_k

    @property
    def registry(self) -> ModelRegistry:
        return ModelRegistry.under(self.spark, self.output_dir)

    def as_job(self, job: str) -> Self:
        """Return a copy of this context for another job, to access that job's output."""
        return replace(self, job=job)

    def path(self, table: str) -> str:
        return self.settings.inputs.get(table, f"{self.data_dir}/{table}.parquet")

    def read(self, table: str) -> DataFrame:
        if table not in self._inputs:
            self._inputs[table] = read_input(self.spark, table, self.path(table))
        return self._inputs[table]

    def require(self, *tables: str) -> None:
        """Validate inputs up front so that a long-running job fails fast."""
        run_concurrently(self.spark, *(partial(self.read, table) for table in tables))

    def stream(self, table: str) -> DataFrame:
        max_files = self.settings.stream.max_files_per_trigger
        return stream_input(self.spark, table, self.path(table), max_files)

    def fingerprint(self, section: Any, *tables: str) -> str:
        """Hash a settings section and input file signatures into a key for reusing prior work."""
        locations = (Location(self.spark, self.path(table)) for table in tables)
        signatures = run_concurrently(
            self.spark, *(location.signature for location in locations)
        )
        return hashlib.sha256(
            json.dumps([asdict(section), signatures]).encode()
        ).hexdigest()[:16]

    def dataset(self, *path_parts: str) -> Dataset:
        """Return the job's output dataset, or the nested dataset at ``path_parts``."""
        return Dataset(self.spark, "/".join([self.output_dir, self.job, *path_parts]))

    def new_version(self, **record: Any) -> AbstractContextManager[Version]:
        """Start a new version of the job's dataset, with the run's settings in its metadata."""
        return self.dataset().new_version(settings=asdict(self.settings), **record)

    def publish(
        self, result: DataFrame, record: dict | None = None, **extra_tables: DataFrame
    ) -> DataFrame:
        """Commit the result and any ``extra_tables`` as one version, and read the result back."""
        with self.new_version(**(record or {})) as version:
            return version.write_all(result=result, **extra_tables)[0]

    def publish_once(self, build_result: Callable[[], DataFrame]) -> DataFrame:
        """Return the latest published result, building and publishing one if none exists."""
        version = self.dataset().latest()
        return version.read() if version else self.publish(build_result())

    def report(self, rows: list[dict], schema: str) -> DataFrame:
        """Create a single-partition DataFrame from a few metric rows and a DDL schema."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return self.spark.createDataFrame(
            pa.Table.from_pylist(rows, arrow_schema)
        ).coalesce(1)

    def ratings(self) -> DataFrame:
        return materialize(latest_ratings(self.read("interactions")))

    def training_ratings(self) -> DataFrame:
        return materialize(prune_timestamps(latest_ratings(self.read("interactions"))))

    def rated_pairs(self) -> DataFrame:
        return materialize(rated_pairs(self.read("interactions")))

    def rated_catalog(self) -> DataFrame:
        """Return the catalog rows for items with at least one valid rating."""
        rated_ids = (
            self.read("interactions")
            .where(is_valid_rating())
            .select("item_id")
            .distinct()
        )
        return self.read("catalog_items").join(
            materialize(rated_ids), "item_id", "left_semi"
        )

    def requests(self) -> DataFrame:
        """Return the deduplicated hybrid requests with their validation ``status``."""
        return materialize(validate_requests(self.read("hybrid_requests"), self.k))

    def valid_requests(self) -> DataFrame:
        return self.requests().where(is_ok())
