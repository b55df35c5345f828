"""Cluster utilities: size thresholds, parallelism and shared scratch storage."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from enum import Enum

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tastemill.session import get_checkpoint_dir
from tastemill.sources.files import ScratchFolder

_scratch: ContextVar[ScratchFolder | None] = ContextVar("scratch", default=None)
_cleanups: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)


class SizeThreshold(Enum):
    """Thresholds at which operators switch strategy. Each is a Spark config key with a default."""

    # Maximum row count for a broadcast join, assuming narrow rows.
    BROADCAST_ROWS = ("spark.tastemill.broadcastRows", 500_000)
    # A key with more rows than this is salted.
    TASK_ROWS = ("spark.tastemill.taskRows", 250_000)
    # Maximum bytes of item vectors per task.
    INDEX_BYTES = ("spark.tastemill.indexBytes", 96 << 20)
    # Maximum bytes of query vectors and lists per task.
    QUERY_BYTES = ("spark.tastemill.queryBytes", 96 << 20)
    # Maximum number of queries per search task.
    TASK_QUERIES = ("spark.tastemill.taskQueries", 8192)
    # Text search assigns fewer queries per task to stay within this many query-item pairs.
    TASK_PAIRS = ("spark.tastemill.taskPairs", 1_000_000_000)

    def __init__(self, key: str, default: int) -> None:
        self.key = key
        self.default = default

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


def task_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count, if set, and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition CPU-heavy work to an explicit count so AQE does not coalesce it by size."""
    return rows.repartition(task_count(rows.sparkSession), *keys)


def shared_dir(spark: SparkSession) -> str:
    """The library's folder inside ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tastemill"


def scratch_path(spark: SparkSession) -> str:
    """Return a new path in the shared directory, cleaned up by the enclosing ``scratch_scope``."""
    return (_scratch.get() or ScratchFolder(spark, shared_dir(spark))).new_table_path()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back.

    The result survives executor loss, truncates lineage and gives the optimiser an accurate size.
    """
    spark = reader or rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value until the enclosing ``scratch_scope`` exits. Callers check its size."""
    broadcast_var = spark.sparkContext.broadcast(value)
    if cleanups := _cleanups.get():
        cleanups.callback(broadcast_var.destroy)
    return broadcast_var


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, clean up resources created by ``materialize`` and ``broadcast`` in this scope."""
    with ExitStack() as cleanups:
        folder = ScratchFolder(spark, shared_dir(spark))
        cleanups.callback(folder.discard)
        cleanups.callback(_scratch.reset, _scratch.set(folder))
        cleanups.callback(_cleanups.reset, _cleanups.set(cleanups))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for repeated reads and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable, at_a_time: int = 4) -> list:
    """Run independent steps in a thread pool to make use of otherwise idle cores."""
    with ThreadPoolExecutor(at_a_time) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
