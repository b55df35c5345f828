"""Helpers for collecting Spark execution metrics in tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def shuffle_meter(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict populated on exit with the block's shuffle write ``rows`` and ``bytes``."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    shuffle_writes = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        try:
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # In long sessions the status store evicts skipped stages first; they wrote no data.
            if "No stage with id" not in str(error.java_exception):
                raise
        else:
            shuffle_writes.append(
                (stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
            )
    assert shuffle_writes, "no stage was measured"
    metrics["rows"] = sum(n_rows for n_rows, _ in shuffle_writes)
    metrics["bytes"] = sum(n_bytes for _, n_bytes in shuffle_writes)
