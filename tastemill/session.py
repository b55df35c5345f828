"""SparkSession setup for the CLI. The jobs themselves run in any session."""

import os
from collections.abc import Mapping
from tempfile import TemporaryDirectory
from threading import Lock

from pyspark.sql import SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temp_dirs: list[TemporaryDirectory] = []
_temp_dir_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is shared by all executors.

    It must be configured on a cluster. A local session falls back to a temporary directory,
    which is removed when the process exits.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    with _temp_dir_lock:
        if not _temp_dirs:
            _temp_dirs.append(
                TemporaryDirectory(prefix="tastemill-", ignore_cleanup_errors=True)
            )
    return _temp_dirs[0].name


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the spark-submit session, falling back to the active session or a new local one."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.appName(app_name).getOrCreate()
    return SparkSession.getActiveSession() or create_local_session(
        app_name, os.cpu_count() or 1
    )


def create_local_session(
    app_name: str, cores: int, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session tuned for many short stages on small datasets."""
    default_conf = {
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.buffer.pageSize": "2m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    return builder.config(map={**default_conf, **(extra_conf or {})}).getOrCreate()
