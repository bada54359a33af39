"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from barcast.sources.folders import resolve_hadoop_path

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
    # Bars are small but each needs dozens of window functions, so even a small partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A job generates a few hundred classes, so the default 100-entry codegen cache would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def build_session(
    app_name: str = "barcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master comes from `settings` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (settings or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_folder().name)
    return configured_dir or sc.getCheckpointDir()


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="barcast-", ignore_cleanup_errors=True)


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for this run under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a reused DataFrame so that it is computed only once and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table, giving Spark accurate size statistics for broadcast join planning.

    The table makes the upstream shuffle files redundant, so they are cleaned up immediately. It is deleted when
    the enclosing `working_tables` block exits, or kept indefinitely if there is no such block.
    """
    spark = rows.sparkSession
    folder = _working_folder.get()
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_run_folder(spark, "staged")
    with freeing_shuffles(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle cleanup, so that each write's shuffle files are deleted when it finishes."""
    was_disabled = spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
    if was_disabled:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "false")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Stage tables in a temporary folder that is deleted when the block exits, even on error.

    Write any results needed afterwards to another location before leaving the block. Blocks may be nested.
    """
    folder = new_run_folder(spark, "working")
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    token = _working_folder.set(folder)
    try:
        yield
    finally:
        _working_folder.reset(token)
        fs.delete(path, True)


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to improve core utilization, and return their results in order."""
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(step)) for step in steps
        ]
        return [future.result() for future in futures]
