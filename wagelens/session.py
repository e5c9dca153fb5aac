"""SparkSession defaults and the shared directory for intermediate results."""

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wagelens.sources import filesystem

SHARED_DIR_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh generates more classes than the default codegen cache holds, and every micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site costs several JVM round trips per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PROCESS_SCRATCH_DIR = f"wagelens-{uuid.uuid4().hex}"
_scratch_dirs: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. The jobs also work with any other session."""
    builder = SparkSession.builder.appName("wagelens").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session has a local master."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A session on one machine falls back to a temporary folder, which is removed when the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
        )
    shared_dir = tempfile.mkdtemp(prefix="wagelens-")
    atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    sc.setCheckpointDir(shared_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    scratch_dir = f"{get_shared_dir(spark)}/{_PROCESS_SCRATCH_DIR}"
    _scratch_dirs.add(scratch_dir)
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"


def cleanup_scratch_dir(spark: SparkSession) -> None:
    """Delete this process's scratch directory, including any materialized results and default stores in it."""
    while _scratch_dirs:
        filesystem.delete_path(spark, _scratch_dirs.pop())


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared directory and read it back, truncating its lineage.

    The result survives executor loss. Storing it as Parquet allows column pruning downstream and gives
    Spark accurate size statistics for choosing between a broadcast join and a shuffle join.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(scan: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work. Large scans are not shuffled.

    A streaming DataFrame has no partition count, so the batch scan `sized_like` is checked instead.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    num_partitions = (scan if sized_like is None else sized_like).rdd.getNumPartitions()
    return scan.repartition(parallelism) if num_partitions < parallelism else scan


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
