"""Spark session setup, the shared working directory and checkpointing helpers."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MOST_BROADCAST_ROWS = 1_000_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Geometry operations are CPU-intensive per byte, so even small shuffles benefit from more partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The query plans are large and arithmetic-heavy. These settings reduce planning and code generation time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CHOOSING_FOLDER = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the recommended settings. The library supports any classic session."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("calmroads").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _CHOOSING_FOLDER:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if urlparse(configured_dir).path.rstrip("/") + "/" not in (
                current_dir or ""
            ):
                sc.setCheckpointDir(configured_dir)
            return configured_dir
        if current_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="calmroads-"))
        return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory for the files of one run."""
    return f"{get_shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so that later stages reuse the result and survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(
    spark: SparkSession, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back with ``spark``, enabling column and partition pruning."""
    path = new_run_dir(spark, "stage")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the limit; otherwise joins shuffle as usual. Assumes narrow rows."""
    return rows.hint("broadcast") if n_rows <= MOST_BROADCAST_ROWS else rows


def materialize_distinct_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate and checkpoint ``keys``, broadcasting a small set so that it filters large tables without a shuffle."""
    distinct_df = materialize(keys.distinct())
    return broadcast_if_small(distinct_df, distinct_df.count())


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run a few independent Spark jobs concurrently. Wait for all of them before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[..., Result], *arguments: Iterable
) -> list[Result]:
    """Apply ``job`` to ``arguments`` like ``map``, running the calls concurrently."""
    return run_concurrently(spark, *(partial(job, *args) for args in zip(*arguments)))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
