"""Spark session setup and helpers for checkpointing, staging and concurrent execution."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # A table has at most about 220 partitions, too few to justify a distributed listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Codec for text-heavy tables, which it compresses much better than the Parquet default.
TEXT_CODEC = "zstd"


def build_session(
    name: str = "zonepress", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="zonepress-")
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint in the shared folder, so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_measuring(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint`, but also collect SQL aggregates as observed metrics, avoiding a separate job.

    The metrics are read from the executed plan. An ``Observation`` would block on a listener event, which a busy
    cluster may drop.
    """
    observed = rows.observe(
        "measured", *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    checkpointed = checkpoint(observed)
    return checkpointed, json.loads(
        observed._jdf.queryExecution().observedMetrics().apply("measured").json()
    )


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Like :func:`checkpoint`, but materialize to Parquet so Spark has accurate size statistics for join planning.

    A checkpoint inherits the size estimate of its plan. An iterative self-join squares that estimate on every
    iteration, until it has so many digits that planning stalls. Unbounded loops therefore use staging instead.
    """
    path = new_staging_path(rows.sparkSession, "stage")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ensure_parallelism(rows: DataFrame, batch_df: DataFrame | None = None) -> DataFrame:
    """Repartition to at least one partition per core before expensive per-row work.

    Input that already has enough partitions is returned unchanged, so large inputs are not shuffled. For a stream,
    the partition count is taken from ``batch_df``, a batch scan of the same files.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if (rows if batch_df is None else batch_df).rdd.getNumPartitions() < cores
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
