"""Spark session utilities: configuration, shared scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

VALUES_PER_PUSHED_LIST = 200

JOB_SETTINGS = {
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with repeated keys compress well, so partition size in bytes understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Use a shuffled hash join to avoid sorting when every partition of one side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Cap Arrow batches, or 10,000 long strings go to Python at once in memory Spark does not track.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # By default, IN filters with more than ten values skip Parquet pages only by min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(VALUES_PER_PUSHED_LIST),
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The next three only speed up query planning, which otherwise takes seconds for wide reports.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_folders: dict[tuple[str, str | None], str] = {}
_scratch_lock = threading.Lock()


def get_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs, although they can run on any session.

    ``master`` can be omitted when ``spark-submit`` supplies it.
    """
    builder = SparkSession.builder.appName("tallymill")
    builder = builder.config(map={**SESSION_SETTINGS, **(config or {})})
    return apply_job_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Apply the Spark settings that the jobs rely on, without overriding any already set."""
    for name, value in JOB_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session and apply config overrides, leaving the original unchanged."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in overrides.items():
        session.conf.set(name, value)
    return session


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec or zstd, which unlike Spark's default compresses hex ids."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location with any URI scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that all executors can access until the application exits.

    The path is in a per-application directory under ``spark.checkpoint.dir``. That setting is
    optional only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    cache_key = (sc.applicationId, checkpoint_dir)
    with _scratch_lock:
        if cache_key not in _scratch_folders:
            _scratch_folders[cache_key] = _make_scratch_folder(spark, checkpoint_dir)
    return f"{_scratch_folders[cache_key]}/{label}-{uuid.uuid4().hex[:12]}"


def _make_scratch_folder(spark: SparkSession, checkpoint_dir: str | None) -> str:
    if checkpoint_dir:
        scratch_dir = f"{checkpoint_dir.rstrip('/')}/tallymill-{uuid.uuid4().hex}"
    elif spark.sparkContext.master.startswith("local"):
        scratch_dir = "file://" + tempfile.mkdtemp(prefix="tallymill-")
    else:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    file_system, path = hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back.

    Unlike a cache, the copy survives executor loss. It also truncates the lineage and gives the
    optimizer accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, label: str, condition: str
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, expr(f"count_if({condition}) AS matches")), label
    )
    return materialized_df, observation.get["matches"]


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently, so that stragglers do not leave executors idle.

    Every action runs to completion even if another fails. Failures are then raised together as an
    ``ExceptionGroup``.
    """
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = {
            name: pool.submit(inherit_context(action))
            for name, action in actions.items()
        }
    errors = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    if errors:
        raise ExceptionGroup(f"failed: {', '.join(errors)}", list(errors.values()))
    return {name: future.result() for name, future in futures.items()}
