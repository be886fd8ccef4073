"""Spark session configuration, and helpers for storing intermediate results in a shared folder."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SCAN_TASKS = "spark.sql.files.minPartitionNum"
SHUFFLE_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
READ_BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"

# This much Parquet holds about a million fact rows, which need up to 300 MB of memory to sort or group.
FACT_BYTES_PER_TASK = 4 * 2**20
# Cap the task count to avoid tiny shuffle blocks. Past the cap, tasks get larger and spill to disk as needed.
_MOST_TASKS = 20_000

# Settings that only take effect when a session starts.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let a job's steps and micro-batches reuse generated code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

SESSION_DEFAULTS = {
    # A full API page is over 1 MB, so Spark's default batch of 4,096 rows would not fit in task memory.
    READ_BATCH_ROWS: "128",
    # The streaming queries never evict keys, so their state must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Facts compress to a few bytes per row. At single-machine data volumes, Spark's default thresholds would assign
# millions of rows to one task and leave the other cores idle.
SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
}


def build_session(
    app_name: str = "gridtally", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resource settings come from ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_DEFAULTS | (settings or {}))
        .getOrCreate()
    )
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply defaults for any settings not already set on the session. None of them affects query results."""
    defaults = SESSION_DEFAULTS | (
        SINGLE_MACHINE_DEFAULTS if _is_local_mode(spark) else {}
    )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def tune_partitions_for_scan(scan: DataFrame) -> DataFrame:
    """Scale the session's scan and shuffle partition counts to a fact ``scan`` and return it. No data is read.

    Spark sizes partitions by compressed bytes, but facts are about 50 times larger in memory. Partition counts
    are only ever increased, and adaptive query execution coalesces shuffle partitions that turn out small.
    """
    spark = scan.sparkSession
    num_partitions = min(
        math.ceil(estimated_bytes(scan) / FACT_BYTES_PER_TASK), _MOST_TASKS
    )
    defaults = {
        SCAN_TASKS: spark.sparkContext.defaultParallelism,
        SHUFFLE_TASKS: spark.conf.get(SHUFFLE_PARTITIONS),
    }
    for key, default in defaults.items():
        if num_partitions > int(spark.conf.get(key, None) or default):
            spark.conf.set(key, num_partitions)
            spark.conf.set(
                SHUFFLE_TASK_SIZE, spark.conf.get(SHUFFLE_TASK_SIZE, None) or "16m"
            )
    return scan


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, which ``tune_partitions_for_scan`` increases with input size."""
    return int(
        spark.conf.get(SHUFFLE_TASKS, None) or spark.conf.get(SHUFFLE_PARTITIONS)
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` (total file size for a plain scan). No data is read."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return stream startup settings: in local mode, one state store per core unless shuffle partitions are set."""
    if _is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
    return {}


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def reading_facts(spark: SparkSession) -> Iterator[None]:
    """Read Parquet in full batches during a block that reads no pages, unless the session has its own batch size."""
    is_sized_for_pages = (
        spark.conf.get(READ_BATCH_ROWS, None) == SESSION_DEFAULTS[READ_BATCH_ROWS]
    )
    with overridden(spark, {READ_BATCH_ROWS: "4096"} if is_sized_for_pages else {}):
        yield


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="gridtally-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/gridtally-{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet in a new work folder. Unlike ``checkpoint``, this compresses it."""
    spark = rows.sparkSession
    folder = new_work_folder(spark, purpose)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for repeated reads and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
