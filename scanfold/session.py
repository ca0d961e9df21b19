"""Spark session configuration, size estimates, and shared scratch storage for intermediate tables."""

from __future__ import annotations

import contextlib
import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from scanfold.sources import storage

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state holds every job and log ID, which is too much to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs with many steps overflow the default codegen cache of 100 classes, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, sessions don't need isolated class loaders and Python workers don't need network sockets.
_LOCAL_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    # Without Hadoop's native library, the default manager spawns several processes per file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*])?")
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 8 * 1024
_NARROW_ROW_BYTES = 64

_scoped_scratch_tables: ContextVar[list[str]] = ContextVar("made_in_block")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, none of which affect results."""
    defaults = RECOMMENDED_SETTINGS | (
        _LOCAL_SETTINGS if _LOCAL_MASTER_PATTERN.fullmatch(master or "") else {}
    )
    builder = SparkSession.builder.appName("scanfold").config(
        map=defaults | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate that Spark uses to plan joins, as shown by ``explain("cost")``. Triggers no job."""
    if rows.isStreaming:
        return sys.maxsize
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_task_count(rows: DataFrame) -> int:
    """Choose a task count for rows that are small but expensive to process, such as file paths to read.

    Uses at least one task per core, and one per shuffle partition unless each would get only a few rows.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        cores
        if partitions <= cores
        else max(
            cores, min(partitions, estimate_size_bytes(rows) // _SMALL_BATCH_BYTES)
        )
    )


def estimate_rows_per_task(spark: SparkSession) -> int:
    """Estimate how many narrow rows fit in a shuffle partition of the session's advisory size."""
    return (
        _get_bytes_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
        // _NARROW_ROW_BYTES
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``, so that a join won't shuffle."""
    return estimate_size_bytes(rows) <= _get_bytes_setting(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition expensive-to-process rows by ``key`` if the input is so small that most cores would be idle.

    Larger inputs are returned unchanged, since their scan already has enough tasks.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    min_split_bytes = _get_bytes_setting(spark, "spark.sql.files.openCostInBytes")
    if estimate_size_bytes(rows) > cores / 2 * min_split_bytes:
        return rows
    return rows.repartition(cores, key)


@contextlib.contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batches sent to Python to a few megabytes for jobs run within this context.

    Each Python step of each task has a worker holding a copy of the batch, and workers retain their peak memory.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_KEY)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous_limit)


def require_shared_location(spark: SparkSession, location: str) -> str:
    """Return ``location``, or raise if it has no scheme on a cluster whose default file system isn't ``file:``.

    Paths without a scheme are treated as mounted, which on such a cluster would write to the executors' local disks.
    """
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if not (
        _is_local(spark) or urlparse(location).scheme or default_fs.startswith("file:")
    ):
        raise ValueError(
            f"give {location} a scheme: {default_fs} for the cluster's storage, or file: for a shared mount"
        )
    return location


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder, below ``spark.checkpoint.dir``, that every executor can reach.

    All scratch folders of one application share a parent, so they can be expired together.
    """
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss, so side effects and sampling are never repeated.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "stage")
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
    _scoped_scratch_tables.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextlib.contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete the scratch tables that ``materialize`` created within this context.

    They hold patient data and shouldn't outlive their job. DataFrames that read them are invalid afterwards.
    """
    scratch_folders: list[str] = []
    token = _scoped_scratch_tables.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for fs, folder in map(storage.locate, scratch_folders):
            fs.delete_dir(folder)


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate scratch tables it created."""
    with temporary_stages():
        result = materialize(build_df())
        result_folder = _scoped_scratch_tables.get().pop()
    _scoped_scratch_tables.get([]).append(result_folder)
    return result


def _is_local(spark: SparkSession) -> bool:
    return _LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master) is not None


def _get_bytes_setting(spark: SparkSession, name: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _get_application_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subfolder as a fully qualified URI."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and urlparse(configured_dir).path.strip("./") in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="scanfold-"))
    return sc.getCheckpointDir()
