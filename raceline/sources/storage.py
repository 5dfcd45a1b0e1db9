"""Helpers for managing directories and writing tables on the cluster file system.

Intermediate tables are written to the shared directory set by `spark.checkpoint.dir`, so they survive executor loss.
"""

import contextlib
import functools
import tempfile
import threading
import uuid
from collections.abc import Iterator

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_FILE_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_RUN_DIR_NAME = f"raceline-{uuid.uuid4().hex}"
_SETUP_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. `spark.checkpoint.dir` is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
                )
            # MLlib truncates lineage between iterations only if the SparkContext has a checkpoint directory.
            sc.setCheckpointDir(configured_dir or _get_local_temp_dir().name)
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this run's subdirectory of the shared directory."""
    return f"{get_shared_dir(spark)}/{_RUN_DIR_NAME}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory path for intermediate tables, and delete the directory on exit."""
    temp_dir = new_temp_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new temporary path."""
    return str(output_dir).rstrip("/") if output_dir else new_temp_path(spark, "output")


def cleanup_run_dir(spark: SparkSession) -> None:
    """Delete all paths this process got from `new_temp_path`. This invalidates DataFrames that read from them."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{get_shared_dir(spark)}/{_RUN_DIR_NAME}"
    )
    fs.delete(hadoop_path, True)


def create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that emits the `_SUCCESS` marker checked by `is_committed`, regardless of cluster defaults."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def create_partition_overwrite_writer(
    rows: DataFrame, *columns: str
) -> DataFrameWriter:
    """Create a writer that partitions by `columns` and overwrites only the partitions present in `rows`.

    The rebalance hint coalesces a small partition into one file and splits a large one across multiple tasks.
    """
    rebalanced_df = rows.hint("rebalance", *columns)
    return (
        create_writer(rebalanced_df)
        .partitionBy(*columns)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    create_writer(rows).mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_partitioned(
    rows: DataFrame, path: str, partition_column: str, cardinality: int
) -> DataFrame:
    """Like `store`, but partitioned by a low-cardinality column with `cardinality` distinct values.

    Each task keeps one file writer open per value, avoiding Spark's default sort by partition column and its spill.
    """
    conf = rows.sparkSession.conf
    previous_limit = conf.get(MAX_FILE_WRITERS_CONFIG_KEY)
    # Spark falls back to sorting as soon as the limit is reached.
    conf.set(
        MAX_FILE_WRITERS_CONFIG_KEY, str(max(int(previous_limit), cardinality + 1))
    )
    try:
        create_writer(rows).mode("overwrite").partitionBy(partition_column).parquet(
            path
        )
    finally:
        conf.set(MAX_FILE_WRITERS_CONFIG_KEY, previous_limit)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to the shared directory to truncate its lineage and give the planner size statistics."""
    return store(rows, new_temp_path(rows.sparkSession, purpose))


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame and unpersist it on exit. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextlib.contextmanager
def cached_blocks(blocks: RDD) -> Iterator[RDD]:
    """Like `cached`, but for an RDD of array blocks, persisted eagerly in the format that Python workers read."""
    try:
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
        yield blocks
    finally:
        blocks.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return True if `path` is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return True if the directory contains the `_SUCCESS` marker of a committed write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_committed_subdirs(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of committed immediate subdirectories, or an empty list if `directory` is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name for name in names if is_committed(spark, f"{directory}/{name}")]


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="raceline-", ignore_cleanup_errors=True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
