"""Shared scratch storage and helpers for materializing and caching intermediate results.

Scratch data is written under ``spark.checkpoint.dir``, which is accessible to all executors, so it
survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.session import is_local, setting

# Maximum on-disk size of a broadcast table. Parquet is compressed, so the in-memory size is a few times larger.
BROADCAST_FILE_BYTES = 8 * 1024 * 1024

Store = Callable[[DataFrame], DataFrame]


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. Works on any file system Spark can read."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising ``OSError`` if ``target`` already exists or the rename fails."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        source_path, resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {source} to {target}.")


def get_table_size_bytes(table: DataFrame) -> int:
    """Return a materialized table's on-disk size, using the statistics from Spark's file listing."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/millrace-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table to avoid recomputation in plans that read them more than once.

    Spark knows the resulting table's size and only broadcasts it if it is below the session's threshold.
    A DataFrame that is already a plain table scan is returned unchanged.
    """
    if rows._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation":
        return rows
    return _stored(rows, create_scratch_dir(rows.sparkSession))


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose scratch tables are deleted when the context exits.

    Shuffle files are also cleaned up after each write, so a long job only needs disk space for its largest step.
    """
    scratch_dir = create_scratch_dir(spark)
    try:
        with setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ):
            yield lambda rows: _stored(rows, scratch_dir)
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table's on-disk size is at most ``BROADCAST_FILE_BYTES``."""
    return get_table_size_bytes(table) <= BROADCAST_FILE_BYTES


def hint_build_side(table: DataFrame) -> DataFrame:
    """Mark a materialized table as the build side of a hash join to avoid sorting the other side.

    Uses a broadcast join if ``is_broadcastable`` is true, and a shuffle hash join otherwise.
    """
    return F.broadcast(table) if is_broadcastable(table) else table.hint("shuffle_hash")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
