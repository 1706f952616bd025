"""Materialize intermediate results to shared storage so they survive executor loss."""

import posixpath
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_checkpoints: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_tables: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wagelens-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_application_dir(spark: SparkSession) -> str:
    """Return the root directory of this application's intermediate tables. Its owner must clean it up."""
    return posixpath.join(
        get_checkpoint_dir(spark), f"wagelens-{spark.sparkContext.applicationId}"
    )


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``get_application_dir``."""
    return posixpath.join(get_application_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a reliable checkpoint so that a DataFrame read repeatedly is computed only once."""
    if rows not in _checkpoints and rows not in _tables:
        get_checkpoint_dir(rows.sparkSession)
        rows = rows.checkpoint()
        _checkpoints.add(rows)
    return rows


def materialize_as_table(
    rows: DataFrame, row_group_limit: int | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet. Prefer this to ``materialize`` for wide rows and iterative joins.

    Parquet provides compression, column pruning and accurate size statistics. A checkpoint
    inherits its plan's size estimate, which every join multiplies until query planning stalls.

    Spark reads thousands of rows per batch, but a batch never spans row groups. For very large rows,
    ``row_group_limit`` (rows per row group) therefore bounds both writer and reader memory.
    """
    if rows not in _tables:
        spark = rows.sparkSession
        path = new_scratch_dir(spark, "state")
        write_options = (
            {"parquet.block.row.count.limit": row_group_limit}
            if row_group_limit
            else {}
        )
        rows.write.options(**write_options).parquet(path, compression="zstd")
        rows = spark.read.schema(rows.schema).parquet(path)
        _tables.add(rows)
    return rows


def materialize_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Run ``materialize_as_table`` with immediate cleanup of upstream shuffle files.

    Otherwise the files stay on executor disks until the next garbage collection, and a
    multi-phase job needs disk space for all of its shuffles at once.
    """
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize_as_table(rows)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session config value. If contexts overlap, only the one that changed it restores it."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)
