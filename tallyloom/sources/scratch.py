"""Intermediate tables, materialized in the cluster's shared folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import LedgerError
from tallyloom.sources.files import FreshFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_FOLDER_SETTING = "spark.tallyloom.outputDir"

_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 4
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[FreshFolder] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temp folder."""
    context = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_path:
        return configured_path
    if not context.master.startswith("local"):
        raise LedgerError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
    return context.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for output that has no explicit destination.

    The path is under the output folder (by default Spark's warehouse folder), so it survives
    scratch cleanup.
    """
    parent = spark.conf.get(
        OUTPUT_FOLDER_SETTING, spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{parent.rstrip('/')}/tallyloom-{label}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> FreshFolder:
    """Return a new subfolder of the shared folder, cleaned up by the enclosing `scratch_scope`."""
    folder = FreshFolder(spark, get_shared_folder(spark), "tallyloom-step")
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    return folder


def materialize(
    rows: DataFrame, partition_by: str | None = None, **options: object
) -> DataFrame:
    """Compute `rows` once by writing them to a scratch Parquet table and reading it back.

    Like a checkpoint, this truncates lineage. It also enables column pruning on later reads and
    gives Spark the table's actual size for choosing a join strategy. To read a few flagged rows
    without a full scan, set `partition_by` to the flag column. `options` are passed to the
    Parquet writer.
    """
    path = new_scratch_folder(rows.sparkSession).path
    writer = rows.write.options(**options)
    if partition_by:
        with _concurrent_writers_enabled(rows.sparkSession):
            writer.partitionBy(partition_by).parquet(path)
    else:
        writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate tables it created."""
    path = new_scratch_folder(spark).path
    with scratch_scope():
        (df := build_df()).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the intermediate tables created inside the block and delete them on exit."""
    scope_folders: list[FreshFolder] = []
    token = _scope.set(scope_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.discard()


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, let Spark delete a query's shuffle files as soon as the query ends."""
    return _temporary_default_setting(spark, _SHUFFLE_CLEANUP_SETTING, True)


def _concurrent_writers_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task write several partitions concurrently, avoiding a sort by partition column."""
    return _temporary_default_setting(
        spark, _CONCURRENT_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS
    )


@contextmanager
def _temporary_default_setting(
    spark: SparkSession, setting: str, value: int | bool
) -> Iterator[None]:
    """Apply a Spark setting for the duration of the block, unless the session already sets it."""
    if is_unset := spark.conf.get(setting, None) is None:
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(setting)
