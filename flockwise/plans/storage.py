"""Storage helpers: caching for iterative loops, a shared directory for temporary data, the warehouse for results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MIN_TASK_BYTES = 4 << 20

# Cleanup callback for each checkpoint written by this process. Only these DataFrames can be released.
_CLEANUP_CALLBACKS: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)
_MATERIALIZED_IN_SCOPE: ContextVar[list[DataFrame]] = ContextVar("made_in_block")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for temporary data, which is accessible to all executors and survives executor loss.

    Uses ``spark.checkpoint.dir``, falling back to a directory in the warehouse if that is not set.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    folder = folder or f"{_get_warehouse_dir(spark)}/flockwise-work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for temporary data under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory and delete it when the context exits."""
    fs, path = hadoop_path(spark, folder := new_scratch_path(spark, purpose))
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def new_result_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique result path in the warehouse, where it is safe from temporary data cleanup."""
    return f"{_get_warehouse_dir(spark)}/flockwise-results/{purpose}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so later reads are consistent and survive executor loss.

    The files are deleted when the result is passed to :func:`release`, or otherwise on application exit.
    """
    spark = rows.sparkSession
    shared_folder(spark)
    df = rows.checkpoint()
    folder = df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    # Coalesce small files into fewer tasks, as a regular table scan would.
    fs, path = hadoop_path(spark, folder)
    summary = fs.getContentSummary(path)
    n_tasks = max(
        spark.sparkContext.defaultParallelism, summary.getLength() // _MIN_TASK_BYTES
    )
    return _register_cleanup(
        df.coalesce(n_tasks) if summary.getFileCount() > 2 * n_tasks else df, folder
    )


def materialize_parquet(
    rows: DataFrame, *partition_by: str, **options: str
) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so later reads benefit from column and partition pruning."""
    folder = new_scratch_path(rows.sparkSession, "columns")
    rows.write.partitionBy(*partition_by).options(**options).parquet(folder)
    return _register_cleanup(
        rows.sparkSession.read.schema(rows.schema).parquet(folder), folder
    )


def is_materialized(df: DataFrame) -> bool:
    """Return whether this exact DataFrame object came from :func:`materialize` and has not been released."""
    return df in _CLEANUP_CALLBACKS


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if cleanup := _CLEANUP_CALLBACKS.pop(df, None):
            cleanup()


@contextmanager
def working_data() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release every DataFrame materialized within the context on exit.

    Yields a function that excludes a DataFrame from this cleanup, for results that must outlive the context.
    """
    current_scope = []
    outer_scope = _MATERIALIZED_IN_SCOPE.get([])

    def retain(df: DataFrame) -> DataFrame:
        current_scope.remove(df)
        outer_scope.append(df)
        return df

    token = _MATERIALIZED_IN_SCOPE.set(current_scope)
    try:
        yield retain
    finally:
        _MATERIALIZED_IN_SCOPE.reset(token)
        release(*current_scope)


@contextmanager
def cached(rows: DataFrame, *columns: str) -> Iterator[DataFrame]:
    """Cache ``rows``, or only the given column expressions, for the duration of the context.

    If the caller has already cached the data, that cache is reused and is not unpersisted.
    """
    df = rows.selectExpr(*columns) if columns else rows
    if rows.storageLevel != StorageLevel.NONE or df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _register_cleanup(df: DataFrame, data_dir: str) -> DataFrame:
    fs, path = hadoop_path(df.sparkSession, data_dir)
    fs.deleteOnExit(path)
    _CLEANUP_CALLBACKS[df] = lambda: fs.delete(path, True) and fs.cancelDeleteOnExit(
        path
    )
    _MATERIALIZED_IN_SCOPE.get([]).append(df)
    return df


def _get_warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
