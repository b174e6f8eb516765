"""Staging storage for intermediate results that must survive executor loss."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tenderlake.sources.files import resolve_hadoop_path

StageFn = Callable[[DataFrame], DataFrame]

# Spark sends Arrow batches of up to 64 MB, and both the JVM and Python hold several copies of each.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}

# Sorting this many full notice rows takes about 100 MB of memory per task.
ROWS_PER_PIECE = 100_000

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    # In local mode, fall back to the application's temp directory, which Spark deletes on shutdown.
    return SparkFiles.getRootDirectory()


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under `spark.checkpoint.dir`."""
    return f"{_get_shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `set_defaults` within a `with` block and unset the applied keys on exit."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _write_and_read(rows: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Round-trip rows through Parquet, letting Spark free the shuffle files no longer needed."""
    spark = rows.sparkSession
    with session_defaults(spark, _FREE_SHUFFLE_FILES | SMALL_ARROW_BATCHES):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to shared storage and read them back.

    This computes them once, truncates their lineage, and gives later joins accurate size estimates.
    The directory is kept until the application exits, so the returned DataFrame stays readable.
    """
    path = make_temp_path(rows.sparkSession, "intermediate")
    materialized_df = _write_and_read(rows, path)
    fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def staged(rows: DataFrame, **writer_options: str | int) -> Iterator[DataFrame]:
    """Like `materialize`, but scoped to a `with` block. The directory is deleted on exit."""
    path = make_temp_path(rows.sparkSession, "staged")
    try:
        yield _write_and_read(rows, path, **writer_options)
    finally:
        fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
        fs.delete(hadoop_path, True)


def staged_in_small_files(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Stage wide rows in small files, since a row group cannot be split across tasks."""
    return staged(rows, maxRecordsPerFile=ROWS_PER_PIECE, compression="zstd")


@contextmanager
def staging() -> Iterator[StageFn]:
    """Yield a function that stages DataFrames. All staged data is deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))
