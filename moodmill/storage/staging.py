"""Staging tables, written to the shared directory so they survive executor loss."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from moodmill.storage.folders import new_scratch_path, size_in_bytes, temporary_folder

# A row can be megabytes. Parquet row groups and Arrow batches are loaded whole, so keep both small.
CHUNK_BYTES = 8 * 2**20
PARQUET_OPTIONS = {
    "parquet.block.size": CHUNK_BYTES,
    "parquet.page.size.row.check.min": 1,
}

# Spark's estimated cost of opening a file (the default of `spark.sql.files.openCostInBytes`).
SINGLE_PARTITION_BYTES = 4 * 2**20

# Applied while a table is written and opened. Its shuffle files are not needed after the write, and
# the session's cache would otherwise retain its file listing long after the files are deleted.
STEP_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
}

# Steps may run in multiple threads, so they are reference-counted per session: the first to start
# applies the settings and the last to finish restores them.
_lock = threading.Lock()
_running_steps: dict[SparkSession, tuple[int, dict[str, str]]] = {}


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` to the session for the duration of a `with` block."""
    original_conf = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def _apply_step_settings(spark: SparkSession) -> Iterator[None]:
    def update_ref_count(delta: int) -> None:
        with _lock:
            current_conf = {name: spark.conf.get(name) for name in STEP_SETTINGS}
            n_steps, original_conf = _running_steps.pop(spark, (0, current_conf))
            if n_steps + delta:
                _running_steps[spark] = n_steps + delta, original_conf
            for name, value in (
                STEP_SETTINGS if n_steps + delta else original_conf
            ).items():
                spark.conf.set(name, value)

    update_ref_count(+1)
    try:
        yield
    finally:
        update_ref_count(-1)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    with _apply_step_settings(df.sparkSession):
        df.write.options(**PARQUET_OPTIONS).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as a table that is retained for later reads."""
    return _materialize(df, new_scratch_path(df.sparkSession, purpose))


class Workspace:
    """Manages the staging tables for one run of an operator.

    A table smaller than `tiny_bytes` is coalesced to one partition, so grouping needs no shuffle.
    Otherwise, each step on a few rows can cost a task and a file per shuffle partition, all tracked
    by the session. A step that multiplies the row count must repartition.
    """

    def __init__(self, folder: str, tiny_bytes: int = 0) -> None:
        self._folder = folder
        self._tiny_bytes = tiny_bytes
        self._steps = count(1)

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        """Materialize `df` as a table that exists for the lifetime of the workspace."""
        path = f"{self._folder}/{next(self._steps)}-{purpose}"
        staged_df = _materialize(df, path)
        is_tiny = (
            self._tiny_bytes and size_in_bytes(df.sparkSession, path) < self._tiny_bytes
        )
        return staged_df.coalesce(1) if is_tiny else staged_df


@contextmanager
def workspace(
    spark: SparkSession, purpose: str, tiny_bytes: int = 0
) -> Iterator[Workspace]:
    """Create a workspace whose tables are deleted when the `with` block exits."""
    with temporary_folder(spark, purpose) as folder:
        yield Workspace(folder, tiny_bytes)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
