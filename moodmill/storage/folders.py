"""Directory operations and session scratch space on any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's readers skip names that start with an underscore.
STAGING_PREFIX = "_staging-"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and authority, as Spark would resolve it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


class NewFolder:
    """A uniquely named directory owned by this run. Only such directories may be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self._path = f"{parent}/{prefix}{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def rename(self, path: str) -> None:
        file_system, target = _resolve_hadoop_path(self._spark, path)
        source = _resolve_hadoop_path(self._spark, self._path)[1]
        if file_system.exists(target) or not file_system.rename(source, target):
            raise OSError(f"could not publish {self._path} as {path}")
        self._path = path

    def discard(self, part: str = "") -> None:
        """Recursively delete the directory, or only the subpath `part` if given."""
        file_system, hadoop_path = _resolve_hadoop_path(
            self._spark, f"{self._path}/{part}"
        )
        file_system.delete(hadoop_path, True)


def publish_atomically(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> NewFolder:
    """Call `write` on a hidden staging directory, then atomically rename it to `folder/name`."""
    staging_dir = NewFolder(spark, folder, STAGING_PREFIX)
    write(staging_dir.path)
    staging_dir.rename(f"{folder}/{name}")
    return staging_dir


def publish(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> str:
    """Call `publish_atomically` unless `folder/name` already exists, and return that path.

    This is idempotent: a job that retries a step after a crash neither duplicates nor
    overwrites its output.
    """
    path = f"{folder}/{name}"
    if not exists(spark, path):
        publish_atomically(spark, folder, name, write)
    return path


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="moodmill-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it if necessary.

    It is located under `spark.checkpoint.dir`. That setting is required unless the session runs
    in local mode or already has a checkpoint directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(qualify_path(spark, configured_dir)):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(_get_local_temp_dir().name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch directory path and delete the directory on exit."""
    temp_dir = NewFolder(spark, get_shared_folder(spark), f"{purpose}-")
    try:
        yield temp_dir.path
    finally:
        temp_dir.discard()
