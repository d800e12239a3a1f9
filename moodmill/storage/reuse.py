"""Caching and checkpointing helpers for reusing a DataFrame without recomputing it."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from moodmill.storage.folders import get_shared_folder


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of a `with` block; lost partitions are recomputed.

    Results needed after the block should be checkpointed inside it.
    """
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory, so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()
