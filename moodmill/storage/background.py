"""Asynchronous writes that save one batch's results while training on the next."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def background_writer(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield `submit(write, *args)`, which runs writes in order on a background thread.

    A write starts only after the previous one succeeds, so the stored state always matches some
    earlier batch. Write errors are raised by the next `submit` call or on exiting the context.
    """
    with ThreadPoolExecutor(max_workers=1) as executor:
        pending = executor.submit(lambda: None)

        def submit(write: Callable[..., object], *args: object) -> None:
            nonlocal pending
            pending.result()
            pending = executor.submit(inheritable_thread_target(spark)(write), *args)

        yield submit
        pending.result()
