"""Start and stop streaming queries that write to incrementally loaded tables."""

import math
import queue
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager, suppress
from itertools import accumulate

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.operators.joins import broadcast_if_small
from moodmill.sources.feeds import Feed
from moodmill.storage.tables import MergedTable, get_latest_per_key, create_small_table

LIVE_INTERVAL = "1 second"

# Takes a micro-batch and a load ID that is stable across replays of that micro-batch.
MicroBatchHandler = Callable[[DataFrame, str], object]


class Deadline:
    """An optional time limit for a job."""

    def __init__(self, seconds: float | None) -> None:
        self._at = math.inf if seconds is None else time.monotonic() + seconds

    @property
    def has_passed(self) -> bool:
        return time.monotonic() >= self._at

    def wait_for(self, query: StreamingQuery) -> bool:
        """Wait for `query` and return whether it terminated in time. Raises if the query failed."""
        remaining = self._at - time.monotonic()
        if remaining == math.inf:
            query.awaitTermination()
            return True
        return query.awaitTermination(max(remaining, 0.001))

    def next_of[T](self, items: queue.SimpleQueue[T]) -> T | None:
        """Return the next item from the queue, or None if the deadline passes first."""
        remaining = self._at - time.monotonic()
        if remaining > 0:
            with suppress(queue.Empty):
                return items.get(timeout=None if remaining == math.inf else remaining)
        return None


def state_folder(output_dir: str) -> str:
    """Return a job's state directory: inside its output, named so that readers ignore it."""
    return f"{output_dir}/_state"


def checkpoint_folder(state_dir: str, feed: Feed) -> str:
    """Return the checkpoint directory that stores a job's offsets for `feed`."""
    return f"{state_dir}/offsets/{uuid.uuid5(uuid.NAMESPACE_URL, feed.identity).hex}"


@contextmanager
def running(
    stream: DataFrame, handle: MicroBatchHandler, checkpoint: str, live: bool
) -> Iterator[StreamingQuery]:
    """Call `handle` on each micro-batch of `stream` until the input ends or the context exits."""
    query_id: Future[str] = Future()
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, epoch: handle(batch_df, f"{query_id.result()}-{epoch}")
        )
        .option("checkpointLocation", checkpoint)
        .trigger(
            **({"processingTime": LIVE_INTERVAL} if live else {"availableNow": True})
        )
        .start()
    )
    query_id.set_result(query.id)
    try:
        yield query
    finally:
        query.stop()


def run_stream(
    stream: DataFrame,
    handle: MicroBatchHandler,
    checkpoint: str,
    live: bool,
    time_limit: float | None,
) -> None:
    """Call `handle` on each micro-batch of `stream` until the input ends or `time_limit` passes."""
    deadline = Deadline(time_limit)
    with running(stream, handle, checkpoint, live) as query:
        deadline.wait_for(query)


def iter_idle_times(
    feed: Feed, handle: MicroBatchHandler, checkpoint: str, deadline: Deadline
) -> Iterator[float]:
    """Call `handle` on each micro-batch of `feed` and yield the idle seconds after each trigger.

    Yields 0 after a micro-batch and infinity at the end of the input. The next micro-batch blocks
    until the caller advances the iterator, unless the feed is not resumable, in which case
    blocking would let its input accumulate in memory.
    """
    idle_times: queue.SimpleQueue[float] = queue.SimpleQueue()
    batch_permits, has_stopped = threading.Semaphore(0), threading.Event()
    last_batch_time = time.monotonic()

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        nonlocal last_batch_time
        handle(batch_df, load_id)
        last_batch_time = time.monotonic()
        idle_times.put(0)
        if feed.is_resumable and not has_stopped.is_set():
            batch_permits.acquire()

    def monitor_query(query: StreamingQuery) -> None:
        with suppress(StreamingQueryException):
            while feed.live and query.isActive:
                query.processAllAvailable()
                if query.isActive:
                    idle_times.put(time.monotonic() - last_batch_time)
            query.awaitTermination()
        idle_times.put(math.inf)

    with running(feed.lines, process_batch, checkpoint, feed.live) as query:
        threading.Thread(target=monitor_query, args=[query], daemon=True).start()
        try:
            while (idle_seconds := deadline.next_of(idle_times)) not in (
                None,
                math.inf,
            ):
                yield idle_seconds
                if not idle_seconds:
                    batch_permits.release()
        finally:
            has_stopped.set()
            batch_permits.release()
        if idle_seconds:
            # Propagate the exception if the query failed.
            query.awaitTermination()
            if not feed.live:
                yield idle_seconds


def maintain_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    live: bool,
    time_limit: float | None,
) -> DataFrame:
    """Upsert a streaming aggregation into a table in `folder` and return its final contents."""
    table = MergedTable(
        aggregate_df.sparkSession, f"{folder}/table", aggregate_df.schema
    )

    def upsert(updates_df: DataFrame, load_id: str) -> None:
        def apply_updates(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.withColumn("is_update", F.lit(False)).unionByName(
                updates_df.withColumn("is_update", F.lit(True))
            )
            return get_latest_per_key(combined_df, keys, ["is_update"]).drop(
                "is_update"
            )

        if not table.merge(load_id, apply_updates):
            # Spark commits the aggregation state only if the replayed micro-batch is evaluated.
            updates_df.count()

    run_stream(aggregate_df, upsert, f"{folder}/state", live, time_limit)
    return table.read()


def with_line_ids(lines_df: DataFrame, last_id: int) -> DataFrame:
    """Assign consecutive IDs after `last_id` to a micro-batch's lines, in arrival order.

    Lines are ordered by input segment (the `stretch` column, defaulting to the source partition
    ID), then by read order. A micro-batch is partitioned the same way on every evaluation.
    """
    if "stretch" not in lines_df.columns:
        lines_df = lines_df.withColumn("stretch", F.spark_partition_id())
    indexed_df = lines_df.withColumns(
        {"key": F.xxhash64("stretch"), "place": F.monotonically_increasing_id()}
    )
    segment_stats_df = indexed_df.groupBy("stretch", "key").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    segments = segment_stats_df.orderBy("stretch").collect()
    first_ids = accumulate((segment.n for segment in segments), initial=last_id + 1)
    offsets = [(s.key, first_id - s.first) for s, first_id in zip(segments, first_ids)]
    offsets_df = create_small_table(
        lines_df.sparkSession, offsets, "key long, shift long"
    )
    return indexed_df.join(
        broadcast_if_small(offsets_df, len(offsets)), "key"
    ).selectExpr("shift + place AS line_id", *lines_df.drop("stretch").columns)
