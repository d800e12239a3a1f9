"""Shuffle large numbers of small records as a few compressed rows.

One Spark row per token takes several times the space of the source text. Instead, the records a
task sends to a shard are serialised into a single (`shard`, `packet`) row, which Spark partitions,
sorts and stores as usual. Records are NumPy structured arrays.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.words import find_run_starts

PACKET_SCHEMA = "shard long, packet binary"

# Target number of records a task deserialises at a time, regardless of shard size.
PORTION_RECORDS = 400_000

ShardHandler = Callable[[int, list[bytes], Iterator[bytes]], Iterable[pa.RecordBatch]]


def serialize_records(records: np.ndarray) -> bytes:
    """Compress records, byte-shuffling them first so that zero high-order bytes compress well."""
    planes = records.view(np.uint8).reshape(len(records), records.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def deserialize_records(packet: bytes, layout: np.dtype) -> np.ndarray:
    raw = zstandard.decompress(packet) if packet else b""
    planes = np.frombuffer(raw, np.uint8).reshape(
        layout.itemsize, len(raw) // layout.itemsize
    )
    return planes.T.flatten().view(layout)


def build_records(layout: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array as long as the first of `fields`, zero-filling omitted fields."""
    records = np.zeros(len(next(iter(fields.values()))), layout)
    for name, values in fields.items():
        records[name] = values
    return records


def partition_records(records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Serialise records into one row per non-empty shard, preserving order within each shard."""
    order = np.argsort(shards, kind="stable")
    starts = find_run_starts(shards[order])
    packets = [
        serialize_records(part) for part in np.split(records.take(order), starts)[1:]
    ]
    columns = pa.array(shards[order[starts]], pa.int64()), pa.array(
        packets, pa.binary()
    )
    return pa.record_batch(list(columns), ["shard", "packet"])


def iter_record_chunks(
    packets: Iterable[bytes], layout: np.dtype
) -> Iterator[np.ndarray]:
    """Deserialise `packets` and yield their records in chunks of bounded size."""
    buffers, n_records = [], 0
    for packet in packets:
        buffers.append(deserialize_records(packet, layout).view(np.uint8))
        n_records += len(buffers[-1]) // layout.itemsize
        if n_records >= PORTION_RECORDS:
            yield np.concatenate(buffers).view(layout)
            buffers, n_records = [], 0
    if buffers:
        yield np.concatenate(buffers).view(layout)


def sum_by(records: np.ndarray, keys: np.ndarray, *sum_fields: str) -> np.ndarray:
    """Sum `sum_fields` by key, returning one record per key in sorted key order."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    totals = records.take(order[starts])
    for name in sum_fields:
        totals[name] = np.add.reduceat(records[name][order], starts)
    return totals


def sum_packets(
    packets: Iterable[bytes],
    layout: np.dtype,
    key: Callable[[np.ndarray], np.ndarray],
    *sum_fields: str,
) -> np.ndarray:
    """Apply `sum_by` to a stream of packets, keeping only the totals and one chunk in memory."""
    totals = np.zeros(0, layout)
    for chunk in iter_record_chunks(packets, layout):
        combined = np.concatenate([totals, chunk])
        totals = sum_by(combined, key(combined), *sum_fields)
    return totals


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up `query_keys` in sorted `keys` and return their values, or 0 for missing keys."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(keys.searchsorted(query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)


def map_shards(
    packets: DataFrame,
    handler: ShardHandler,
    schema: str = PACKET_SCHEMA,
    tables: Iterable[DataFrame] = (),
    busy: DataFrame | None = None,
) -> DataFrame:
    """Call `handler(shard, table_packets, packets)` for every shard present in `packets`.

    Each of `tables` is a side input with at most one packet per shard; a missing packet is passed
    as empty bytes. The main packets are streamed. `busy` (`shard`, `lanes`) lists skewed shards
    whose packets are split across several calls, each with its own copy of the side inputs.
    """
    inputs = [*tables, packets]
    stream_index = len(inputs) - 1
    rows = reduce(
        DataFrame.union,
        (
            df.select("shard", F.lit(i).alias("part"), "packet")
            for i, df in enumerate(inputs)
        ),
    )
    if busy is None:
        rows = rows.withColumn("lane", F.lit(0))
    else:
        n_salts = F.coalesce("lanes", F.lit(1)).cast("long")
        salt = F.pmod(F.xxhash64("packet"), n_salts)
        all_salts = F.sequence(F.lit(0), n_salts - 1)
        row_salts = F.when(F.col("part") == stream_index, F.array(salt)).otherwise(
            all_salts
        )
        rows = rows.join(busy, "shard", "left").withColumn("lane", F.explode(row_salts))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stream = (
            [cell.as_py() for cell in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for (shard, _), group in groupby(stream, itemgetter(0, 1)):
            table_packets = [b""] * stream_index
            for *_, input_index, packet in group:
                if input_index == stream_index:
                    yield from handler(
                        shard, table_packets, chain([packet], map(itemgetter(3), group))
                    )
                    break
                table_packets[input_index] = packet

    return (
        rows.select("shard", "lane", "part", "packet")
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", "part")
        .mapInArrow(process_partition, schema)
    )
