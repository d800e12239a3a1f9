"""Build a sharded corpus vocabulary and encode texts as arrays of word ids.

Words with the same training count share an id range, and ranges are ordered by descending count.
Frequent words therefore get small ids, which compress well, and a word's count can be recovered
from its id and a lookup table of distinct counts. A corpus of N tokens has fewer than sqrt(2N)
distinct counts, so the table is small enough to send to every task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.packets import (
    PACKET_SCHEMA,
    partition_records,
    lookup_sorted,
    map_shards,
    serialize_records,
    iter_record_chunks,
    build_records,
    sum_packets,
    deserialize_records,
)
from moodmill.llm.words import find_run_starts, split_words, iter_text_chunks
from moodmill.storage.staging import get_shuffle_partitions

UNKNOWN = 0
END_HASH = 0

# Bytes of text that a task holds at a time; also the target amount of input text per shard.
BLOCK_BYTES = 4 * 2**20

# Bit widths of the sequence numbers. A block number packs (partition id, sequence number), and a
# document number packs (block number, sequence number).
BLOCK_BITS = 18
DOCUMENT_BITS = 20

# Sentinel shard id for rows that hold a block's text rather than a partition of its word list.
BODY = -1

NUMBER = np.dtype(np.int64)
WORD = np.dtype([("hash", np.uint64), ("count", np.int64), ("block", np.int64)])
WORD_ID = np.dtype([("id", np.int64), ("shard", np.int64)])

ENCODED_SCHEMA = "block long, packet binary"
ROW = np.dtype([("doc_id", np.int64), ("lacks_id", np.bool_), ("length", np.int64)])


class Block(NamedTuple):
    """A batch of documents: one `ROW` each, and a flat array of token ids including end markers."""

    number: int
    rows: np.ndarray
    tokens: np.ndarray

    @classmethod
    def unpacked(cls, number: int, packet: bytes) -> "Block":
        size = int.from_bytes(packet[:8])
        return cls(
            number,
            deserialize_records(packet[8 : 8 + size], ROW),
            deserialize_records(packet[8 + size :], NUMBER),
        )

    def packed(self) -> bytes:
        serialized_rows = serialize_records(self.rows)
        return (
            len(serialized_rows).to_bytes(8)
            + serialized_rows
            + serialize_records(self.tokens)
        )

    def doc_ids(self) -> pa.Array:
        return pa.array(self.rows["doc_id"].copy(), mask=self.rows["lacks_id"].copy())

    def document_numbers(self) -> np.ndarray:
        return (self.number << DOCUMENT_BITS) + np.arange(len(self.rows))

    def starts(self) -> np.ndarray:
        return np.cumsum(self.rows["length"]) - self.rows["length"]


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize the blocks of a table produced by `encode`."""
    for batch in batches:
        for block_id, packet in zip(batch["block"], batch["packet"]):
            yield Block.unpacked(block_id.as_py(), packet.as_py())


def estimate_shard_count(documents: DataFrame) -> int:
    total_bytes = documents.select(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(total_bytes / BLOCK_BYTES),
        get_shuffle_partitions(documents.sparkSession),
    )


def split_into_blocks(documents: DataFrame, shards: int) -> DataFrame:
    """Split documents into blocks, each with a sharded word list and a body that indexes it."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << BLOCK_BITS
        for block_id, chunk in enumerate(
            iter_text_chunks(batches, BLOCK_BYTES), first_block_id
        ):
            hashes, codes, lengths = split_words(chunk["text"])
            codes = np.insert(codes, np.cumsum(lengths), len(hashes))
            hashes = np.append(hashes, np.uint64(END_HASH))
            shard_ids = (hashes % shards).astype(np.int64)
            order = np.argsort(shard_ids, kind="stable")
            words = build_records(
                WORD, hash=hashes, count=np.bincount(codes), block=block_id
            )
            partitioned = partition_records(words, shard_ids)
            yield partitioned.append_column(
                "block", pa.repeat(block_id, len(partitioned))
            )

            rows = build_records(
                ROW,
                length=lengths + 1,
                doc_id=chunk["doc_id"].fill_null(0).to_numpy(),
                lacks_id=chunk["doc_id"].is_null().to_numpy(False),
            )
            body = Block(block_id, rows, np.argsort(order)[codes]).packed()
            yield pa.record_batch(
                {"shard": [BODY], "packet": [body], "block": [block_id]}
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(split_partition, f"{PACKET_SCHEMA}, block long")


def count_words(blocks: DataFrame) -> DataFrame:
    """Aggregate word counts by shard, with a frequency `spectrum` of `words` per `count`."""

    def aggregate_shard(
        shard: int, _: list[bytes], packets: Iterator[bytes]
    ) -> Iterator[pa.RecordBatch]:
        words = sum_packets(packets, WORD, itemgetter("hash"), "count")
        words["block"] = 0
        spectrum = [
            {"count": c, "words": n} for c, n in zip(*np.unique_counts(words["count"]))
        ]
        yield pa.record_batch(
            {
                "shard": [shard],
                "packet": [serialize_records(words)],
                "spectrum": [spectrum],
            }
        )

    schema = f"{PACKET_SCHEMA}, spectrum array<struct<count long, words long>>"
    return map_shards(blocks.filter(F.col("shard") != BODY), aggregate_shard, schema)


@dataclass(frozen=True)
class WordClasses:
    """Word frequency classes by descending count, each with its size and first word id."""

    counts: np.ndarray
    words: np.ndarray
    first_ids: np.ndarray
    shards: int

    @classmethod
    def of(cls, word_table: DataFrame, shards: int) -> "WordClasses":
        spectrum = word_table.select(F.inline("spectrum")).groupBy("count")
        table = spectrum.agg(F.sum("words"), F.max("words")).toArrow()
        table = table.sort_by([("count", "descending")])
        counts, class_sizes, max_per_shard = (
            column.to_numpy() for column in table.columns
        )
        range_sizes = max_per_shard * shards
        return cls(
            counts,
            class_sizes,
            UNKNOWN + 1 + np.cumsum(range_sizes) - range_sizes,
            shards,
        )

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.words)

    @property
    def n_words(self) -> int:
        return int(self.words.sum())

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        return np.append(0, self.counts)[self.first_ids.searchsorted(ids, "right")]

    def ids_in_shard(self, shard: int, counts: np.ndarray) -> np.ndarray:
        """Assign ids to a shard's words, interleaving shards within each count's id range."""
        order = np.argsort(counts, kind="stable")
        starts = find_run_starts(counts[order])
        ranks = np.empty(len(counts), np.int64)
        ranks[order] = np.arange(len(counts)) - np.repeat(
            starts, np.diff([*starts, len(counts)])
        )
        return (
            self.first_ids[np.searchsorted(-self.counts, -counts)]
            + ranks * self.shards
            + shard
        )


def encode(blocks: DataFrame, word_table: DataFrame, classes: WordClasses) -> DataFrame:
    """Replace block-local tokens with word ids, looking up each distinct word once per block."""

    def lookup_word_ids(
        shard: int, table_packets: list[bytes], packets: Iterator[bytes]
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = deserialize_records(table_packets[0], WORD)
        hashes = vocabulary["hash"].copy()
        ids = classes.ids_in_shard(shard, vocabulary["count"])
        for requests in iter_record_chunks(packets, WORD):
            id_records = build_records(
                WORD_ID, id=lookup_sorted(hashes, ids, requests["hash"]), shard=shard
            )
            yield partition_records(id_records, requests["block"])

    def encode_block(
        number: int, table_packets: list[bytes], packets: Iterator[bytes]
    ) -> Iterator[pa.RecordBatch]:
        id_records = np.concatenate([*iter_record_chunks(packets, WORD_ID)])
        ids = id_records["id"][np.argsort(id_records["shard"], kind="stable")]
        block = Block.unpacked(number, table_packets[0])
        packet = block._replace(tokens=ids[block.tokens]).packed()
        yield pa.record_batch({"block": [number], "packet": [packet]})

    is_body = F.col("shard") == BODY
    word_ids = map_shards(blocks.filter(~is_body), lookup_word_ids, tables=[word_table])
    bodies = blocks.filter(is_body).select(F.col("block").alias("shard"), "packet")
    return map_shards(word_ids, encode_block, ENCODED_SCHEMA, tables=[bodies])
