"""Benchmark contamination detection using size-partitioned MinHash containment search.

The MinHash collision probability equals the Jaccard similarity, which is tiny for a short item in
a long document. As in LSH Ensemble (Zhu et al. 2016), items are therefore partitioned by size. For
each partition, a document's shingle set is split into chunks no larger than the partition's largest
item. This turns the containment threshold into a lower bound on the collision probability, which
determines the number of hash functions. Every candidate is verified against the full shingle sets.

The benchmark is sent to the executors in bounded-size blocks to avoid shuffling the documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodmill.llm.words import (
    splitmix64,
    count_overlap,
    build_shingle_sets,
    split_words,
    iter_text_chunks,
)
from moodmill.operators.joins import broadcast_if_small
from moodmill.storage.staging import store

# Target size of the benchmark text per index, and the per-item overhead for its signature.
BLOCK_BYTES = 8 * 2**20
ITEM_BYTES = 256

# Sizing for a two-probe Bloom filter over a block's shingles (false positive rate below 2%).
FILTER_SLOTS_PER_SHINGLE = 16
MIN_FILTER_SLOTS = 2**20

MATCH_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "item_id": pa.int64(), "containment": pa.float64()}
)


def _compute_minhashes(
    shingles: np.ndarray, chunk_size: int, n_hashes: int
) -> np.ndarray:
    """Return the concatenated MinHash signatures of consecutive chunks of a shingle set."""
    seeds = splitmix64(np.arange(1, n_hashes + 1, dtype=np.uint64))
    signatures = [
        splitmix64(
            shingles[start : start + chunk_size, None].view(np.uint64) ^ seeds
        ).min(axis=0)
        for start in range(0, len(shingles), chunk_size)
    ]
    return np.concatenate(signatures)


@dataclass(frozen=True)
class _Partition:
    """Index of similarly sized items: sorted MinHash `values` and their corresponding `items`."""

    smallest: int
    largest: int
    n_hashes: int
    values: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls,
        shingle_sets: dict[int, np.ndarray],
        threshold: float,
        false_negative_rate: float,
    ) -> "_Partition":
        min_size = min(map(len, shingle_sets.values()))
        max_size = max(map(len, shingle_sets.values()))
        # Lower bound on the probability that a shared shingle is the MinHash of both item and chunk.
        collision_prob = threshold * min_size / (min_size + max_size)
        n_hashes = math.ceil(
            math.log(false_negative_rate) / math.log(1 - collision_prob)
        )
        minhashes = np.concatenate(
            [_compute_minhashes(s, max_size, n_hashes) for s in shingle_sets.values()]
        )
        order = minhashes.argsort()
        return cls(
            min_size,
            max_size,
            n_hashes,
            minhashes[order],
            np.repeat([*shingle_sets], n_hashes)[order],
        )

    def candidates(self, shingles: np.ndarray) -> set[int]:
        probes = _compute_minhashes(shingles, self.largest, self.n_hashes)
        starts, ends = (
            self.values.searchsorted(probes, side) for side in ("left", "right")
        )
        hit_ranges = zip(starts[starts < ends], ends[starts < ends])
        return {
            item_idx
            for start, end in hit_ranges
            for item_idx in self.items[start:end].tolist()
        }


class _BenchmarkIndex:
    """Containment index over the items in one benchmark block with the same shingle width."""

    def __init__(
        self, items: pa.Table, width: int, threshold: float, false_negative_rate: float
    ) -> None:
        self.threshold = threshold
        self.item_ids = items["item_id"].to_pylist()
        self.sets = build_shingle_sets(items["text"].combine_chunks(), width)
        n_slots = FILTER_SLOTS_PER_SHINGLE * sum(map(len, self.sets))
        self.filter = np.zeros(max(1 << n_slots.bit_length(), MIN_FILTER_SLOTS), bool)
        size_buckets = {}
        for item_idx, shingles in enumerate(self.sets):
            if len(shingles):
                self.filter[np.concatenate(self._filter_slots(shingles))] = True
                size_buckets.setdefault(len(shingles).bit_length(), {})[
                    item_idx
                ] = shingles
        self.partitions = [
            _Partition.of(bucket, threshold, false_negative_rate)
            for bucket in size_buckets.values()
        ]

    def _filter_slots(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = len(self.filter) - 1
        return shingles & mask, (shingles >> 32) & mask

    def search(self, shingles: np.ndarray) -> Iterator[tuple[int, float]]:
        """Yield (item ID, containment) for each item that meets the threshold in a document."""
        # Apply the Bloom filter before MinHashing: shingles not in any item cannot affect containment.
        first_slots, second_slots = self._filter_slots(shingles)
        filtered_shingles = shingles[
            self.filter[first_slots] & self.filter[second_slots]
        ]
        for partition in self.partitions:
            if len(filtered_shingles) / partition.smallest >= self.threshold:
                for item_idx in partition.candidates(filtered_shingles):
                    containment = count_overlap(self.sets[item_idx], shingles) / len(
                        self.sets[item_idx]
                    )
                    if containment >= self.threshold:
                        yield self.item_ids[item_idx], containment


def _group_by_shingle_width(items: pa.Table, shingle_words: int) -> dict[int, pa.Table]:
    """Group items by shingle width, dropping those with no words. A short item forms one shingle."""
    widths = np.minimum(
        split_words(items["text"].combine_chunks()).lengths, shingle_words
    )
    return {
        width: items.filter(widths == width)
        for width in np.unique(widths).tolist()
        if width
    }


def _search_indexes(
    documents_df: DataFrame, indexes: dict[int, _BenchmarkIndex]
) -> DataFrame:
    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            doc_ids = chunk["doc_id"].to_pylist()
            matches = [
                (doc_id, *match)
                for width, index in indexes.items()
                for doc_id, doc_shingles in zip(
                    doc_ids, build_shingle_sets(chunk["text"], width)
                )
                for match in index.search(doc_shingles)
            ]
            if matches:
                yield pa.record_batch(list(zip(*matches)), schema=MATCH_SCHEMA)

    return documents_df.mapInArrow(find_matches, from_arrow_schema(MATCH_SCHEMA))


def find_contained_items(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-9,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `containment` for each benchmark item found in a document.

    `benchmark_df` must have `item_id` and `text`. Containment is the fraction of the item's shingles
    present in the document. Every match meets `threshold`, and a qualifying match is missed with
    probability at most `false_negative_rate`. Texts are never truncated.

    Null texts and texts with no words never match. An item with fewer than `shingle_words` words
    matches every document that contains those words consecutively. Null IDs are passed through, and
    duplicate documents produce duplicate matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    documents_df = documents_df.select(F.col("doc_id").cast("long"), "text")
    items_df = (
        benchmark_df.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = (
        items_df.select(F.sum(F.octet_length("text") + ITEM_BYTES)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / BLOCK_BYTES)

    def search_block(block_id: int) -> DataFrame:
        block_items = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        indexes = {
            width: _BenchmarkIndex(item_group, width, threshold, false_negative_rate)
            for width, item_group in _group_by_shingle_width(
                block_items, shingle_words
            ).items()
        }
        return store(_search_indexes(documents_df, indexes), "contained-items")

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def flag_contaminated(documents_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Flag each row of `documents_df` using the matches from `find_contained_items`.

    Returns `doc_id`, `contaminated`, `containment` (the maximum, or 0 if unmatched) and the sorted
    `item_ids`. The join on `doc_id` is null-safe, so all rows with a null ID get the same matches.
    """
    match_summary_df = matches_df.groupBy(F.col("doc_id").alias("found_in")).agg(
        F.max("containment").alias("highest"),
        F.sort_array(F.collect_set(F.struct("item_id")))["item_id"].alias("items"),
    )
    match_summary_df = broadcast_if_small(
        store(match_summary_df, "contaminated-documents")
    )
    doc_ids_df = documents_df.select("doc_id")
    return doc_ids_df.join(
        match_summary_df, F.col("doc_id").eqNullSafe(F.col("found_in")), "left"
    ).select(
        "doc_id",
        F.col("highest").isNotNull().alias("contaminated"),
        F.coalesce("highest", F.lit(0.0)).alias("containment"),
        F.coalesce("items", F.array().cast("array<long>")).alias("item_ids"),
    )
