"""Split batches of texts into words and word shingles, represented as arrays of 64-bit hashes.

Words are delimited by ASCII whitespace, and only the letters A to Z are lowercased.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that a task processes at a time. Its arrays use about 20 times as much memory.
CHUNK_BYTES = 2**20

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 8


class HashedWords(NamedTuple):
    """Dictionary-encoded words: `hashes[codes]` lists all in order, `lengths[i]` from text i."""

    hashes: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice `batches` at row boundaries into chunks with about `chunk_bytes` of `text` each."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        starts = find_run_starts(
            (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's allocator would otherwise retain peak memory.
        pa.default_memory_pool().release_unused()


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> HashedWords:
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return HashedWords(
        hashes=np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        ),
        codes=encoded.indices.to_numpy(),
        lengths=np.bincount(text_indices, minlength=len(texts)),
    )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words as sorted, signed hashes.

    A shorter text produces a single shingle of all its words; a text with no words produces none.
    """
    hashes, codes, lengths = split_words(texts)
    # Zero-pad each text so that short texts still produce a full shingle.
    padded = np.insert(hashes[codes], np.repeat(np.cumsum(lengths), shingle_size), 0)
    shingles = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        shingles *= 0x9E3779B97F4A7C15
        shingles += padded[offset : offset + len(shingles)]
    shingles = splitmix64(shingles).view(np.int64)
    starts = np.cumsum(lengths + shingle_size) - (lengths + shingle_size)
    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + n]) for start, n in zip(starts, counts)
    )
    return [values[find_run_starts(values)] for values in sorted_shingles]


def count_overlap(values: np.ndarray, sorted_values: np.ndarray) -> int:
    """Count the elements of `values` found in the sorted, non-empty array `sorted_values`."""
    return np.count_nonzero(
        sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values
    )
