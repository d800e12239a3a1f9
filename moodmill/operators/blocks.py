"""Cached sparse matrix blocks for iterative algorithms that make many short passes.

Vectors are serialized once into compressed sparse row (CSR) blocks cached on the executors. Each
pass broadcasts the current weights, applies a small NumPy kernel to every block and sums the
results by bucket, so only model-sized data is transferred. Lost blocks are recomputed from lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.vectors import vector_indices, vector_values
from moodmill.models import COUNT_FEATURE, LinearScore, Weights
from moodmill.operators import scoring
from moodmill.operators.joins import skew_aware_join
from moodmill.settings import POSITIVE
from moodmill.storage.reuse import cached

ARRAY_TYPES = {
    "labels": np.int32,
    "shards": np.int32,
    "offsets": np.int64,
    "columns": np.int32,
    "values": np.float64,
}
BLOCK_SCHEMA = ", ".join(
    [
        "part long, width long, features array<int>",
        *(f"`{name}` binary" for name in ARRAY_TYPES),
    ]
)

# Partial sums are collected directly if they cannot exceed this many values. Otherwise they are
# first aggregated by bucket, which requires a shuffle.
MAX_FETCHED_VALUES = 500_000

# A worker fetches a broadcast only once, so its size limit is this multiple of the per-task weight
# limit: 64 MB, or 30 slots per bucket at the default hash width.
BROADCAST_FACTOR = 2

ARROW_BATCHES_PER_BLOCK = 4


@dataclass(frozen=True, eq=False)
class Block:
    """A chunk of rows from one `part` of the data, as a CSR matrix over the buckets they use."""

    part: int
    labels: np.ndarray
    shards: np.ndarray  # shard index of each row, zero-based within the block
    offsets: (
        np.ndarray
    )  # row start offsets into `columns` and `values`, plus the final end offset
    columns: np.ndarray  # indices into `features`
    values: np.ndarray
    features: np.ndarray

    def __len__(self) -> int:
        return len(self.labels)

    @property
    def signs(self) -> np.ndarray:
        """The labels encoded as +1 for positive and -1 otherwise."""
        return np.where(self.labels == POSITIVE, 1.0, -1.0)

    def turn_bounds(self) -> list[int]:
        """Return the row boundaries of each round; rows are interleaved round-robin by shard."""
        return [0, *(np.flatnonzero(np.diff(self.shards) <= 0) + 1).tolist(), len(self)]

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each entry in `values`."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the block by a matrix with one row per entry of `features`."""
        return self._product(
            matrix, self.columns.astype(np.intp), self.owners, len(self)
        )

    def transposed_dot(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the transposed block by a matrix with one row per block row."""
        columns = self.columns.astype(np.intp)
        return self._product(matrix, self.owners, columns, len(self.features))

    def sums_by(self, row_slots: np.ndarray, n_slots: int) -> Weights:
        """Sum the rows by their assigned slot, with row counts under `COUNT_FEATURE`."""
        flat_indices = self.columns.astype(np.intp) * n_slots + row_slots[self.owners]
        sums = np.bincount(flat_indices, self.values, len(self.features) * n_slots)
        counts = np.bincount(row_slots, minlength=n_slots)
        return Weights(self.features, sums.reshape(-1, n_slots)).with_tallies(
            {COUNT_FEATURE: counts}
        )

    def _product(
        self,
        matrix: np.ndarray,
        source_indices: np.ndarray,
        target_indices: np.ndarray,
        size: int,
    ) -> np.ndarray:
        sums = [
            np.bincount(target_indices, column[source_indices] * self.values, size)
            for column in np.ascontiguousarray(matrix.T)
        ]
        return np.array(sums, dtype=np.float64).T


Kernel = Callable[[Block, Weights], Weights]


@dataclass(frozen=True)
class VectorBlocks:
    """A cached table of `Block`s. `widths` maps each part to its blocks' summed bucket counts."""

    table: DataFrame
    widths: dict[int, int]

    @property
    def parts(self) -> list[int]:
        return sorted(self.widths)

    def of_part(self, *parts: int) -> VectorBlocks:
        filtered = self.table.filter(F.col("part").isin(*parts))
        return VectorBlocks(
            filtered, {part: self.widths.get(part, 0) for part in parts}
        )

    def total(self, kernel: Kernel, weights: Weights, n_slots: int) -> Weights:
        """Sum `kernel(block, weights)` over all blocks; the result has `n_slots` slots.

        Both `weights` and the result have one row per bucket, so the hash width bounds their size.
        If `weights` is too large to broadcast, each block is joined to the weights for its buckets.
        """
        slot_cols = [f"slot_{slot}" for slot in range(n_slots)]
        use_broadcast = _can_broadcast(weights)
        payload = (weights.features, weights.values) if use_broadcast else None
        weights_bc = self.table.sparkSession.sparkContext.broadcast(payload)
        n_input_slots = weights.n_slots

        def apply_kernel(row: pa.StructScalar) -> Weights:
            if use_broadcast:
                return kernel(_deserialize_block(row), Weights(*weights_bc.value))
            block_weights = (
                row["own"].values.flatten().to_numpy().reshape(-1, 1 + n_input_slots)
            )
            return kernel(
                _deserialize_block(row),
                Weights.summed(block_weights[:, 0], block_weights[:, 1:]),
            )

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = reduce(
                _accumulate_weights,
                map(apply_kernel, _iter_rows(batches)),
                Weights.empty(n_slots),
            )
            yield pa.record_batch(
                [total.features, *total.values.T], ["feature", *slot_cols]
            )

        schema = ", ".join(["feature long", *(f"{name} double" for name in slot_cols)])
        sums = (self.table if use_broadcast else self._with_own(weights)).mapInArrow(
            sum_partition, schema
        )
        if n_slots * sum(self.widths.values()) > MAX_FETCHED_VALUES:
            sums = sums.groupBy("feature").sum(*slot_cols)
        try:
            return scoring.collect_weights(sums)
        finally:
            weights_bc.destroy()

    def _with_own(self, weights: Weights) -> DataFrame:
        """Add an `own` column with a `[feature, *weights]` array for each of a block's buckets."""
        slot_cols = [f"slot_{slot}" for slot in range(weights.n_slots)]
        weights_table = scoring.build_weights_table(
            self.table.sparkSession, weights, slot_cols
        )
        keyed = self.table.withColumn("key", F.xxhash64("features"))
        block_features = keyed.select(
            "key", F.explode("features").alias("feature")
        ).distinct()
        joined = skew_aware_join(
            block_features,
            weights_table,
            "feature",
            "key",
            max_rows=len(weights.features),
        )
        block_weights = joined.groupBy("key").agg(
            F.collect_list(F.array("feature", *slot_cols)).alias("own")
        )
        return keyed.join(block_weights, "key", "left").withColumn(
            "own", F.coalesce("own", F.array())
        )


def packed(
    vectors: DataFrame, part: str | None = None
) -> AbstractContextManager[VectorBlocks]:
    """Cache vectors as blocks without a shuffle, in separate blocks per value of column `part`.

    Block membership depends on the partitioning, so kernels must process rows independently.
    """
    rows = vectors.select(*_block_columns(vectors, F.col(part) if part else F.lit(0)))
    if part:
        rows = rows.sortWithinPartitions("part")
    else:
        # Cap the partition count, because each partition emits a model-sized sum on every pass.
        rows = rows.coalesce(vectors.sparkSession.sparkContext.defaultParallelism)
    return _cache_blocks(rows.mapInArrow(_serialize_partitions, BLOCK_SCHEMA))


def cache_shard_blocks(vectors: DataFrame) -> AbstractContextManager[VectorBlocks]:
    """Cache consecutive rows with the same `block` as one block, sorting each `shard` by `draw`.

    The caller determines shard membership and order, so kernels may process rows sequentially.
    """
    rows = vectors.select(
        *_block_columns(vectors, F.col("part")), "block", "shard", "draw"
    )
    return _cache_blocks(rows.mapInArrow(_serialize_shards, BLOCK_SCHEMA))


def deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize Arrow batches from a `VectorBlocks` table into blocks."""
    return map(_deserialize_block, _iter_rows(batches))


def scored(vectors: DataFrame, scores: Mapping[str, LinearScore]) -> DataFrame:
    """Replace `vector` with one column per score.

    With many scores this is much faster than `scoring.with_scores`, which rebuilds the vector for
    each score. The remaining columns are serialized through Python, so keep them to a minimum.
    """
    weights = Weights.side_by_side([score.weights for score in scores.values()])
    if not _can_broadcast(weights):
        return scoring.with_scores(vectors, scores).drop("vector")
    weights_bc = vectors.sparkSession.sparkContext.broadcast(
        (weights.features, weights.values)
    )
    biases, bases = np.array([(score.bias, score.base) for score in scores.values()]).T
    passthrough = F.struct(vectors.drop("vector").columns).alias("kept")
    score_cols = list(scores)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            (block,) = deserialize_blocks([_serialize_block(pa.table(batch))])
            values = (
                block.dot(Weights(*weights_bc.value).at(block.features) + bases)
                + biases
            )
            yield pa.record_batch([batch["kept"], *values.T], ["kept", *score_cols])

    schema = vectors.select(
        passthrough, *(F.lit(None).cast("double").alias(name) for name in score_cols)
    ).schema
    rows = vectors.select(passthrough, *_block_columns(vectors, F.lit(0))).mapInArrow(
        score_partition, schema
    )
    return rows.select("kept.*", *score_cols)


def _can_broadcast(weights: Weights) -> bool:
    return weights.values.size <= BROADCAST_FACTOR * scoring.MAX_SHIPPED_WEIGHTS


def _accumulate_weights(total: Weights, result: Weights) -> Weights:
    """Add `result` to the running `total`, mutating it in place unless there are new features."""
    features, values = total.features, total.values
    new_features = result.features[~np.isin(result.features, features)]
    if len(new_features):
        indices = features.searchsorted(new_features)
        features = np.insert(features, indices, new_features)
        values = np.insert(values, indices, 0.0, axis=0)
    values[features.searchsorted(result.features)] += result.values
    return Weights(features, values)


def _block_columns(vectors: DataFrame, part: Column) -> list[Column]:
    label = F.coalesce("label", F.lit(0)) if "label" in vectors.columns else F.lit(0)
    return [
        part.cast("long").alias("part"),
        label.alias("label"),
        vector_indices().alias("buckets"),
        vector_values().alias("coordinates"),
    ]


@contextmanager
def _cache_blocks(table: DataFrame) -> Iterator[VectorBlocks]:
    with cached(table):
        yield VectorBlocks(table, dict(table.groupBy("part").sum("width").collect()))


def _serialize_block(rows: pa.Table, shards: np.ndarray | int = 0) -> pa.RecordBatch:
    features, columns = np.unique(pc.list_flatten(rows["buckets"]), return_inverse=True)
    arrays = {
        "labels": rows["label"].to_numpy(),
        "shards": np.broadcast_to(shards, len(rows)),
        "offsets": np.append(0, np.cumsum(pc.list_value_length(rows["buckets"]))),
        "columns": columns,
        "values": pc.list_flatten(rows["coordinates"]).to_numpy(),
    }
    encoded = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in ARRAY_TYPES.items()
    }
    header = {
        "part": [rows["part"][0]],
        "width": [len(features)],
        "features": [features],
    }
    return pa.record_batch(header | encoded)


def _group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield groups of consecutive rows with the same `key`, even across Arrow batch boundaries."""

    def split_by_key(rows: pa.RecordBatch) -> list[pa.RecordBatch]:
        bounds = np.flatnonzero(np.diff(rows[key].to_numpy())) + 1
        return [
            rows[start:end]
            for start, end in pairwise([0, *bounds, len(rows)])
            if start < end
        ]

    for _, group in groupby(
        chain.from_iterable(map(split_by_key, batches)), lambda rows: rows[key][0]
    ):
        yield pa.Table.from_batches(group)


def _serialize_partitions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, ARROW_BATCHES_PER_BLOCK):
        yield from map(_serialize_block, _group_consecutive_rows(chunk, "part"))


def _serialize_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _group_consecutive_rows(batches, "block"):
        rows = group.sort_by([("shard", "ascending"), ("draw", "ascending")])
        _, shard_starts, shards = np.unique(
            rows["shard"], return_index=True, return_inverse=True
        )
        round_robin_order = np.argsort(
            np.arange(len(rows)) - shard_starts[shards], kind="stable"
        )
        yield _serialize_block(rows.take(round_robin_order), shards[round_robin_order])


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return chain.from_iterable(batch.to_struct_array() for batch in batches)


def _deserialize_block(row: pa.StructScalar) -> Block:
    arrays = {
        name: np.frombuffer(row[name].as_buffer(), dtype)
        for name, dtype in ARRAY_TYPES.items()
    }
    features = row["features"].values.to_numpy().astype(np.int64)
    return Block(row["part"].as_py(), features=features, **arrays)
