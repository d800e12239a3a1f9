"""Single-pass, batch-by-batch online training of the three classifiers.

Naive Bayes is additive, so it is exact however a batch is partitioned. The linear classifiers
update sequentially. A batch is therefore split into shards of about `shard_rows` posts, which all
start from the current model and apply the same update rule regardless of batch size. Their results
are then averaged, weighted by row count (McDonald et al. 2010). A feature's update is averaged only
over the shards that contain it, so that rare words are not diluted as shards are added.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.draws import random_long
from moodmill.models import NB, Model, Weights, class_scores
from moodmill.operators import features, profiling
from moodmill.operators.blocks import Block, VectorBlocks, cache_shard_blocks
from moodmill.operators.joins import broadcast_if_small
from moodmill.operators.rules import get_update_rule, train_shards
from moodmill.settings import SHARD_ROWS, TIE_TOLERANCE
from moodmill.storage.tables import create_small_table

# Reserved keys for aggregate statistics. Confusion counts use the keys below N_SHARDS.
INTERCEPT, RETENTION, N_SHARDS = -1, -2, -3

# Distribution of shards across blocks and partitions. Affects performance only.
ROWS_PER_BLOCK = 65_536
ROWS_PER_PARTITION = 1_000_000
MAX_PARTITIONS_PER_CORE = 16


class BatchResult(NamedTuple):
    """A model after training on a batch, and its confusion counts on that batch before training.

    `outcomes` is the confusion matrix in row-major order: by actual class, then predicted class.
    """

    model: Model
    outcomes: list[int]


class _ModelSpec(NamedTuple):
    """Model metadata sent to each task, excluding the model weights and class score weights."""

    outline: Model
    score_biases: list[float]
    score_bases: list[float]


def shard_number(shard_rows: int = SHARD_ROWS) -> Column:
    """Return a post's shard index within its group of `n_part` posts. Depends only on the data."""
    return F.pmod(random_long("shard"), F.ceil(F.col("n_part") / shard_rows))


def shard_posts(
    posts: DataFrame,
    n_posts: int,
    stop_words: Collection[str],
    bits: int,
    shard_rows: int = SHARD_ROWS,
) -> AbstractContextManager[VectorBlocks]:
    """Shard labelled posts by id in a single shuffle and cache their feature vectors.

    `posts` must have `part`, a small integer identifying each group of posts to train on together,
    and `n_part`, the row count of that group.
    """
    cores = posts.sparkSession.sparkContext.defaultParallelism
    n_partitions = cores * min(
        1 + n_posts // (cores * ROWS_PER_PARTITION), MAX_PARTITIONS_PER_CORE
    )
    n_blocks = cores * F.ceil(F.col("n_part") / (cores * ROWS_PER_BLOCK))
    part = F.col("part").cast("long")
    block_index = F.col("shard") % n_blocks
    sharded = (
        posts.withColumns(
            {"draw": random_long("shard"), "shard": shard_number(shard_rows)}
        )
        # Assign consecutive blocks to different partitions to avoid skew in any one pass.
        .repartitionById(
            n_partitions, F.pmod(F.hash(part) + block_index, n_partitions).cast("int")
        )
        .withColumn("block", F.shiftleft(part, 32) + block_index)
        .sortWithinPartitions("block")
    )
    return cache_shard_blocks(features.vectorize(sharded, stop_words, bits))


def learn_batch(models: Sequence[Model], shards: VectorBlocks) -> list[BatchResult]:
    """Evaluate and then train every model on the posts in `shards`, in a single pass."""
    learners, matrices = [], []
    for model in models:
        scores = class_scores(model)
        metadata = replace(model, weights=Weights.empty(model.weights.n_slots))
        learners.append(
            _ModelSpec(metadata, [s.bias for s in scores], [s.base for s in scores])
        )
        matrices += [score.weights for score in scores]
    slot_counts = [model.weights.n_slots + 1 for model in models]
    total = shards.total(
        partial(_test_then_train_block, learners),
        Weights.side_by_side(matrices),
        sum(slot_counts),
    )
    return list(map(_apply_update, models, total.split(slot_counts)))


def _confusion_keys(model: Model) -> range:
    return range(N_SHARDS - len(model.classes) ** 2, N_SHARDS)


def _count_confusion(
    spec: _ModelSpec, block: Block, score_weights: np.ndarray
) -> dict[int, int]:
    classes = spec.outline.classes
    keys = _confusion_keys(spec.outline)
    scores = block.dot(score_weights + spec.score_bases) + spec.score_biases
    predicted = np.argmax(
        scores >= scores.max(axis=1, keepdims=True) - TIE_TOLERANCE, axis=1
    )
    flat_indices = np.searchsorted(classes, block.labels) * len(classes) + predicted
    return dict(zip(keys, np.bincount(flat_indices, minlength=len(keys))))


def _compute_linear_updates(
    models: Sequence[Model], block: Block, weights: Sequence[np.ndarray]
) -> Iterator[Weights]:
    """Yield each model's hyperplane updates, plus a slot of per-feature averaging denominators."""
    updates = train_shards(
        block,
        [get_update_rule(model) for model in models for _ in model.intercepts],
        np.concatenate([model.classes[-model.weights.n_slots :] for model in models]),
        np.hstack(
            [w[:, -model.weights.n_slots :] for model, w in zip(models, weights)]
        ),
        np.concatenate([model.intercepts for model in models]),
    )
    slot_ends = np.cumsum([model.weights.n_slots for model in models])
    for slots in map(slice, [0, *slot_ends], slot_ends):
        sums = Weights(
            block.features, np.column_stack([updates.added[:, slots], updates.holders])
        )
        stats = {INTERCEPT: updates.intercept, RETENTION: updates.retention}
        padded_stats = {key: [*stat[slots], 0.0] for key, stat in stats.items()}
        yield sums.with_tallies(padded_stats | {N_SHARDS: block.shards.max() + 1})


def _test_then_train_block(
    learners: Sequence[_ModelSpec], block: Block, matrices: Weights
) -> Weights:
    models = [spec.outline for spec in learners]
    weights = np.hsplit(
        matrices.at(block.features), np.cumsum([len(m.classes) for m in models])
    )
    linear_indices = [i for i, model in enumerate(models) if model.key.model != NB]
    linear_updates = _compute_linear_updates(
        [models[i] for i in linear_indices], block, [weights[i] for i in linear_indices]
    )

    def compute_update(model: Model) -> Weights:
        if model.key.model != NB:
            return next(linear_updates)
        slots = np.searchsorted(model.classes, block.labels)
        return block.sums_by(slots, len(model.classes) + 1).without_tallies()

    return Weights.side_by_side(
        [
            compute_update(spec.outline).with_tallies(
                _count_confusion(spec, block, score_weights)
            )
            for spec, score_weights in zip(learners, weights)
        ]
    )


def _apply_update(model: Model, total: Weights) -> BatchResult:
    confusion_counts = (
        total.at(np.array(_confusion_keys(model)))[:, 0].round().astype(int)
    )
    n_rows = confusion_counts.sum()
    sums = total.without_tallies()
    deltas = sums.values[:, :-1]
    denominators = sums.values[:, -1:]
    class_counts = confusion_counts.reshape(len(model.classes), -1).sum(axis=1)
    updated = replace(model, rows=model.rows_plus(class_counts))
    if model.key.model == NB:
        updated = replace(
            updated, weights=model.weights + Weights(sums.features, deltas)
        )
    elif n_rows:
        decay, intercept_delta = (
            total.tally(key)[:-1] / n_rows for key in (RETENTION, INTERCEPT)
        )
        updated = replace(
            updated,
            weights=model.weights * decay
            + Weights(sums.features, deltas / denominators),
            intercepts=tuple((model.intercepts + intercept_delta).tolist()),
            steps=model.steps + math.ceil(n_rows / total.tally(N_SHARDS)[0]),
        )
    return BatchResult(updated, confusion_counts.tolist())


def train_in_batch_order(
    models: Sequence[Model],
    posts: DataFrame,
    stop_words: Collection[str],
    shard_rows: int = SHARD_ROWS,
) -> Iterator[tuple[int, list[BatchResult]]]:
    """Train on labelled `posts` in batch order, yielding each `batch_no` and its per-model results.

    All models must have the same feature dimension.
    """
    batch_sizes = profiling.count_posts_by_batch(posts)
    part_lookup = create_small_table(
        posts.sparkSession,
        [(part, *item) for part, item in enumerate(batch_sizes.items())],
        "part long, batch_no long, n_part long",
    )
    joined = posts.join(broadcast_if_small(part_lookup, len(batch_sizes)), "batch_no")
    bits = models[0].key.feature_bits
    with shard_posts(
        joined, sum(batch_sizes.values()), stop_words, bits, shard_rows
    ) as shards:
        for part, batch_no in enumerate(batch_sizes):
            results = learn_batch(models, shards.of_part(part))
            models = [result.model for result in results]
            yield batch_no, results


def fit_in_batch_order(
    models: Sequence[Model],
    posts: DataFrame,
    stop_words: Collection[str],
    shard_rows: int = SHARD_ROWS,
) -> list[Model]:
    """Run `train_in_batch_order` over all batches and return the final models."""
    fitted = list(models)
    for _, results in train_in_batch_order(models, posts, stop_words, shard_rows):
        fitted = [result.model for result in results]
    return fitted
