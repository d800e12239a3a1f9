"""Update rules for the linear classifiers, vectorised across shards and models.

Updates are sequential within a shard, but shards and hyperplanes are independent of each other.
The first step therefore trains on the first row of every shard, the next on the second, and so on.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from moodmill.models import PA, Model
from moodmill.operators.blocks import Block

# Every post affects the intercept but only a few features, so scale down its learning rate.
INTERCEPT_RATE = 0.01

# Coefficients take one value per sparse entry and hyperplane, so chunk them to bound memory use.
STEPS_PER_CHUNK = 128


class UpdateRule(ABC):
    """An online update rule that moves a hyperplane by `response` * `gains` * y * x per post."""

    @abstractmethod
    def response(self, margin: np.ndarray) -> np.ndarray:
        """Return the step size factor that depends on the functional `margin` y * (w . x + b)."""

    @abstractmethod
    def gains(self, steps: np.ndarray, has_terms: np.ndarray) -> np.ndarray:
        """Return the step size factor that can be precomputed.

        `steps` holds each post's zero-based index within its shard.
        """

    def retention(self, steps: np.ndarray) -> np.ndarray:
        """Return the cumulative weight decay factor after each given number of steps."""
        return np.ones(len(steps))


@dataclass(frozen=True)
class PassiveAggressive(UpdateRule):
    """The smallest update that reaches a margin of 1, capped at `c` (Crammer et al. 2006)."""

    c: float

    def response(self, margin: np.ndarray) -> np.ndarray:
        return np.minimum(np.maximum(1.0 - margin, 0.0), self.c)

    def gains(self, steps: np.ndarray, has_terms: np.ndarray) -> np.ndarray:
        return has_terms


@dataclass(frozen=True)
class HingeSgd(UpdateRule):
    """SGD on the hinge loss with an L2 penalty of `alpha` (Bottou 2010).

    Under this schedule, each step decays the weights by the ratio of its learning rate to the
    previous one.
    """

    alpha: float
    steps_taken: int

    def _rate(self, steps: int | np.ndarray) -> float | np.ndarray:
        return 1.0 / (self.alpha * (self.alpha**-0.75 + self.steps_taken + steps - 1))

    def response(self, margin: np.ndarray) -> np.ndarray:
        return margin <= 1.0

    def gains(self, steps: np.ndarray, has_terms: np.ndarray) -> np.ndarray:
        return self._rate(steps + 1)

    def retention(self, steps: np.ndarray) -> np.ndarray:
        return self._rate(steps) / self._rate(0)


def get_update_rule(model: Model) -> UpdateRule:
    if model.key.model == PA:
        return PassiveAggressive(model.setting)
    return HingeSgd(model.setting, model.steps)


class HyperplaneUpdates(NamedTuple):
    """Updates to each hyperplane, summed over a block's shards and weighted by shard row count."""

    added: (
        np.ndarray
    )  # per feature, the weight delta relative to the decayed initial weight
    holders: (
        np.ndarray
    )  # per feature, the total row count of the shards that contain it
    intercept: np.ndarray
    retention: np.ndarray


def train_shards(
    block: Block,
    rules: Sequence[UpdateRule],
    positive_labels: np.ndarray,
    weights: np.ndarray,
    intercepts: np.ndarray,
) -> HyperplaneUpdates:
    """Run one training pass on each shard of `block`, starting from the same hyperplanes.

    Hyperplane h uses `rules[h]` and is a one-vs-rest classifier for `positive_labels[h]`. `weights`
    has one row per feature in the block.
    """
    shard_sizes = np.bincount(block.shards)
    bounds = np.array(block.turn_bounds())
    steps = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    decay = np.column_stack([rule.retention(np.arange(len(bounds))) for rule in rules])
    gains = np.column_stack(
        [rule.gains(steps, np.diff(block.offsets) > 0) for rule in rules]
    )
    signs = np.where(block.labels[:, None] == positive_labels, 1.0, -1.0)

    # Treat the intercept as an extra feature, with a sparse entry at the start of every row.
    def prepend_intercept(
        feature_entries: np.ndarray, intercept_entries: np.ndarray | int
    ) -> np.ndarray:
        return np.insert(feature_entries, block.offsets[:-1], intercept_entries, axis=0)

    # Each shard has a local copy of the weights it uses, stored without weight decay applied.
    row_indices = prepend_intercept(block.owners, np.arange(len(block)))
    col_indices = prepend_intercept(block.columns.astype(np.int64), len(block.features))
    weight_keys, weight_indices = np.unique(
        col_indices * len(shard_sizes) + block.shards[row_indices], return_inverse=True
    )
    weight_cols, weight_shards = np.divmod(weight_keys, len(shard_sizes))
    initial_weights = np.vstack([weights, intercepts])[weight_cols]
    unscaled = initial_weights.copy()
    values = prepend_intercept(block.values, 1)[:, None]
    offsets = block.offsets + np.arange(len(block) + 1)

    def iter_coefs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per step, each entry's coefficients for the row margin and the weight update."""
        for first_step in range(0, len(bounds) - 1, STEPS_PER_CHUNK):
            chunk_bounds = bounds[first_step : first_step + STEPS_PER_CHUNK + 1]
            rows, entries = slice(chunk_bounds[0], chunk_bounds[-1]), slice(
                offsets[chunk_bounds[0]], offsets[chunk_bounds[-1]]
            )
            signed_gains = signs[rows] * gains[rows]
            chunk_rows = row_indices[entries] - rows.start
            margin_coefs = (
                values[entries] * (signs[rows] * decay[steps[rows]])[chunk_rows]
            )
            update_coefs = (
                values[entries] * (signed_gains / decay[steps[rows] + 1])[chunk_rows]
            )
            intercept_indices = offsets[rows] - entries.start
            margin_coefs[intercept_indices], update_coefs[intercept_indices] = (
                signs[rows],
                INTERCEPT_RATE * signed_gains,
            )
            yield from (
                (margin_coefs[span], update_coefs[span])
                for span in _slices(offsets[chunk_bounds] - entries.start)
            )

    # Entry offsets and row indices relative to the start of their step.
    local_offsets = offsets[:-1] - offsets[bounds[steps]]
    local_rows = row_indices - bounds[steps[row_indices]]
    step_inputs = zip(_slices(bounds), _slices(offsets[bounds]), iter_coefs())
    for rows, entries, (margin_coefs, update_coefs) in step_inputs:
        active_weights = unscaled.take(weight_indices[entries], axis=0)
        responses = np.add.reduceat(active_weights * margin_coefs, local_offsets[rows])
        for plane, rule in enumerate(rules):
            responses[:, plane] = rule.response(responses[:, plane])
        unscaled[weight_indices[entries]] = (
            active_weights + responses.take(local_rows[entries], axis=0) * update_coefs
        )

    unscaled_deltas = (unscaled - initial_weights) * shard_sizes[weight_shards, None]
    deltas = unscaled_deltas * decay[shard_sizes][weight_shards]
    *delta_sums, denominators = (
        np.bincount(weight_cols, c)[:-1]
        for c in (*deltas.T, shard_sizes[weight_shards])
    )
    intercept_delta = unscaled_deltas[-len(shard_sizes) :].sum(axis=0)
    return HyperplaneUpdates(
        np.column_stack(delta_sums),
        denominators,
        intercept_delta,
        shard_sizes @ decay[shard_sizes],
    )


def _slices(bounds: np.ndarray) -> Iterator[slice]:
    return starmap(slice, pairwise(bounds.tolist()))
