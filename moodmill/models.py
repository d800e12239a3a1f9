"""Immutable in-memory model representations.

Feature hashing fixes the number of buckets, so a model holds at most `slots * 2**feature_bits`
values (4 MiB at the default width) regardless of training set size. This bound allows a model,
unlike the posts, to be kept in memory between batches and sent to every task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from numpy.typing import ArrayLike

from moodmill.settings import (
    CLASSIFIER_BATCH_SIZE,
    CLUSTER_BATCH_SIZE,
    FEATURE_BITS,
    LABELS,
    MAX_FEATURE_BITS,
    MAX_SLOTS,
    N_CLUSTERS,
    NB_SMOOTHING,
    PA_MAX_STEP_SIZE,
    SVM_PENALTY,
)

# Naive Bayes, linear SVM trained with SGD, passive-aggressive, and k-means.
NB, SGD, PA, KM = "NB", "SGD", "PA", "KM"
CLASSIFIERS = (NB, SGD, PA)
MODEL_KINDS = (*CLASSIFIERS, KM)

DEFAULT_HYPERPARAMS = {NB: NB_SMOOTHING, SGD: SVM_PENALTY, PA: PA_MAX_STEP_SIZE}

# Aggregates that are not tied to a bucket (tallies) are stored alongside the per-bucket sums,
# under negative feature indices. This index holds the post count.
COUNT_FEATURE = -1


def bucket_count(feature_bits: int) -> int:
    """Validate the hash width and return its number of buckets."""
    if not 1 <= feature_bits <= MAX_FEATURE_BITS:
        raise ValueError(
            f"feature_bits must be from 1 to {MAX_FEATURE_BITS}, got {feature_bits}"
        )
    return 1 << feature_bits


@dataclass(frozen=True, eq=False)
class Weights:
    """A sparse matrix with a row per bucket and a column per slot; missing buckets are zero."""

    features: np.ndarray  # unique, sorted ascending
    values: np.ndarray

    @classmethod
    def empty(cls, n_slots: int) -> Weights:
        return cls(np.zeros(0, np.int64), np.zeros((0, n_slots)))

    @classmethod
    def summed(cls, features: np.ndarray, values: np.ndarray) -> Weights:
        """Sum the rows of `values` by bucket."""
        unique_features, inverse = np.unique(features, return_inverse=True)
        sums = [
            np.bincount(inverse, column, len(unique_features)) for column in values.T
        ]
        return cls(
            unique_features.astype(np.int64), np.stack(sums, axis=1, dtype=np.float64)
        )

    @classmethod
    def side_by_side(cls, matrices: Sequence[Weights]) -> Weights:
        """Concatenate `matrices` column-wise, in order, aligning rows by bucket."""
        features = np.sort(np.concatenate([matrix.features for matrix in matrices]))
        features = features[np.diff(features, prepend=features[:1] - 1) > 0]
        return cls(features, np.hstack([matrix.at(features) for matrix in matrices]))

    @property
    def n_slots(self) -> int:
        return self.values.shape[1]

    def at(self, features: np.ndarray) -> np.ndarray:
        """Return a dense copy of the rows for the given buckets."""
        if np.array_equal(features, self.features):
            return self.values.copy()
        if not len(self.features):
            return np.zeros((len(features), self.n_slots))
        indices = np.searchsorted(self.features, features).clip(
            max=len(self.features) - 1
        )
        rows = self.values[indices]
        rows[self.features[indices] != features] = 0.0
        return rows

    def slots(self, start: int, count: int = 1) -> Weights:
        """Select `count` consecutive slots from `start`, dropping all-zero rows."""
        values = self.values[:, start : start + count]
        is_nonzero = values.any(axis=1)
        return Weights(self.features[is_nonzero], values[is_nonzero])

    def split(self, slot_counts: Sequence[int]) -> list[Weights]:
        """Split column-wise into matrices of the given widths; the inverse of `side_by_side`."""
        offsets = np.cumsum([0, *slot_counts])
        return [self.slots(start, count) for start, count in zip(offsets, slot_counts)]

    def with_tallies(self, tallies: Mapping[int, ArrayLike]) -> Weights:
        """Prepend tally rows, each given as one value per slot or a scalar for all slots."""
        keys = sorted(tallies)
        rows = [np.broadcast_to(tallies[key], self.n_slots) for key in keys]
        return Weights(
            np.concatenate([keys, self.features]), np.vstack([rows, self.values])
        )

    def without_tallies(self) -> Weights:
        return Weights(
            self.features[self.features >= 0], self.values[self.features >= 0]
        )

    def tally(self, key: int) -> np.ndarray:
        """Return a tally's value for each slot, or zeros if it is missing."""
        return self.at(np.array([key]))[0]

    def squared_lengths(self) -> np.ndarray:
        return np.square(self.values).sum(axis=0)

    def __add__(self, other: Weights) -> Weights:
        features = np.concatenate([self.features, other.features])
        return Weights.summed(features, np.vstack([self.values, other.values]))

    def __mul__(self, factors: float | np.ndarray) -> Weights:
        """Multiply by a scalar, or by one factor per slot."""
        return Weights(self.features, self.values * factors)


@dataclass(frozen=True)
class LinearScore:
    """The function `bias + x . (weights + base)` of a vector x; `base` applies to every bucket."""

    weights: Weights
    bias: float = 0.0
    base: float = 0.0


@dataclass(frozen=True)
class ModelKey:
    """The settings that identify a stored model. Each key has one current version."""

    model: str
    feature_bits: int = FEATURE_BITS
    batch_size: int = CLASSIFIER_BATCH_SIZE

    def __post_init__(self) -> None:
        if self.model not in MODEL_KINDS:
            raise ValueError(
                f"unknown model {self.model!r}; choose from {', '.join(MODEL_KINDS)}"
            )
        bucket_count(self.feature_bits)

    @property
    def name(self) -> str:
        return f"{self.model}-{self.feature_bits}-{self.batch_size}"


def classifier_keys(
    feature_bits: int = FEATURE_BITS, batch_size: int = CLASSIFIER_BATCH_SIZE
) -> list[ModelKey]:
    return [ModelKey(name, feature_bits, batch_size) for name in CLASSIFIERS]


def cluster_key(
    feature_bits: int = FEATURE_BITS, batch_size: int = CLUSTER_BATCH_SIZE
) -> ModelKey:
    return ModelKey(KM, feature_bits, batch_size)


@dataclass(frozen=True)
class Model:
    """The state needed to predict with a model or to resume training it.

    `weights` has one slot per class's feature sums (NB), hyperplane (SGD, PA) or centroid (KM).
    Binary models have a single hyperplane, for the higher label; otherwise there is one per class.
    `rows` counts the training posts per class or cluster. `steps` counts the posts trained on
    sequentially, which determines the SGD learning rate. `setting` is the hyperparameter: smoothing
    (NB), regularization penalty (SGD) or maximum step size (PA).

    `origins` holds the JSON-encoded id of the post that initialized each centroid. `lineage` is the
    id of the stored base version, possibly untrained, that streaming jobs trained this model from.
    """

    key: ModelKey
    weights: Weights
    rows: tuple[int, ...] = (0, 0)
    intercepts: tuple[float, ...] = (0.0,)
    origins: tuple[str, ...] = ()
    classes: tuple[int, ...] = LABELS
    setting: float | None = None
    steps: int = 0
    lineage: int = field(default=0, compare=False)

    def __post_init__(self) -> None:
        if len(self.rows) > MAX_SLOTS:
            raise ValueError(f"a model has at most {MAX_SLOTS} classes or clusters")
        if self.setting is None:
            object.__setattr__(self, "setting", DEFAULT_HYPERPARAMS.get(self.key.model))
        elif not 0 < self.setting < (1 if self.key.model == SGD else math.inf):
            raise ValueError(
                f"{self.setting} is no meaningful setting for {self.key.model}"
            )

    @classmethod
    def blank(
        cls,
        key: ModelKey,
        classes: Sequence[int] = LABELS,
        setting: float | None = None,
    ) -> Model:
        """A model that has learned nothing. A cluster model has no use for the other arguments."""
        if key.model == KM:
            return cls(key, Weights.empty(N_CLUSTERS), (0,) * N_CLUSTERS)
        classes = tuple(sorted(set(classes)))
        if not classes:
            raise ValueError("a classifier needs at least one class")
        n_slots = 1 if key.model != NB and len(classes) == 2 else len(classes)
        row_counts = (0,) * len(classes)
        intercepts = (0.0,) * n_slots
        return cls(
            key,
            Weights.empty(n_slots),
            row_counts,
            intercepts,
            classes=classes,
            setting=setting,
        )

    @property
    def n_learned(self) -> int:
        return sum(self.rows)

    def rows_plus(self, counts: Sequence[float]) -> tuple[int, ...]:
        """Return `rows` incremented by the post `counts` for each class or cluster."""
        return tuple(
            n_rows + round(count)
            for n_rows, count in zip(self.rows, counts, strict=True)
        )


def _log_joint_probability(model: Model, slot: int) -> LinearScore:
    """Build a class's score from its unsmoothed prior and likelihood smoothed over all buckets."""
    feature_sums = model.weights.slots(slot)
    n_docs = model.rows[slot]
    alpha = model.setting
    smoothed_total = feature_sums.values.sum() + alpha * bucket_count(
        model.key.feature_bits
    )
    return LinearScore(
        Weights(feature_sums.features, np.log1p(feature_sums.values / alpha)),
        bias=math.log(n_docs / model.n_learned) if n_docs else -math.inf,
        base=math.log(alpha / smoothed_total),
    )


def class_scores(model: Model) -> list[LinearScore]:
    """Return a scoring function for each class; the highest-scoring class is the prediction.

    For naive Bayes the score is the log joint probability, or negative infinity for an unseen
    class. For the other classifiers it is the one-vs-rest margin.
    """
    if model.key.model == NB:
        return [
            _log_joint_probability(model, slot) for slot in range(len(model.classes))
        ]
    scores = [
        LinearScore(model.weights.slots(i), bias)
        for i, bias in enumerate(model.intercepts)
    ]
    if len(model.classes) == 2:
        scores.insert(0, LinearScore(scores[0].weights * -1.0, -scores[0].bias))
    return scores


def decision_score(model: Model) -> LinearScore:
    """Return a sentiment classifier's decision function; margins above zero predict positive."""
    if model.classes != LABELS:
        raise ValueError(
            f"{model.key} has the classes {model.classes}; score it class by class"
        )
    negative, positive = class_scores(model)
    if model.key.model != NB:
        return positive
    return LinearScore(
        positive.weights + negative.weights * -1.0,
        bias=positive.bias - negative.bias if model.n_learned else -math.inf,
        base=positive.base - negative.base,
    )
