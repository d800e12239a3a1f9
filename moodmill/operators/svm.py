"""Full-batch linear SVM training with a duality-gap stopping criterion.

The objective is the mean hinge loss plus `penalty / 2` times the squared L2 norm of the weights;
the intercept is not regularised. L-BFGS (Nocedal 1980) minimises a smoothed hinge loss. Every pass
over the data also yields a dual feasible point, and with it a lower bound on the true minimum, so
the result is guaranteed to be within the tolerance of the optimum.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from moodmill.models import COUNT_FEATURE, Model, ModelKey, Weights
from moodmill.operators.blocks import Block, VectorBlocks
from moodmill.settings import SVM_PENALTY

# Reserved feature index for the sums of the smoothed and exact hinge losses.
LOSS_KEY = -2

# Width of the hinge's smoothed region. It adds at most a sixteenth of this to the duality gap.
HINGE_SMOOTHING = 0.2

LBFGS_HISTORY_SIZE = 10
SUFFICIENT_DECREASE = 1e-4


@dataclass(frozen=True)
class SvmFit:
    """A trained model, its objective value, and a lower bound on the optimal objective."""

    model: Model
    objective: float
    lower_bound: float


@dataclass(frozen=True)
class _ObjectiveEvaluation:
    """Objectives, gradient and dual bound at `position`, the intercept followed by the weights."""

    position: np.ndarray
    smooth_objective: float
    gradient: np.ndarray
    objective: float
    lower_bound: float


def fit_svm(
    blocks: VectorBlocks,
    key: ModelKey,
    penalty: float = SVM_PENALTY,
    tolerance: float = 0.02,
    max_passes: int = 300,
) -> SvmFit:
    """Train on labelled blocks until the objective is within `tolerance` of its minimum."""
    moments = blocks.total(_sum_squares_by_label, Weights.empty(1), 2)
    class_counts = Model.blank(key).rows_plus(moments.tally(COUNT_FEATURE))
    if not sum(class_counts):
        return SvmFit(Model.blank(key), 0.0, 0.0)
    # Precondition because curvature is far higher for frequent buckets than for rare ones. The row
    # count serves as the moment of the intercept, which applies to every post.
    preconditioner = 1 / (
        penalty + moments.values.sum(axis=1) / (2 * sum(class_counts))
    )
    evaluate = partial(_evaluate, blocks, moments.features, sum(class_counts), penalty)

    best = current = evaluate(np.zeros(len(moments.features)))
    lower_bound = 0.0
    step_size = 1.0
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_passes):
        step = step_size * _lbfgs_direction(current.gradient, history, preconditioner)
        trial = evaluate(current.position + step)
        best = min(best, trial, key=lambda point: point.objective)
        lower_bound = max(lower_bound, trial.lower_bound)
        if best.objective - lower_bound <= tolerance:
            weights = Weights(moments.features[1:], best.position[1:, None]).slots(0)
            model = Model(
                key,
                weights,
                class_counts,
                (float(best.position[0]),),
                setting=penalty,
                steps=sum(class_counts),
            )
            return SvmFit(model, best.objective, lower_bound)

        decrease = current.smooth_objective - trial.smooth_objective
        if decrease < -SUFFICIENT_DECREASE * (step @ current.gradient):
            step_size /= 3
            continue
        gradient_change = trial.gradient - current.gradient
        if step @ gradient_change > 0:
            history.append((step, gradient_change))
        current, step_size = trial, 1.0
    raise RuntimeError(f"the SVM did not come within {tolerance} of its optimum")


def _sum_squares_by_label(block: Block, _: Weights) -> Weights:
    squared = replace(block, values=np.square(block.values))
    return squared.sums_by((block.signs > 0).astype(np.intp), 2)


def _hinge_sums(intercept: float, block: Block, weights: Weights) -> Weights:
    """Sum the vectors per label, weighted by loss slope, and the smoothed and exact losses."""
    violation = 1 - block.signs * (
        block.dot(weights.at(block.features))[:, 0] + intercept
    )
    slope = np.clip(violation / HINGE_SMOOTHING + 0.5, 0, 1)
    losses = [
        slope @ (violation + HINGE_SMOOTHING * (1 - slope) / 2),
        violation.clip(min=0).sum(),
    ]
    slope_by_label = slope[:, None] * np.column_stack(
        [block.signs < 0, block.signs > 0]
    )
    sums = Weights(block.features, block.transposed_dot(slope_by_label))
    return sums.with_tallies(
        {COUNT_FEATURE: slope_by_label.sum(axis=0), LOSS_KEY: losses}
    )


def _evaluate(
    blocks: VectorBlocks,
    features: np.ndarray,
    n_rows: int,
    penalty: float,
    position: np.ndarray,
) -> _ObjectiveEvaluation:
    intercept, w = position[0], position[1:]
    sums = blocks.total(
        partial(_hinge_sums, intercept), Weights(features[1:], w[:, None]), 2
    )
    smooth_objective, objective = sums.tally(LOSS_KEY) / n_rows + penalty / 2 * (w @ w)
    negative, positive = sums.at(features).T / n_rows
    gradient = penalty * np.concatenate([[0.0], w]) + negative - positive

    # The slopes are dual variables. Scaling down the label with the larger sum makes them feasible.
    lower_bound = 0.0
    balanced_sum = min(negative[0], positive[0])
    if balanced_sum > 0:
        dual_weights = balanced_sum * (
            positive[1:] / positive[0] - negative[1:] / negative[0]
        )
        lower_bound = 2 * balanced_sum - (dual_weights @ dual_weights) / (2 * penalty)
    return _ObjectiveEvaluation(
        position, smooth_objective, gradient, float(objective), float(lower_bound)
    )


def _lbfgs_direction(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Compute the descent direction using the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, gradient_change in reversed(history):
        alphas.append((step @ direction) / (step @ gradient_change))
        direction = direction - alphas[-1] * gradient_change
    direction = direction * preconditioner
    if history:
        step, gradient_change = history[-1]
        direction *= (step @ gradient_change) / (
            gradient_change @ (preconditioner * gradient_change)
        )
    for (step, gradient_change), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - (gradient_change @ direction) / (step @ gradient_change)
        ) * step
    return direction
