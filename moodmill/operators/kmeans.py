"""K-means: mini-batch updates (Sculley 2010) and full Lloyd iterations until convergence."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from moodmill.models import COUNT_FEATURE, Model, ModelKey, Weights
from moodmill.operators import scoring, seeding
from moodmill.operators.blocks import Block, VectorBlocks, packed, scored
from moodmill.settings import TIE_TOLERANCE

# Reserved key for the number of posts reassigned to each cluster.
REASSIGNED_COUNT_KEY = -2


@dataclass(frozen=True)
class Clustering:
    """K-means state: the cluster `means` and `sizes` from assigning posts to the nearest `centres`.

    `n_changed` is the number of posts reassigned since the previous iteration.
    """

    centres: Weights
    means: Weights
    sizes: np.ndarray
    n_changed: int
    n_passes: int

    @classmethod
    def starting_at(cls, centres: Weights) -> "Clustering":
        return cls(centres, centres, np.zeros(centres.n_slots), 0, 0)

    @property
    def k(self) -> int:
        return self.means.n_slots

    def changed_at_most(self, one_in: int) -> bool:
        """Return whether at most 1 / `one_in` of posts were reassigned; False on the first pass."""
        return self.n_passes > 1 and self.n_changed * one_in <= self.sizes.sum()

    def as_model(self, key: ModelKey) -> Model:
        return Model(key, self.means, tuple(round(size) for size in self.sizes))


def partial_fit(model: Model, batch: VectorBlocks) -> Model:
    """Run one mini-batch step, updating each centre to the mean of all posts ever assigned to it."""
    centres = model.weights
    sums = batch.total(
        partial(_cluster_sums, centres.squared_lengths()), centres, centres.n_slots
    )
    return replace(
        model,
        weights=_update_centres(centres, np.array(model.rows), sums),
        rows=model.rows_plus(sums.tally(COUNT_FEATURE)),
    )


def fit_in_batch_order(model: Model, vectors_df: DataFrame) -> Model:
    """Apply `partial_fit` once per batch, in ascending `batch_no` order."""
    with packed(vectors_df, "batch_no") as blocks:
        for batch_no in blocks.parts:
            model = partial_fit(model, blocks.of_part(batch_no))
    return model


def run_lloyd_iterations(
    blocks: VectorBlocks, centres: Weights, one_in: int = 1000, max_passes: int = 30
) -> Clustering:
    """Iterate until at most 1 / `one_in` of posts are reassigned or `max_passes` is reached."""
    clustering = Clustering.starting_at(centres)
    while clustering.n_passes < max_passes and not clustering.changed_at_most(one_in):
        (clustering,) = _run_lloyd_step(blocks, [clustering])
    return clustering


def fit_until_converged(
    vectors_df: DataFrame,
    k_values: Sequence[int],
    one_in: int = 100,
    max_passes: int = 200,
    clamp_k: bool = False,
) -> list[Clustering]:
    """Fit k-means from sampled initial centres for several values of k, sharing every pass.

    Each result has no empty clusters, and at most 1 / `one_in` of posts are closer to another
    cluster's mean than to their own. A k above the number of distinct vectors is skipped, or capped
    at that number if `clamp_k` is set. Raises RuntimeError if a fit needs more than `max_passes`.
    """
    converged = {}
    with packed(vectors_df) as blocks:
        seed_posts = _sample_initial_centres(vectors_df, max(k_values))
        if clamp_k:
            k_values = [min(k, len(seed_posts)) for k in k_values]
        active = {
            k: Clustering.starting_at(seeding.centres_from_posts(seed_posts[:k]))
            for k in k_values
            if 0 < k <= len(seed_posts)
        }
        while active:
            # The number of posts that the current means reassign is only known after the next pass.
            next_clusterings = _run_lloyd_step(blocks, list(active.values()))
            for (k, clustering), next_clustering in zip(
                list(active.items()), next_clusterings
            ):
                if clustering.sizes.all() and next_clustering.changed_at_most(one_in):
                    converged[k] = active.pop(k)
                elif next_clustering.n_passes >= max_passes:
                    raise RuntimeError(
                        f"{k} clusters did not settle in {max_passes} passes"
                    )
                else:
                    active[k] = _reseed_empty_clusters(next_clustering, vectors_df)
    return [converged[k] for k in sorted(converged)]


def compute_cluster_assignments(
    vectors_df: DataFrame, clusterings: Sequence[Clustering], *passthrough_cols: str
) -> DataFrame:
    """Return `k`, `row_id`, `cluster` and `sq_distance` to its mean for each clustering and post.

    All clusterings are applied in one scan of `vectors_df`, whose `passthrough_cols` are appended.
    """
    if not clusterings:
        empty_df = vectors_df.limit(0)
        return empty_df.selectExpr(
            "0 AS k", "row_id", "0 AS cluster", "0D AS sq_distance", *passthrough_cols
        )
    offsets = accumulate((2 * clustering.k for clustering in clusterings), initial=1)
    distance_structs = [
        F.struct(
            F.slice("distances", offset, clustering.k).alias("to_centres"),
            F.slice("distances", offset + clustering.k, clustering.k).alias("to_means"),
        )
        for clustering, offset in zip(clusterings, offsets)
    ]
    posts_df = vectors_df.select("row_id", *passthrough_cols, "vector")
    return (
        scoring.with_distances(posts_df, _stack_centres_and_means(clusterings), scored)
        .select("row_id", *passthrough_cols, F.inline(F.array(*distance_structs)))
        .withColumn(
            "cluster", scoring.argmin("to_centres", max(c.k for c in clusterings))
        )
        .withColumns(
            {"k": F.size("to_means"), "sq_distance": F.get("to_means", "cluster")}
        )
        .select("k", "row_id", "cluster", "sq_distance", *passthrough_cols)
    )


def _stack_centres_and_means(clusterings: Sequence[Clustering]) -> Weights:
    return Weights.side_by_side([w for c in clusterings for w in (c.centres, c.means)])


def _sample_initial_centres(vectors_df: DataFrame, n_centres: int) -> list[Row]:
    """Sample initial centres, using the zero vector only if there are too few other vectors.

    Short posts share so few terms that nearly all would be assigned to a centre at the origin.
    """
    seed_posts = seeding.draw_starts(vectors_df, n_centres, skip_zero=True)
    if len(seed_posts) < n_centres:
        existing_centres = [seeding.centres_from_posts([post]) for post in seed_posts]
        seed_posts += seeding.draw_starts(vectors_df, 1, away_from=existing_centres)
    return seed_posts


def _reseed_empty_clusters(clustering: Clustering, vectors_df: DataFrame) -> Clustering:
    """Reseed empty clusters with posts far from all other cluster means."""
    non_empty_mask = clustering.sizes > 0
    if non_empty_mask.all():
        return clustering
    retained_means = Weights(
        clustering.means.features, clustering.means.values[:, non_empty_mask]
    )
    seed_posts = seeding.draw_starts(
        vectors_df, np.count_nonzero(~non_empty_mask), away_from=[retained_means]
    )
    if retained_means.n_slots + len(seed_posts) < len(non_empty_mask):
        raise RuntimeError(
            f"the vectors lie too close together to fill {len(non_empty_mask)} clusters"
        )
    return replace(
        clustering,
        means=Weights.side_by_side(
            [retained_means, seeding.centres_from_posts(seed_posts)]
        ),
    )


def _run_lloyd_step(
    blocks: VectorBlocks, clusterings: Sequence[Clustering]
) -> list[Clustering]:
    """Reassign all posts to the nearest mean of each clustering in a single pass."""
    k_values = [clustering.k for clustering in clusterings]
    weights = _stack_centres_and_means(clusterings)
    kernel = partial(_reassigned_sums, k_values, weights.squared_lengths())
    return [
        Clustering(
            centres=clustering.means,
            means=_update_centres(clustering.means, np.zeros(sums.n_slots), sums),
            sizes=sums.tally(COUNT_FEATURE),
            n_changed=int(sums.tally(REASSIGNED_COUNT_KEY).sum()),
            n_passes=clustering.n_passes + 1,
        )
        for clustering, sums in zip(
            clusterings, blocks.total(kernel, weights, sum(k_values)).split(k_values)
        )
    ]


def _update_centres(centres: Weights, old_sizes: np.ndarray, sums: Weights) -> Weights:
    """Update each centre's running mean with `sums`. Centres with no new posts are unchanged."""
    n_assigned = sums.tally(COUNT_FEATURE)
    new_sizes = np.maximum(old_sizes + n_assigned, 1)
    old_fraction = np.where(n_assigned > 0, old_sizes / new_sizes, 1.0)
    return centres * old_fraction + sums.without_tallies() * (1 / new_sizes)


def _relative_distances(
    block: Block, centres: Weights, lengths: np.ndarray
) -> np.ndarray:
    """Return squared distances minus the row's squared norm, which does not affect their order."""
    return lengths - 2 * block.dot(centres.at(block.features))


def _nearest_centre_indices(distances: np.ndarray) -> np.ndarray:
    return np.argmax(
        distances <= distances.min(axis=1, keepdims=True) + TIE_TOLERANCE, axis=1
    )


def _cluster_sums(lengths: np.ndarray, block: Block, centres: Weights) -> Weights:
    return block.sums_by(
        _nearest_centre_indices(_relative_distances(block, centres, lengths)),
        centres.n_slots,
    )


def _reassigned_sums(
    counts: Sequence[int], lengths: np.ndarray, block: Block, weights: Weights
) -> Weights:
    # Recompute the previous assignments from the previous centres to avoid persisting them.
    distances = _relative_distances(block, weights, lengths)
    results = []
    for k in counts:
        previous_distances, current_distances, distances = np.hsplit(
            distances, [k, 2 * k]
        )
        clusters = _nearest_centre_indices(current_distances)
        n_reassigned = np.bincount(
            clusters[clusters != _nearest_centre_indices(previous_distances)],
            minlength=k,
        )
        results.append(
            block.sums_by(clusters, k).with_tallies(
                {REASSIGNED_COUNT_KEY: n_reassigned}
            )
        )
    return Weights.side_by_side(results)
