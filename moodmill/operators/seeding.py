"""Sample posts as initial cluster centres using k-means++ (Arthur and Vassilvitskii 2007).

Each centre is sampled with probability proportional to its squared distance from the centres
already selected. Instead of one pass per centre, each pass draws a weighted sample of candidates:
every post gets an exponential sort key with that distance as its rate, and the posts with the
smallest keys are collected. Rejection sampling then accepts each candidate in proportion to the
distance that remains given the candidates accepted before it. One pass usually yields all centres,
and further passes ensure that no distinct vector is missed.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from moodmill.functions.draws import random_uniform
from moodmill.functions.vectors import squared_norm
from moodmill.models import Model, ModelKey, Weights
from moodmill.operators import scoring
from moodmill.settings import N_CLUSTERS, SEED, TIE_TOLERANCE

# Vectors have no negative coordinates and at most unit length.
MAX_SQ_DISTANCE = 2.0

LEADERS_PER_RACE = 64


def centres_from_posts(posts: Sequence[Row]) -> Weights:
    """Build one centre from each post's `vector`."""
    return Weights.side_by_side(
        [
            Weights.summed(post.vector.indices, post.vector.values[:, None])
            for post in posts
        ]
    )


def draw_starts(
    vectors: DataFrame,
    count: int,
    away_from: Sequence[Weights] = (),
    skip_zero: bool = False,
    seed: int = SEED,
) -> list[Row]:
    """Sample `count` posts as initial centres, each with its `row_id` and `vector`.

    Returns fewer if there are not enough distinct vectors. `away_from` holds any existing centres.
    """
    selected: list[Row] = []
    while len(selected) < count:
        centres = [*away_from, *(centres_from_posts([row]) for row in selected)]
        candidates = _sample_weighted_candidates(
            vectors, centres, skip_zero, f"start-{len(selected)}", seed
        )
        if not candidates:
            break
        accepted = candidates[:1]
        for post in candidates[1:]:
            if len(selected) + len(accepted) == count:
                break
            min_sq_distance = min(
                post.vector.squared_distance(other.vector) for other in accepted
            )
            if min_sq_distance > max(post.luck * post.weight, TIE_TOLERANCE):
                accepted.append(post)
        selected += accepted
    return selected


def _sample_weighted_candidates(
    vectors: DataFrame,
    centres: Sequence[Weights],
    skip_zero: bool,
    salt: str,
    seed: int,
) -> list[Row]:
    """Return candidates in sampling order, each with its `weight` and a uniform draw, `luck`."""
    weight = F.lit(MAX_SQ_DISTANCE)
    if centres:
        vectors = scoring.with_distances(vectors, Weights.side_by_side(centres))
        weight = F.array_min("distances")
    weighted_df = vectors.select(
        "row_id",
        "vector",
        (weight * squared_norm() if skip_zero else weight).alias("weight"),
        random_uniform(f"{salt}-luck", seed).alias("luck"),
    )
    sort_key = F.when(
        F.col("weight") > TIE_TOLERANCE,
        -F.ln(random_uniform(salt, seed)) / F.col("weight"),
    )
    # Each partition returns its own top candidates, so cap the partition count at the core count.
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    ranked_df = weighted_df.coalesce(n_cores).orderBy(
        sort_key.asc_nulls_last(), "row_id"
    )
    return [
        post for post in ranked_df.take(LEADERS_PER_RACE) if post.weight > TIE_TOLERANCE
    ]


def find_initial_centres(
    batches: Iterable[tuple[int, DataFrame]], k: int = N_CLUSTERS
) -> tuple[int | None, list[Row]]:
    """Sample initial centres from the first batch with `k` distinct non-zero vectors.

    `batches` yields (batch_no, vectors) pairs. Returns the batch number and the sampled posts, or
    `(None, [])` if no batch qualifies.
    """
    for batch_no, vectors in batches:
        sampled_posts = draw_starts(vectors, k, skip_zero=True)
        if len(sampled_posts) == k:
            return batch_no, sampled_posts
    return None, []


def init_cluster_model(key: ModelKey, sampled_posts: Sequence[Row]) -> Model:
    """Create an untrained cluster model with its centres at the sampled posts."""
    row_ids = [post.asDict(recursive=True)["row_id"] for post in sampled_posts]
    return Model(
        key,
        centres_from_posts(sampled_posts),
        (0,) * len(sampled_posts),
        origins=tuple(map(json.dumps, row_ids)),
    )
