from collections import Counter

import numpy as np
import pytest
from pytest import approx

from moodmill.models import Model, Weights, cluster_key
from moodmill.operators import kmeans, scoring, seeding
from moodmill.operators.blocks import packed
from tests.bruteforce import vector
from tests.helpers import (
    weights_to_dict,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_tuples,
    make_vectors,
    make_weights,
)

(CAT,), (DOG,) = vector("cat"), vector("dog")


def test_centroid_is_running_mean_of_assigned_vectors(spark):
    model = Model(cluster_key(), make_weights({CAT: 1.0}, {DOG: 1.0}))
    with packed(make_vectors(spark, ["cat", "cat " * 4 + "dog " * 3, "dog"])) as batch:
        model = kmeans.partial_fit(model, batch)
    assert (weights_to_dict(model.weights), model.rows) == (
        approx({CAT: 0.9, DOG: 0.3}),
        (2, 1),
    )

    with packed(make_vectors(spark, ["cat " * 3 + "dog " * 4, ""])) as batch:
        model = kmeans.partial_fit(model, batch)
    assert (weights_to_dict(model.weights), model.rows) == (
        approx({CAT: 0.6, DOG: 0.35}),
        (4, 1),
    )
    assert weights_to_dict(model.weights, 1) == {DOG: 1.0}


def test_seeding_finds_the_only_distinct_post_among_duplicates(spark):
    vectors = make_vectors(
        spark, ["free coffee", "", "free coffee " * 3] * 1500 + ["tea"]
    )
    seed_posts = seeding.draw_starts(vectors, 3, skip_zero=True)
    assert sorted(len(post.vector.indices) for post in seed_posts) == [1, 2]


def test_seeding_is_invariant_to_partitioning(spark):
    vectors = make_vectors(spark, [f"word{n} word{n % 7}" for n in range(300)])
    assert seeding.draw_starts(vectors, 4) == seeding.draw_starts(
        vectors.repartition(6), 4
    )


def test_seeding_prefers_distant_posts_for_second_centroid(spark):
    vectors = make_vectors(
        spark, ["cat " * 9 + "one", "cat " * 9 + "two", "dog"]
    ).cache()
    samples = [seeding.draw_starts(vectors, 2, seed=seed) for seed in range(30)]
    vectors.unpersist()
    assert (
        min(
            Counter(first.row_id for first, _ in samples)[row_id] for row_id in range(3)
        )
        >= 4
    )
    assert sum(2 in (first.row_id, second.row_id) for first, second in samples) >= 28


def test_k_above_distinct_vector_count_is_skipped(spark):
    vectors = make_vectors(spark, ["cat", "cat cat", "dog", "", "the end", "dog"])
    clusterings = kmeans.fit_until_converged(vectors, (2, 4, 8))
    assert [clustering.k for clustering in clusterings] == [2, 4]
    assignments = collect_sorted_tuples(
        kmeans.compute_cluster_assignments(vectors, clusterings[1:]),
        "cluster",
        "sq_distance",
    )
    assert {cluster for cluster, _ in assignments} == {0, 1, 2, 3}
    assert [distance for _, distance in assignments] == approx([0] * 6, abs=1e-12)


def test_raises_when_not_converged_within_max_passes(spark):
    vectors = make_vectors(spark, [f"a{n % 17} b{n % 13} c{n % 7}" for n in range(600)])
    with pytest.raises(RuntimeError, match="did not settle"):
        kmeans.fit_until_converged(vectors, (8,), one_in=10**6, max_passes=2)


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    vectors = make_vectors(spark, ["cat", "cat", "dog", "fish"])
    original_draw_starts = seeding.draw_starts

    def draw_duplicate_seeds_once(*args, **kwargs):
        monkeypatch.setattr(seeding, "draw_starts", original_draw_starts)
        return original_draw_starts(vectors, 1) * 3

    monkeypatch.setattr(seeding, "draw_starts", draw_duplicate_seeds_once)
    (clustering,) = kmeans.fit_until_converged(vectors, (3,))
    assert np.sort(clustering.sizes).tolist() == [1, 1, 2]


def test_cluster_assignments_match_scoring_without_udf(spark):
    vectors = make_vectors(spark, ["cat", "cat dog dog", "", "fish"]).localCheckpoint()
    centroids = make_weights({CAT: 1.0}, {DOG: 0.9}, {CAT: 0.2, DOG: 0.2})
    assignments = kmeans.compute_cluster_assignments(
        vectors, [kmeans.Clustering.starting_at(centroids)]
    ).drop("k")
    assert "UDF" not in get_physical_plan(assignments)
    assert_same_rows(
        assignments,
        scoring.assign_clusters(vectors, centroids).select(assignments.columns),
    )


def test_packed_partition_count_does_not_exceed_core_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    with packed(
        make_vectors(spark, ["cat"] * 10 * n_cores).repartition(3 * n_cores)
    ) as blocks:
        assert blocks.table.rdd.getNumPartitions() <= n_cores


def test_assignment_to_dense_centroids_uses_no_join(spark):
    dense_centroids = (
        Weights(np.arange(2**18), np.full((2**18, k), 2.0**-9)) for k in (2, 4, 8)
    )
    clusterings = list(map(kmeans.Clustering.starting_at, dense_centroids))
    assignments = kmeans.compute_cluster_assignments(
        make_vectors(spark, ["cat"]), clusterings
    )
    assert "Join" not in get_physical_plan(assignments)
    assert collect_sorted_tuples(assignments) == [
        (k, 0, 0, approx(2 - 2.0**-8)) for k in (2, 4, 8)
    ]
