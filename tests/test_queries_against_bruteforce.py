"""Validate sampling, approximate and iterative queries against Python and NumPy references."""

import bisect
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pytest import approx

from moodmill.plans import sql
from tests import bruteforce as brute
from tests.helpers import run_sql

pytestmark = pytest.mark.needs_rows


def parametrize_query(name):
    return pytest.mark.parametrize("query", [name])


def labelled_posts(data_dir, table="train_tweets"):
    return brute.filter_labelled(brute.table_posts(data_dir, table))


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[column] for column in columns)
        groups[key if len(key) > 1 else key[0]].append(row)
    return groups


def assert_balanced(posts, holdout_ids, expected_fraction):
    if posts:
        actual_fraction = sum(post.key in holdout_ids for post in posts) / len(posts)
        assert abs(actual_fraction - expected_fraction) <= 2 / math.sqrt(len(posts))


def assert_exact_holdout(posts, holdout_ids):
    for batch in brute.group_by_batch(posts).values():
        size = math.ceil(len(batch) / 5)
        assert sum(post.key in holdout_ids for post in batch) == size
        assert_balanced(batch[: len(batch) // 2], holdout_ids, size / len(batch))
        for label in (0, 4):
            assert_balanced(
                [p for p in batch if p.label == label], holdout_ids, size / len(batch)
            )


@parametrize_query("holdout_split")
def test_holdout_samples_exactly_20_percent_per_batch(rows, data_dir):
    posts = labelled_posts(data_dir)
    assert sorted((r.batch_no, r.row_id, r.label) for r in rows) == [
        post[:3] for post in posts
    ]
    assert_exact_holdout(posts, {row.row_id for row in rows if row.is_test})


@parametrize_query("approx_holdout_split")
def test_approx_holdout_samples_about_20_percent(rows, data_dir):
    posts = labelled_posts(data_dir)
    assert sorted((r.batch_no, r.row_id, r.label) for r in rows) == [
        post[:3] for post in posts
    ]
    by_label = [[post for post in posts if post.label == label] for label in (0, 4)]
    for group in (posts, *by_label, *brute.group_by_batch(posts).values()):
        assert_balanced(group, {row.row_id for row in rows if row.is_test}, 0.2)


def extract_all_terms(rows, data_dir):
    stop_words = brute.stop_list(data_dir)
    return [
        term for row in rows for term in brute.terms(row["feature1"] or "", stop_words)
    ]


@parametrize_query("approx_vocabulary_size")
def test_vocabulary_estimates_are_within_five_percent(rows, data_dir):
    rows = sorted(rows)
    posts = group_rows(brute.table(data_dir, "train_tweets"), "batch_no")
    seen_terms = set()
    assert [row.batch_no for row in rows] == sorted(posts)
    for row in rows:
        batch_terms = extract_all_terms(posts[row.batch_no], data_dir)
        seen_terms.update(batch_terms)
        assert row.n_uses == len(batch_terms)
        assert row.approx_terms == approx(len(set(batch_terms)), rel=0.05)
        assert row.approx_terms_so_far == approx(len(seen_terms), rel=0.05)


@parametrize_query("approx_frequent_terms")
def test_frequent_terms_are_complete_and_within_error_bound(rows, data_dir):
    actual = group_rows(rows, "label")
    posts = group_rows(brute.table(data_dir, "train_tweets"), "feature0")
    assert set(actual) == {0, 4}
    for label, rows in actual.items():
        counts = Counter(extract_all_terms(posts[label], data_dir))
        total = counts.total()
        assert {term for term, n in counts.items() if 1000 * n >= total} <= {
            r.term for r in rows
        }
        for row in rows:
            assert row.n_label_uses == total
            assert (
                counts[row.term]
                >= 0.0005 * total
                >= abs(row.approx_uses - counts[row.term])
            )


@parametrize_query("approx_margin_quantiles")
def test_margin_quantiles_are_within_rank_tolerance(rows, data_dir):
    statement = "WITH ${test_posts}, ${classified} FROM scored WHERE margin IS NOT NULL"
    exact = group_rows(
        run_sql(sql.expand_shared_steps(statement), data_dir).to_pylist(),
        "batch_no",
        "classifier",
    )
    actual = group_rows(sorted(rows), "batch_no", "classifier")
    assert actual.keys() == exact.keys()
    for key, quantiles in actual.items():
        margins = sorted(row["margin"] for row in exact[key])
        assert [row.pct for row in quantiles] == [1, 5, 25, 50, 75, 95, 99]
        assert [row.margin for row in quantiles] == sorted(
            row.margin for row in quantiles
        )
        for row in quantiles:
            lower, upper = (
                bisect.bisect(margins, row.margin + eps) for eps in (-1e-10, 1e-10)
            )
            tolerance = 0.005 * len(margins) + 1
            assert row.n_rows == len(margins) and lower < upper
            assert (
                lower + 1 - tolerance
                <= row.pct * len(margins) / 100
                <= upper + tolerance
            )


@parametrize_query("nb_holdout_predictions")
def test_holdout_predictions_exclude_current_holdout_from_training(rows, data_dir):
    actual = {row.row_id: row for row in rows}
    posts = labelled_posts(data_dir)
    model = brute.NaiveBayes()
    assert_exact_holdout(posts, actual)
    for batch in brute.group_by_batch(posts).values():
        holdout = [post for post in batch if post.key in actual]
        model.learn_all(post for post in batch if post.key not in actual)
        for post in holdout:
            margin = model.margin(post.vector)
            prediction = model.predict(post.vector)
            assert actual[post.key][1:] == approx(
                (post.batch_no, post.label, margin, prediction)
            )
        model.learn_all(holdout)


@pytest.mark.parametrize(
    "query, rule",
    [("pa_partial_fit", brute.PassiveAggressive), ("sgd_partial_fit", brute.HingeSgd)],
)
def test_sharded_training_matches_sequential_accuracy(rows, data_dir, rule):
    actual = {row.row_id: row for row in rows}
    assert actual.keys() == {
        post.key for post in brute.table_posts(data_dir, "test_tweets")
    }
    assert all(
        row.prediction == (4 if row.margin > 1e-9 else 0) for row in actual.values()
    )
    test = labelled_posts(data_dir, "test_tweets")
    accuracy = sum(actual[post.key].prediction == post.label for post in test) / len(
        test
    )
    sequential_accuracy = rule().learn_all(labelled_posts(data_dir)).accuracy(test)
    assert accuracy >= sequential_accuracy - 0.02 - 1 / math.sqrt(len(test))


@parametrize_query("linear_setting_sweep")
def test_linear_hyperparam_sweep_matches_sequential_accuracy(rows, data_dir):
    train = labelled_posts(data_dir)
    test = labelled_posts(data_dir, "test_tweets")
    assert len({(row.classifier, row.setting) for row in rows}) == 6
    for row in rows:
        model_cls = {"PA": brute.PassiveAggressive, "SGD": brute.HingeSgd}[
            row.classifier
        ]
        sequential_accuracy = (
            model_cls(float(row.setting)).learn_all(train).accuracy(test)
        )
        assert row.accuracy >= sequential_accuracy - 0.05 - 1 / math.sqrt(len(test))
        assert (row.n_trained, row.n_tested) == (len(train), len(test))
        assert row.n_tested_4 == sum(post.label == 4 for post in test)


@parametrize_query("online_prequential_metrics")
def test_prequential_metrics_score_each_batch_before_training(rows, data_dir):
    actual = group_rows(sorted(rows), "classifier")
    first_batch, *later_batches = brute.group_by_batch(
        labelled_posts(data_dir)
    ).values()
    for name, model_cls in brute.CLASSIFIERS.items():
        model = model_cls().learn_all(first_batch)
        n_trained = len(first_batch)
        excess_errors = 0
        for row, batch in zip(actual[name], later_batches, strict=True):
            assert (row.batch_no, row.n_trained) == (batch[0].batch_no, n_trained)
            excess_errors += model.n_correct(batch) - row.cm00 - row.cm44
            assert name != "NB" or excess_errors == 0
            n_trained += len(batch)
            model.learn_all(batch)
        assert excess_errors / n_trained <= 0.02 + 1 / math.sqrt(n_trained)


def svm_objective(posts, weights, intercept):
    margins = (
        (brute.dot(p.vector, weights) + intercept) * (p.label / 2 - 1) for p in posts
    )
    return sum(max(0, 1 - m) for m in margins) / len(posts) + 5e-5 * brute.dot(
        weights, weights
    )


@parametrize_query("linear_svm_converged")
def test_converged_svm_objective_is_correct_and_no_worse_than_sgd(rows, data_dir):
    posts = labelled_posts(data_dir)
    weights = {row.feature: row.weight for row in rows}
    intercept = weights.pop(-1)
    assert weights.keys() <= {feature for post in posts for feature in post.vector}
    ((n_rows, objective),) = {(row.n_rows, row.objective) for row in rows}
    assert (n_rows, objective) == approx(
        (len(posts), svm_objective(posts, weights, intercept))
    )

    sample_indices = np.random.default_rng(0).integers(len(posts), size=400_000)
    baseline = brute.HingeSgd().learn_all(posts[index] for index in sample_indices)
    assert (
        objective <= svm_objective(posts, baseline.weights, baseline.intercept) + 0.02
    )


def centres_from_rows(rows):
    by_cluster = group_rows(rows, "cluster")
    return [
        {row.feature: row.value for row in by_cluster[cluster]} for cluster in (0, 1)
    ]


def first_batch_with_distinct_vectors(posts):
    return next(
        batch_no
        for batch_no, batch in brute.group_by_batch(posts).items()
        if len({frozenset(post.vector.items()) for post in batch if post.vector}) > 1
    )


@parametrize_query("kmeans_seed")
def test_initial_centres_are_distinct_posts_from_first_eligible_batch(rows, data_dir):
    posts = brute.table_posts(data_dir, "train_tweets")
    candidates = {
        p.key: p.vector
        for p in brute.group_by_batch(posts)[first_batch_with_distinct_vectors(posts)]
    }
    seeds = {row.cluster: candidates[row.row_id] for row in rows}
    assert {row.batch_no for row in rows} == {first_batch_with_distinct_vectors(posts)}
    assert (
        centres_from_rows(rows) == [approx(seeds[0]), approx(seeds[1])]
        and seeds[0] != seeds[1]
    )


def assert_centres(rows, centres, counts):
    assert centres_from_rows(rows) == [approx(centre) for centre in centres]
    assert all(row.n_rows == counts[row.cluster] for row in rows)


@parametrize_query("kmeans_partial_fit")
def test_mini_batch_kmeans_resumes_from_stored_centres(rows, data_dir):
    counts, centres = brute.load_stored_model(data_dir, "KM")
    for batch in brute.group_by_batch(
        brute.table_posts(data_dir, "train_tweets")
    ).values():
        centres, counts = brute.kmeans_step(centres, counts, batch)
    assert_centres(rows, centres, counts)


def replay_kmeans_training(rows, data_dir):
    """Rerun k-means on the training feed, seeded with the records referenced in `rows`."""
    feed = brute.feed_posts(data_dir, "train_feed")
    first_batch = first_batch_with_distinct_vectors(feed)
    candidates = {
        post.key: post.vector for post in brute.group_by_batch(feed)[first_batch]
    }
    seeds = {row.cluster: candidates[row.start_line_id, row.start_pos] for row in rows}
    centres, counts = [seeds[0], seeds[1]], [0, 0]
    assert all(centres) and centres[0] != centres[1]
    for batch_no, batch in brute.group_by_batch(feed).items():
        if batch_no >= first_batch:
            centres, counts = brute.kmeans_step(centres, counts, batch)
    return centres, counts


def cluster_accuracy(posts, assignments):
    return np.mean(
        [cluster == (post.label != 4) for post, cluster in zip(posts, assignments)]
    )


@parametrize_query("kmeans_converged")
def test_kmeans_stops_when_assignments_converge(rows, data_dir):
    posts = sorted(
        brute.table_posts(data_dir, "train_tweets"), key=lambda post: post.key
    )
    vectors, (_, centres) = [post.vector for post in posts], brute.load_stored_model(
        data_dir, "KM"
    )
    assignments = None
    for n_iterations in range(1, 31):
        previous, assignments = assignments, np.array(
            brute.assign_clusters(vectors, centres)
        )
        centres, _ = brute.update_centres(centres, [0, 0], vectors, assignments)
        if n_iterations > 1 and 1000 * np.count_nonzero(previous != assignments) <= len(
            posts
        ):
            break
    rows = sorted(rows)
    distances = [
        dists[c] for dists, c in zip(brute.sq_distances(vectors, centres), assignments)
    ]
    assert [(r.row_id, r.cluster) for r in rows] == [
        (p.key, c) for p, c in zip(posts, assignments)
    ]
    assert [row.sq_distance for row in rows] == approx(distances)
    assert {row.n_rounds for row in rows} == {n_iterations}


@parametrize_query("kmeans_k_sweep")
def test_kmeans_sweep_converges_for_every_k(rows, data_dir):
    rows_by_k = group_rows(sorted(rows), "k")
    posts = sorted(
        brute.table_posts(data_dir, "train_tweets"), key=lambda post: post.key
    )
    vectors = [post.vector for post in posts]
    assert list(rows_by_k) == [2, 4, 8]
    for k, rows in rows_by_k.items():
        assignments = [row.cluster for row in rows]
        centres, sizes = brute.update_centres([{}] * k, [0] * k, vectors, assignments)
        distances = np.array(brute.sq_distances(vectors, centres))
        assigned_distances = distances[np.arange(len(posts)), assignments]
        assert [row.row_id for row in rows] == [post.key for post in posts] and all(
            sizes
        )
        assert [row.sq_distance for row in rows] == approx(assigned_distances, abs=1e-9)
        assert np.mean(assigned_distances > distances.min(axis=1) + 1e-9) <= 0.01
        assert sorted(sizes)[-2] >= len(posts) / 100


@parametrize_query("cluster_silhouette")
def test_silhouette_matches_pairwise_reference(rows, data_dir):
    vectors = [post.vector for post in brute.table_posts(data_dir, "test_tweets")]
    _, centres = brute.load_stored_model(data_dir, "KM")
    assignments = np.array(brute.assign_clusters(vectors, centres))
    gram = brute.pairwise_dot_products(vectors, vectors)
    distances = gram.diagonal()[:, None] + gram.diagonal() - 2 * gram
    centre_distances = np.array(brute.sq_distances(vectors, centres))
    expected = []
    for cluster in (0, 1):
        mask = assignments == cluster
        a = distances[mask][:, mask].sum(axis=1) / (mask.sum() - 1)
        b = distances[mask][:, ~mask].mean(axis=1)
        score = np.mean((b - a) / np.maximum(a, b))
        expected.append(
            approx((cluster, mask.sum(), centre_distances[mask, cluster].sum(), score))
        )
    assert sorted(map(tuple, rows)) == expected


def assert_projection(rows, exact, singular_values):
    """Check the projected components against `exact` and return them as an array.

    A component must match up to sign if its singular value differs from all others by more
    than 2%. Components beyond the matrix rank must be zero.
    """
    actual = np.array([(row.pca1, row.pca2, row.pca3) for row in rows])
    for axis, sigma in enumerate(singular_values[:3]):
        error = min(
            np.linalg.norm(actual[:, axis] - sign * exact[:, axis]) for sign in (1, -1)
        )
        if sigma == 0:
            assert actual[:, axis] == approx(0, abs=1e-6)
        elif np.count_nonzero(np.abs(singular_values - sigma) <= 0.02 * sigma) == 1:
            assert error <= 0.05 * np.linalg.norm(exact[:, axis])
    return actual


@parametrize_query("svd_project")
def test_svd_is_fitted_per_batch(rows, data_dir):
    actual = group_rows(sorted(rows), "batch_no")
    by_batch = brute.group_by_batch(brute.table_posts(data_dir, "test_tweets"))
    assert actual.keys() == by_batch.keys()
    for batch_no, batch in by_batch.items():
        vectors = [post.vector for post in batch]
        exact, singular_values = brute.project(vectors, vectors)
        assert [row.row_id for row in actual[batch_no]] == [post.key for post in batch]
        scores = assert_projection(actual[batch_no], exact, singular_values)
        assert scores.T @ scores == approx(
            np.diag(singular_values[:3] ** 2), rel=0.02, abs=1e-6
        )


@parametrize_query("svd_shared_axes")
def test_svd_projects_test_posts_onto_training_components(rows, data_dir):
    rows = sorted(rows, key=lambda r: (r[1], r[0]))
    train, test = (
        brute.table_posts(data_dir, f"{split}_tweets") for split in ("train", "test")
    )
    exact, singular_values = brute.project(
        [p.vector for p in train], [p.vector for p in test]
    )
    assert [row.row_id for row in rows] == [post.key for post in test]
    assert_projection(rows, exact, singular_values)
    (sigmas,) = {(row.sigma1, row.sigma2, row.sigma3) for row in rows}
    assert sigmas == approx(singular_values[:3], rel=0.01)
