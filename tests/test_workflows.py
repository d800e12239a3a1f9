"""Validate end-to-end workflows against Python reference implementations."""

import math

import pytest
from pytest import approx

from moodmill.plans import sql, tuning
from tests import bruteforce as brute
from tests.helpers import run_sql

pytestmark = pytest.mark.needs_rows


def compute_accuracy(predictions, posts):
    return sum(predictions[post.key] == post.label for post in posts) / len(posts)


@pytest.mark.parametrize("query", ["tune_train_score_classifiers"])
def test_classifiers_are_trained_with_best_hyperparams(spark, rows, data_dir):
    actual = {(row.line_id, row.pos): row for row in rows}
    ((n_trained, *params),) = {
        (r.n_trained, r.nb_alpha, r.sgd_alpha, r.pa_c) for r in rows
    }
    cv_results = run_sql(
        sql.load_query_sql("nb_cross_validation"), data_dir
    ).to_pylist()
    trials = tuning.linear_setting_sweep(spark, data_dir).collect()

    def get_best_param(name, tie_break_sign):
        candidates = (trial for trial in trials if trial.classifier == name)
        return max(
            candidates,
            key=lambda t: (t.cm00 + t.cm44, tie_break_sign * float(t.setting)),
        ).setting

    assert params == [
        next(r["alpha"] for r in cv_results if r["is_best"]),
        get_best_param("SGD", 1),
        get_best_param("PA", -1),
    ]

    train, test = (
        brute.feed_posts(data_dir, f"{split}_feed") for split in ("train", "test")
    )
    train, labelled_test = brute.filter_labelled(train), brute.filter_labelled(test)
    assert n_trained == len(train) and len(rows) == len(test)
    nb_model, *linear_models = (
        model_cls(float(p)).learn_all(train)
        for model_cls, p in zip(brute.CLASSIFIERS.values(), params)
    )
    for post in test:
        assert actual[post.key].nb_margin == approx(nb_model.margin(post.vector))
        assert actual[post.key].nb_prediction == nb_model.predict(post.vector)
    for column, baseline in zip(("sgd_prediction", "pa_prediction"), linear_models):
        accuracy = compute_accuracy(
            {key: row[column] for key, row in actual.items()}, labelled_test
        )
        assert accuracy >= baseline.accuracy(labelled_test) - 0.05 - 1 / math.sqrt(
            len(labelled_test)
        )


@pytest.mark.parametrize("query", ["cluster_corpus_then_feed"])
def test_feed_incrementally_updates_centres_fitted_on_corpus(rows, data_dir):
    actual = {
        row.post_id if row.origin == "corpus" else (row.post_id, row.pos): row
        for row in rows
    }
    corpus = brute.table_posts(data_dir, "train_tweets")
    feed = brute.feed_posts(data_dir, "train_feed")
    assert len(rows) == len(corpus) + len(feed)

    def assert_assignments(posts, clusters, centres):
        distances = brute.sq_distances([post.vector for post in posts], centres)
        for post, cluster, dists in zip(posts, clusters, distances):
            assert actual[post.key][3:] == approx(
                (post.batch_no, cluster, dists[cluster]), abs=1e-9
            )

    vectors = [post.vector for post in corpus]
    clusters = [actual[post.key].cluster for post in corpus]
    centres, counts = brute.update_centres([{}] * 8, [0] * 8, vectors, clusters)
    assert all(counts)
    n_reassigned = sum(
        a != b for a, b in zip(clusters, brute.assign_clusters(vectors, centres))
    )
    assert n_reassigned <= len(corpus) / 100
    assert_assignments(corpus, clusters, centres)
    for batch in brute.group_by_batch(feed).values():
        assert_assignments(
            batch,
            brute.assign_clusters([post.vector for post in batch], centres),
            centres,
        )
        centres, counts = brute.kmeans_step(centres, counts, batch)


@pytest.mark.parametrize("query", ["multiclass_train_then_score"])
def test_multiclass_workflow_trains_and_scores_all_classes(rows, data_dir):
    train, test = (
        brute.feed_posts(data_dir, f"{split}_feed") for split in ("train", "test")
    )
    train, labelled_test = (
        [post for post in posts if post.label is not None] for posts in (train, test)
    )
    classes = sorted({post.label for post in train})
    nb_model = brute.NaiveBayes().learn_all(train)
    actual = {(row.line_id, row.pos, row.class_label): row for row in rows}
    assert len(classes) > 2 and len(rows) == len(test) * len(classes)
    for post in test:
        class_rows = [actual[*post.key, label] for label in classes]
        assert [row.nb_score for row in class_rows] == approx(
            [nb_model.score(post.vector, c) for c in classes]
        )
        for name in ("nb", "sgd", "pa"):
            max_score = max(row[f"{name}_score"] for row in class_rows)
            expected_label = next(
                row.class_label
                for row in class_rows
                if row[f"{name}_score"] >= max_score - 1e-9
            )
            assert {row[f"{name}_prediction"] for row in class_rows} == {expected_label}

    for name in ("SGD", "PA"):
        one_vs_rest = {
            label: brute.CLASSIFIERS[name]().learn_all(
                p._replace(label=4 * (p.label == label)) for p in train
            )
            for label in classes
        }
        sequential = {
            p.key: max(classes, key=lambda c: one_vs_rest[c].margin(p.vector))
            for p in labelled_test
        }
        sharded = {row[:2]: row[f"{name.lower()}_prediction"] for row in rows}
        tolerance = 0.03 + 1 / math.sqrt(len(labelled_test))
        assert (
            compute_accuracy(sharded, labelled_test)
            >= compute_accuracy(sequential, labelled_test) - tolerance
        )
