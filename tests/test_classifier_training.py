import copy
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from moodmill.functions.draws import random_long
from moodmill.models import NB, PA, SGD, Model, ModelKey, classifier_keys
from moodmill.operators import (
    bayes,
    blocks,
    features,
    online,
    rebatching,
    rules,
    scoring,
    svm,
)
from moodmill.settings import SHARD_ROWS
from moodmill.sources import tables
from moodmill.storage.tables import create_small_table
from tests import bruteforce as brute
from tests import odd_tables
from tests.helpers import (
    weights_to_dict,
    measure_peak_bytes,
    get_physical_plan,
    make_posts,
    session_settings,
    collect_sorted_tuples,
)

BLANK_MODELS = [Model.blank(key) for key in classifier_keys()]


def make_batches(spark, *sizes):
    """Create labelled batches of the given sizes, each including one post with no terms."""
    rng = random.Random(3)
    posts_df = make_posts(spark, [])
    for batch_no, size in enumerate(sizes, 1):
        records = [(4, "!!!"), *odd_tables.records(rng, size - 1)]
        posts_df = posts_df.union(
            make_posts(spark, records, batch_no, first_id=batch_no * 10_000)
        )
    return posts_df


def assert_same_models(actual, expected):
    for actual_model, expected_model in zip(actual, expected, strict=True):
        assert (actual_model.rows, actual_model.intercepts) == (
            expected_model.rows,
            approx(expected_model.intercepts),
        )
        for slot in range(actual_model.weights.n_slots):
            assert weights_to_dict(actual_model.weights, slot) == approx(
                weights_to_dict(expected_model.weights, slot)
            )


def test_single_shard_matches_sequential_training(spark):
    posts = make_batches(spark, 200, 1, 150)
    _, *linear_models = online.fit_in_batch_order(BLANK_MODELS, posts, ())
    for model in linear_models:
        sequential = brute.CLASSIFIERS[model.key.model]()
        for post in posts.orderBy("batch_no", random_long("shard")).collect():
            sequential.learn(brute.vector(post.text), post.label)
        assert weights_to_dict(model.weights) == approx(dict(sequential.weights))
        assert (*model.intercepts, model.n_learned) == (
            approx(sequential.intercept),
            351,
        )


def reference_shard_average(initial_model, shards):
    """Train a model copy per shard, then average each bucket over the shards that contain it."""
    shard_models = [
        (copy.deepcopy(initial_model).learn_all(shard), shard) for shard in shards
    ]
    n_rows = sum(map(len, shards))
    merged = copy.deepcopy(initial_model)
    scale = (
        sum(
            getattr(trained, "scale", 1) * len(shard) for trained, shard in shard_models
        )
        / n_rows
    )
    weights = merged.unscaled if hasattr(merged, "scale") else merged.weights
    for bucket in {
        *weights,
        *(b for shard in shards for post in shard for b in post.vector),
    }:
        old_weight = weights[bucket]
        deltas = [
            (
                trained.weights.get(bucket, 0)
                - getattr(trained, "scale", 1) * old_weight,
                len(shard),
            )
            for trained, shard in shard_models
            if any(bucket in post.vector for post in shard)
        ]
        n_contributing_rows = sum(n for _, n in deltas)
        weights[bucket] = scale * old_weight + sum(
            delta * n / n_contributing_rows for delta, n in deltas
        )
    merged.intercept = (
        sum(trained.intercept * len(shard) for trained, shard in shard_models) / n_rows
    )
    merged.step = getattr(initial_model, "step", 0) + math.ceil(n_rows / len(shards))
    return merged


def test_sharded_models_match_reference_and_differ_by_hyperparameter(spark):
    sizes, shard_rows = (2_000, 300), 20
    hyperparams = [(PA, 0.01), (PA, 0.1), (PA, 1.0), (SGD, 1e-4), (SGD, 1e-2)]
    posts = make_batches(spark, *sizes)
    blank_models = [
        Model.blank(ModelKey(name), setting=hyperparam)
        for name, hyperparam in hyperparams
    ]
    models = online.fit_in_batch_order(blank_models, posts, (), shard_rows)

    sized_df = posts.withColumn("n_part", F.lit(list(sizes))[F.col("batch_no") - 1])
    shards = {1: {}, 2: {}}
    sharded_df = sized_df.withColumn("shard", online.shard_number(shard_rows))
    for post in sharded_df.orderBy(random_long("shard")).collect():
        reference_post = brute.Post(
            post.batch_no, post.row_id, post.label, brute.vector(post.text)
        )
        shards[post.batch_no].setdefault(post.shard, []).append(reference_post)
    assert len(shards[1]) == 100
    for model, (name, hyperparam) in zip(models, hyperparams):
        expected = brute.CLASSIFIERS[name](hyperparam)
        for batch in shards.values():
            expected = reference_shard_average(expected, list(batch.values()))
        actual = weights_to_dict(model.weights)
        assert {b: actual.get(b, 0) for b in expected.weights} == approx(
            dict(expected.weights)
        )
        assert (*model.intercepts, model.steps) == (
            approx(expected.intercept),
            expected.step,
        )
    assert len(
        {round(model.weights.squared_lengths()[0], 6) for model in models}
    ) == len(models)


def test_sharded_training_is_invariant_to_partitioning_and_resuming(spark, monkeypatch):
    posts = make_batches(spark, 3000, 700)
    expected = online.fit_in_batch_order(BLANK_MODELS, posts, (), shard_rows=100)
    assert_same_models(
        expected[:1],
        [bayes.partial_fit(BLANK_MODELS[0], features.vectorize(posts, ()))],
    )

    monkeypatch.setattr(online, "ROWS_PER_PARTITION", 250)
    monkeypatch.setattr(online, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(blocks, "MAX_FETCHED_VALUES", 0)
    monkeypatch.setattr(scoring, "MAX_SHIPPED_WEIGHTS", 0)
    models = BLANK_MODELS
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        for batch_no in (1, 2):
            batch = posts.filter(F.col("batch_no") == batch_no).repartition(5)
            models = online.fit_in_batch_order(models, batch, (), shard_rows=100)
    assert_same_models(models, expected)


def test_blocks_are_recomputed_identically_after_cache_loss(spark):
    posts = make_batches(spark, 2000).withColumns(
        {"part": F.lit(0), "n_part": F.lit(2000)}
    )
    with online.shard_posts(posts, 2000, (), 18) as shards:
        before = online.learn_batch(BLANK_MODELS, shards)
        shards.table.unpersist(blocking=True)
        after = online.learn_batch(BLANK_MODELS, shards)
    assert_same_models([step.model for step in after], [step.model for step in before])


def test_shard_count_scales_with_batch_size(spark):
    posts = spark.range(5_000).toDF("row_id")
    for n_shards in (1, 5, 10**9):
        sized_df = posts.withColumn("n_part", F.lit(n_shards * SHARD_ROWS))
        max_shard = sized_df.select(F.max(online.shard_number())).first()[0]
        assert 0.99 * (n_shards - 1) <= max_shard < n_shards


@pytest.mark.parametrize("name, setting", [(PA, 0), (SGD, 1), (NB, -1)])
def test_invalid_hyperparameters_are_rejected(name, setting):
    with pytest.raises(ValueError):
        Model.blank(ModelKey(name), setting=setting)


def test_prequential_prediction_does_not_truncate_long_documents(spark):
    rng = random.Random(8)
    texts = [
        " ".join(text for _, text in odd_tables.records(rng, n))
        for n in (5_000, 1, 300, 9_000, 2, 40)
    ]
    documents_df = create_small_table(
        spark, enumerate(texts), "doc_id long, body string"
    )
    posts = tables.select_posts(
        documents_df,
        F.col("doc_id"),
        F.expr("doc_id div 2"),
        F.expr("4 * (doc_id % 2)"),
        F.col("body"),
    )
    actual = bayes.predict_prequential(
        features.vectorize(posts, ()), only=F.col("batch_no") > 0
    )
    reference_posts = [
        brute.Post(n // 2, n, 4 * (n % 2), brute.vector(text))
        for n, text in enumerate(texts)
    ]
    margins = [
        brute.NaiveBayes().learn_all(reference_posts[: 2 * p.batch_no]).margin(p.vector)
        for p in reference_posts[2:]
    ]
    assert [
        margin for _, margin in collect_sorted_tuples(actual, "row_id", "margin")
    ] == approx(margins)


def fit_svm(spark, records, **fit_kwargs):
    with blocks.packed(features.vectorize(make_posts(spark, records), ())) as packed:
        return svm.fit_svm(packed, ModelKey(SGD), **fit_kwargs)


def test_svm_bounds_are_consistent_with_grid_search_minimum(spark):
    record_counts = {
        (4, "good"): 30,
        (0, "good"): 5,
        (0, "bad"): 10,
        (4, "bad"): 4,
        (4, ""): 6,
    }
    fit = fit_svm(
        spark,
        [record for record, n in record_counts.items() for _ in range(n)],
        penalty=0.05,
    )

    w_good, w_bad, intercept = np.meshgrid(*[np.linspace(-2.5, 2.5, 101)] * 3)
    margins = {"good": w_good + intercept, "bad": w_bad + intercept, "": intercept}
    losses = sum(
        n * (1 - (y / 2 - 1) * margins[text]).clip(0)
        for (y, text), n in record_counts.items()
    )
    minimum = (losses / 55 + 0.025 * (w_good**2 + w_bad**2)).min()
    assert fit.lower_bound <= minimum + 1e-12
    assert fit.objective <= fit.lower_bound + 0.02


def test_single_label_svm_has_near_zero_loss(spark):
    fit = fit_svm(spark, [(0, "bad"), (0, "")])
    assert fit.objective <= 0.02 and fit.model.rows == (2, 0)


def test_rebatched_posts_are_scored_across_segments(spark, monkeypatch):
    monkeypatch.setattr(rebatching, "MIN_SEGMENT_ROWS", 1)
    posts_df = make_batches(spark, 40, 33)
    rows = collect_sorted_tuples(posts_df, "batch_no", "row_id", "label", "text")
    posts = [brute.Post(*row[:3], brute.vector(row[3])) for row in rows]
    expected = []
    for size in (1, 4, 6):
        for step, start in enumerate(range(size, len(posts), size), 2):
            model = brute.CLASSIFIERS[NB]().learn_all(posts[:start])
            expected.append((size, step, model.n_correct(posts[start : start + size])))
    actual = rebatching.sweep_batch_sizes(posts_df, (), (1, 4, 6))
    assert collect_sorted_tuples(actual, "batch_size", "step", "n_correct") == expected


def test_block_training_does_not_allocate_nnz_by_hyperplane_matrix():
    n_rows, nnz_per_row, n_planes = 8_000, 50, 24
    rows = np.arange(n_rows)
    entries = np.arange(n_rows * nnz_per_row)
    offsets = np.arange(n_rows + 1) * nnz_per_row
    values = np.full(len(entries), 0.1)
    block = blocks.Block(
        0, rows % 2 * 4, rows % 2, offsets, entries % 100, values, np.arange(100)
    )
    planes = [rules.PassiveAggressive(0.1)] * n_planes, np.full(n_planes, 4)
    initial_params = np.zeros((100, n_planes)), np.zeros(n_planes)
    assert (
        measure_peak_bytes(lambda: rules.train_shards(block, *planes, *initial_params))
        < values.nbytes * n_planes
    )


def test_out_of_fold_prediction_uses_no_join(spark):
    vectors = features.vectorize(make_batches(spark, 40), ())
    actual = bayes.predict_out_of_fold(vectors, 2, {"0.1": 0.1})
    assert "Join" not in get_physical_plan(actual)
    blank_model = Model.blank(ModelKey(NB), setting=0.1)
    model = bayes.partial_fit(blank_model, vectors.filter("row_id % 2 = 1"))
    expected = bayes.predict(model, vectors.filter("row_id % 2 = 0"))
    margins = dict(collect_sorted_tuples(actual.filter("fold = 0"), "row_id", "margin"))
    assert margins == approx(dict(collect_sorted_tuples(expected, "row_id", "margin")))
