import re

import pytest
from pytest import approx

from moodmill.functions import metrics
from moodmill.models import NB, Model, ModelKey
from moodmill.operators import bayes, features, joins, scoring
from moodmill.plans.inputs import TEST, Inputs
from moodmill.storage.tables import create_small_table
from tests.bruteforce import vector
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
    make_vectors,
    make_weights,
)


def test_join_fallbacks_for_large_models_produce_same_scores(
    spark, handmade_dir, monkeypatch
):
    inputs = Inputs(spark, handmade_dir)
    vectors_df = inputs.vectors(TEST)
    models = inputs.classifiers()
    no_join_df = scoring.classify(vectors_df, models)
    assert "Join" not in get_physical_plan(no_join_df)

    monkeypatch.setattr(scoring, "MAX_SHIPPED_WEIGHTS", 0)
    assert_same_rows(scoring.classify(vectors_df, models), no_join_df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_join_df = scoring.classify(vectors_df, models)
        assert "Broadcast" not in get_physical_plan(shuffle_join_df)
        assert_same_rows(shuffle_join_df, no_join_df)


def test_streaming_scoring_rejects_models_over_weight_limit(
    spark, handmade_dir, monkeypatch
):
    monkeypatch.setattr(scoring, "MAX_SHIPPED_WEIGHTS", 0)
    inputs = Inputs(spark, handmade_dir)
    with pytest.raises(ValueError, match="too many"):
        scoring.classify(
            features.vectorize(inputs.post_stream(TEST), ()), inputs.classifiers()
        )


def test_rejects_model_with_mismatched_feature_dimension(spark):
    with pytest.raises(ValueError, match="does not fit"):
        scoring.classify(
            make_vectors(spark, ["good"], bits=20), [Model.blank(ModelKey(NB))]
        )


def test_shuffle_join_salts_skewed_feature(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    features_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id div 3 AS row_id",
        "int(if(id % 3 = 0, 0, id % 500)) AS feature",
        "1D AS value",
    )
    weights_df = spark.range(500).selectExpr("int(id) AS feature", "2D AS weight")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        products_df = scoring.join_dot_products(features_df, weights_df, ["weight"])
        assert {row.weight for row in products_df.collect()} == {6.0}
        assert re.search(
            r"hashpartitioning\(feature#\d+, salt#", get_physical_plan(products_df)
        )


@pytest.mark.parametrize("rows, prediction", [((0, 0), 0), ((3, 0), 0), ((0, 3), 4)])
def test_naive_bayes_scores_unseen_label_as_null_and_prefers_seen_label(
    spark, rows, prediction
):
    weights = make_weights(*(vector("good") if n else {} for n in rows))
    scored_df = bayes.predict(
        Model(ModelKey(NB), weights, rows), make_vectors(spark, ["good", ""])
    )
    for row in scored_df.collect():
        assert (row.margin, row.prediction) == (None, prediction)
        assert [score is not None for score in (row.score_0, row.score_4)] == [
            n > 0 for n in rows
        ]


def test_assigns_ties_to_lowest_cluster_id_and_unseen_terms_to_min_norm_centre(spark):
    vectors_df = make_vectors(spark, ["cat dog", "dog", "fish", ""])
    equal_norm_df = scoring.assign_clusters(
        vectors_df, make_weights(vector("cat"), vector("dog"))
    )
    assert collect_sorted_tuples(equal_norm_df, "row_id", "cluster") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 0),
    ]
    unequal_norm_df = scoring.assign_clusters(
        vectors_df, make_weights(vector("cat"), vector("dog")) * [1.0, 0.5]
    )
    assert collect_sorted_tuples(unequal_norm_df, "row_id", "cluster", "sq_distance")[
        2:
    ] == [(2, 1, 1.25), (3, 1, 0.25)]


@pytest.mark.parametrize(
    "counts, expected",
    [
        ((3, 1, 2, 4), (0.7, 0.75, 2 / 3, 0.6, 0.8, 2 / 3, 8 / 11)),
        ((0, 1, 0, 3), (0.75, 0, 1, 0, 0.75, None, 6 / 7)),
        ((0, 0, 0, 2), (1, 0, 1, 0, 1, None, 1)),
    ],
)
def test_metrics_from_confusion_counts(spark, counts, expected):
    counts_df = create_small_table(spark, [counts], metrics.CONFUSION_SCHEMA)
    assert tuple(counts_df.select(*metrics.class_metrics().values()).first()) == approx(
        expected
    )
