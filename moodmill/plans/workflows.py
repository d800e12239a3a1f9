"""End-to-end workflows for hyperparameter tuning, model selection, training and feed scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions import metrics
from moodmill.models import CLASSIFIERS, NB, PA, SGD, classifier_keys
from moodmill.operators import profiling
from moodmill.plans import tuning
from moodmill.plans.inputs import TEST, TRAIN, Inputs
from moodmill.settings import LABELS
from moodmill.sources import feeds
from moodmill.storage.model_store import ModelStore, key_of
from moodmill.storage.staging import store
from moodmill.streaming import classifiers, clusters, records
from moodmill.streaming.batches import Limits

CORPUS_CLUSTERS = 8

# Each classifier's hyperparameter name, and the fallback smoothing if there is no data to tune on.
SETTING_NAMES = {NB: "nb_alpha", SGD: "sgd_alpha", PA: "pa_c"}
UNTUNED_SMOOTHING = "1"


def _build_trained_store(inputs: Inputs, training: classifiers.Training) -> ModelStore:
    models = inputs.empty_store()
    log_dir = inputs.new_folder("training-log")
    classifiers.train_classifiers(
        inputs.feed(TRAIN), models, log_dir, inputs.stop_words, training=training
    )
    return models


def _classify_test_feed(inputs: Inputs, models: ModelStore) -> DataFrame:
    output_dir = inputs.new_folder("verdicts")
    return records.classify_feed(
        inputs.feed(TEST), models, classifier_keys(), output_dir, inputs.stop_words
    ).read()


def _get_classification(classifier: str) -> Column:
    return F.col("verdicts")[CLASSIFIERS.index(classifier)]


def _select_best_settings(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Save the tuning trials and return each classifier's best hyperparameter value.

    Ties are broken in favour of stronger regularisation.
    """
    nb_trials = store(tuning.nb_cross_validation(spark, data_dir), "smoothing-trials")
    linear_trials = store(tuning.linear_setting_sweep(spark, data_dir), "linear-trials")
    reg_strength = F.col("setting").cast("double") * F.when(
        F.col("classifier") == PA, -1
    ).otherwise(1)
    best_value = F.max_by("setting", F.struct(metrics.n_correct(), reg_strength))
    best_alpha = nb_trials.filter("is_best").select(F.max("alpha")).first()[0]
    best_linear_params = dict(
        linear_trials.groupBy("classifier").agg(best_value).collect()
    )
    return {NB: best_alpha or UNTUNED_SMOOTHING} | best_linear_params


def tune_train_score_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune hyperparameters on stored posts, train on the training feed, and score the test feed."""
    inputs = Inputs(spark, data_dir)
    params = _select_best_settings(spark, data_dir)
    config = classifiers.Training(
        **{SETTING_NAMES[c]: float(params[c]) for c in CLASSIFIERS}
    )
    columns = {"n_trained": _get_classification(NB)["n_trained"]}
    for name in CLASSIFIERS:
        columns[SETTING_NAMES[name]] = F.lit(params[name])
        columns[f"{name.lower()}_margin"] = _get_classification(name)["margin"]
        columns[f"{name.lower()}_prediction"] = _get_classification(name)["prediction"]
    classified = _classify_test_feed(inputs, _build_trained_store(inputs, config))
    return classified.withColumns(columns).select("line_id", "pos", "label", *columns)


def promote_and_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test feed with each classifier's most accurate stored model, restarting once."""
    inputs = Inputs(spark, data_dir)
    version = F.struct(
        F.col("classifier").alias("model"), "feature_bits", "batch_size", "model_id"
    )
    best_version = F.max_by(version, F.struct(metrics.n_correct(), "model_id")).alias(
        "best"
    )
    ranking = tuning.stored_model_grid_eval(spark, data_dir)
    promoted = store(
        ranking.groupBy("classifier").agg(best_version).select("best.*"), "promoted"
    )
    keys = list(map(key_of, sorted(promoted.collect())))
    output_dir = inputs.new_folder("verdicts")
    for time_limit in (0, None):
        table = records.classify_feed(
            inputs.feed(TEST),
            inputs.catalog,
            keys,
            output_dir,
            inputs.stop_words,
            time_limit,
        )
    model_cols = ["classifier", "model_id", "feature_bits", "batch_size"]
    predictions = table.read().select("line_id", "pos", "label", F.inline("verdicts"))
    return predictions.select(
        "line_id", "pos", *model_cols, "label", "margin", "prediction"
    )


def cluster_corpus_then_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored posts and then the feed, restarting once, and return the assignments."""
    inputs = Inputs(spark, data_dir)
    store_root = inputs.empty_store().root
    output_dir = inputs.new_folder("assignments")
    for limits in (Limits(batches=1), Limits()):
        assignments = clusters.cluster_corpus_and_feed(
            CORPUS_CLUSTERS,
            inputs.posts(TRAIN),
            inputs.feed(TRAIN),
            ModelStore(spark, store_root),
            output_dir,
            inputs.stop_words,
            limits=limits,
        )
    return assignments


def multiclass_train_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the classes found in the training feed and score the test feed for each class."""
    inputs = Inputs(spark, data_dir)
    classes = profiling.collect_classes(feeds.decode(inputs.feed_lines(TRAIN)))
    models = _build_trained_store(
        inputs, classifiers.Training(classes=classes or LABELS)
    )
    log_dir = inputs.new_folder("evaluation-log")
    classifiers.evaluate_by_class(inputs.feed(TEST), models, log_dir, inputs.stop_words)

    exploded_classes = F.posexplode(F.lit(list(classes)).cast("array<int>")).alias(
        "slot", "class_label"
    )
    scores = (
        F.get(_get_classification(c)["scores"], "slot").alias(f"{c.lower()}_score")
        for c in CLASSIFIERS
    )
    predictions = (
        _get_classification(c)["prediction"].alias(f"{c.lower()}_prediction")
        for c in CLASSIFIERS
    )
    per_class = _classify_test_feed(inputs, models).select("*", exploded_classes)
    return per_class.select(
        "line_id", "pos", "class_label", "label", *scores, *predictions
    )
