"""Classifier training on stored posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.labels import is_labelled
from moodmill.models import NB, PA, SGD, Model, ModelKey
from moodmill.operators import (
    bayes,
    experiments,
    features,
    model_reports,
    online,
    sampling,
    scoring,
    svm,
)
from moodmill.operators.blocks import packed
from moodmill.plans.inputs import TEST, TRAIN, Inputs
from moodmill.storage.reuse import cached, checkpoint

# Sentinel `feature` index used to list a linear model's intercept alongside its weights.
INTERCEPT_ROW = -1


def nb_partial_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored naive Bayes model with the training posts and read back the new version."""
    inputs = Inputs(spark, data_dir)
    store = inputs.filled_store()
    (stored_model,) = store.load_current(ModelKey(NB))
    store.save([bayes.partial_fit(stored_model, inputs.labelled_vectors(TRAIN))])
    return model_reports.get_current_masses(store, stored_model.key)


def _train_one_pass_and_predict(inputs: Inputs, name: str) -> DataFrame:
    posts = inputs.stored_posts(TRAIN).filter(is_labelled())
    models = online.fit_in_batch_order(
        [Model.blank(ModelKey(name))], posts, inputs.stop_words
    )
    inputs.empty_store().save(models)
    predictions = scoring.classify(inputs.vectors(TEST), models)
    return predictions.select("row_id", "label", "margin", "prediction")


def pa_partial_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a passive-aggressive classifier in one pass, save it, and score the test posts."""
    return _train_one_pass_and_predict(Inputs(spark, data_dir), PA)


def sgd_partial_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM with one pass of SGD, save it, and score the test posts."""
    return _train_one_pass_and_predict(Inputs(spark, data_dir), SGD)


def linear_svm_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM to convergence and save it as a baseline for the one-pass models."""
    inputs = Inputs(spark, data_dir)
    with packed(inputs.labelled_vectors(TRAIN)) as blocks:
        fit_result = svm.fit_svm(blocks, ModelKey(SGD))
    store = inputs.empty_store()
    store.save([fit_result.model])
    intercept = store.versions().select(F.lit(INTERCEPT_ROW), F.get("intercepts", 0))
    return (
        store.weights()
        .select("feature", "weight")
        .union(intercept)
        .withColumn("n_rows", F.lit(fit_result.model.n_learned).cast("long"))
        .withColumn("objective", F.lit(fit_result.objective))
        .filter("n_rows > 0")
    )


def nb_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes batch by batch and return the prediction for each held-out post."""
    inputs = Inputs(spark, data_dir)
    split_posts = sampling.with_holdout(inputs.labelled_posts(TRAIN))
    vectors = features.vectorize(split_posts, inputs.stop_words)
    order_cols = ["batch_no", "is_test"]
    with cached(vectors.select("row_id", *order_cols, "label", "vector")) as posts:
        predictions = bayes.predict_prequential(
            posts, order_cols, only=F.col("is_test")
        )
        return checkpoint(predictions.drop("is_test"))


def nb_prequential_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes on each batch using the model trained on all earlier batches."""
    return experiments.prequential_metrics(
        Inputs(spark, data_dir).labelled_vectors(TRAIN)
    )


def online_prequential_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch prequential (test-then-train) metrics for all three classifiers."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.stored_posts(TRAIN).filter(is_labelled())
    return experiments.online_prequential_metrics(posts, inputs.stop_words)
