"""Streaming jobs that train and evaluate the three sentiment classifiers on a feed.

The jobs checkpoint their progress in `state_folder(log_dir)`. When restarted with the same log
directory, they resume from the next batch number and never train on or log a batch twice.
"""

import logging
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from moodmill.functions import metrics
from moodmill.functions.arrays import to_tagged_structs
from moodmill.functions.labels import is_labelled
from moodmill.models import CLASSIFIERS, NB, PA, SGD, Model, classifier_keys
from moodmill.operators import evaluation, online, sampling, scoring
from moodmill.operators.blocks import VectorBlocks
from moodmill.settings import CLASSIFIER_BATCH_SIZE, FEATURE_BITS, LABELS, SHARD_ROWS
from moodmill.sources.feeds import Feed
from moodmill.sources.logs import CLASS_LOG, CONFUSION_LOG, EVALUATION_LOG, TRAINING_LOG
from moodmill.storage.background import background_writer
from moodmill.storage.model_store import ModelCatalog, ModelStore
from moodmill.storage.tables import create_small_table
from moodmill.streaming.batches import (
    NO_LIMITS,
    BatchGroup,
    FeedBatches,
    Limits,
    output_name,
)
from moodmill.streaming.runner import state_folder

logger = logging.getLogger(__name__)

HOLDOUT_SCHEMA = (
    f"batch_no long, classifier string, batch_size long, {metrics.CONFUSION_SCHEMA}"
)


@dataclass(frozen=True)
class Training:
    """Classifier training options. Fields set to None keep the stored models' values."""

    holdout_share: float = sampling.HOLDOUT_SHARE
    nb_alpha: float | None = None
    sgd_alpha: float | None = None
    pa_c: float | None = None
    classes: Sequence[int] | None = None
    shard_rows: int = SHARD_ROWS

    def applied_to(self, model: Model) -> Model:
        if self.classes is not None and set(self.classes) != set(model.classes):
            if model.n_learned:
                raise ValueError(
                    f"{model.key} has learned the classes {model.classes}; reset it first"
                )
            model = Model.blank(model.key, self.classes, model.setting)
        hyperparameter = {NB: self.nb_alpha, SGD: self.sgd_alpha, PA: self.pa_c}[
            model.key.model
        ]
        return (
            model if hyperparameter is None else replace(model, setting=hyperparameter)
        )


DEFAULT_TRAINING_CONFIG = Training()


def train_classifiers(
    feed: Feed,
    store: ModelStore,
    log_dir: str,
    stop_words: Collection[str],
    feature_bits: int = FEATURE_BITS,
    batch_size: int = CLASSIFIER_BATCH_SIZE,
    limits: Limits = NO_LIMITS,
    training: Training = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Train the store's current classifiers batch by batch, and return the training log.

    Each batch is split into a training set and a holdout set. The classifiers are fitted on the
    training set and evaluated on the holdout, and the metrics are logged. They are then fitted on
    the holdout too and saved with their hyperparameters. Records without a known class are skipped.
    Metrics are logged per class when the classes differ from the sentiment labels.
    """
    stored_models = store.load_current(*classifier_keys(feature_bits, batch_size))
    models = list(map(training.applied_to, stored_models))
    classes = _get_common_classes(models)
    for group in FeedBatches(feed, state_folder(log_dir), limits):
        last_saved_batch = store.last_batch(group.run_id) if group.is_replay else 0
        batches = [
            b for b in group.batches if b.n_texts and b.batch_no > last_saved_batch
        ]
        if not batches:
            continue
        with (
            _split_and_shard(group, batches, models[0], stop_words, training) as shards,
            background_writer(feed.spark) as submit,
        ):
            for batch in batches:
                if steps := _train_and_evaluate(models, shards, batch):
                    models = [step.model for step in steps]
                    submit(_log_and_save, batch, steps, store, log_dir)
    if classes == LABELS:
        return TRAINING_LOG.read(feed.spark, log_dir)
    return _read_class_log(feed.spark, log_dir)


def _get_common_classes(models: Sequence[Model]) -> tuple[int, ...]:
    if len({model.classes for model in models}) > 1:
        raise ValueError(
            "the classifiers have different classes; name the classes, or reset them all"
        )
    return models[0].classes


def _split_and_shard(
    group: BatchGroup,
    batches: Sequence[Row],
    model: Model,
    stop_words: Collection[str],
    training: Training,
) -> AbstractContextManager[VectorBlocks]:
    """Shard each batch into a training part (`2 * batch_no`) and a holdout (`2 * batch_no + 1`)."""
    posts = group.posts(batches).filter(is_labelled(model.classes))
    n_holdout = sampling.holdout_size(F.col("n_batch"), training.holdout_share)
    split_df = sampling.with_holdout(posts, share=training.holdout_share).withColumns(
        {
            "part": F.expr("2 * batch_no + int(is_test)"),
            "n_part": F.when(F.col("is_test"), n_holdout).otherwise(
                F.col("n_batch") - n_holdout
            ),
        }
    )
    n_posts = sum(batch.n_texts for batch in batches)
    return online.shard_posts(
        split_df, n_posts, stop_words, model.key.feature_bits, training.shard_rows
    )


def _train_and_evaluate(
    models: Sequence[Model], shards: VectorBlocks, batch: Row
) -> list[online.BatchResult]:
    """Train on a whole batch and return the updated models with their holdout confusion counts.

    The counts are computed before training on the holdout. The result is empty if no post in the
    batch belongs to one of the models' classes.
    """
    train_part = 2 * batch.batch_no
    holdout_part = 2 * batch.batch_no + 1
    if holdout_part not in shards.widths:
        return []
    train_steps = online.learn_batch(models, shards.of_part(train_part))
    return online.learn_batch(
        [step.model for step in train_steps], shards.of_part(holdout_part)
    )


def _log_holdout(
    spark: SparkSession,
    batch_no: int,
    steps: Sequence[online.BatchResult],
    log_dir: str,
) -> None:
    classes = steps[0].model.classes
    name = output_name(batch_no, batch_no)
    if classes == LABELS:
        rows = [
            (batch_no, m.key.model, m.key.batch_size, *counts) for m, counts in steps
        ]
        metrics_df = create_small_table(spark, rows, HOLDOUT_SCHEMA).withColumns(
            metrics.class_metrics()
        )
        TRAINING_LOG.write(metrics_df, log_dir, name)
    else:
        cells = [
            (batch_no, model.key.model, *class_pair, n_rows)
            for model, counts in steps
            for class_pair, n_rows in zip(product(classes, classes), counts)
            if n_rows
        ]
        _write_class_log(
            create_small_table(spark, cells, CONFUSION_LOG.schema),
            classes,
            log_dir,
            name,
        )


def _log_and_save(
    batch: Row, steps: Sequence[online.BatchResult], store: ModelStore, log_dir: str
) -> None:
    _log_holdout(store.spark, batch.batch_no, steps, log_dir)
    # Saving the models commits the batch, so it must come last.
    store.save([step.model for step in steps], batch.batch_no, batch.run_id)
    logger.info(
        "learned batch %d, %d posts so far", batch.batch_no, steps[0].model.n_learned
    )


def _write_class_log(
    confusion: DataFrame, classes: Sequence[int], log_dir: str, name: str
) -> None:
    CONFUSION_LOG.write(confusion, f"{log_dir}/confusion", name)
    logged_df = CONFUSION_LOG.read(
        confusion.sparkSession, f"{log_dir}/confusion/{name}"
    )
    metrics_df = evaluation.metrics_by_class(
        logged_df, classes, "batch_no", "classifier"
    )
    CLASS_LOG.write(metrics_df, f"{log_dir}/classes", name)


def _read_class_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return CLASS_LOG.read(spark, f"{log_dir}/classes")


def evaluate_classifiers(
    feed: Feed,
    catalog: ModelCatalog,
    log_dir: str,
    stop_words: Collection[str],
    feature_bits: int = FEATURE_BITS,
    batch_size: int = CLASSIFIER_BATCH_SIZE,
    limits: Limits = NO_LIMITS,
) -> DataFrame:
    """Score every batch with the frozen sentiment classifiers, and return the evaluation log."""
    models = catalog.load_for_scoring(*classifier_keys(feature_bits, batch_size))
    config_cols = {"features": F.lit(feature_bits), "batch_size": F.lit(batch_size)}
    for group in FeedBatches(feed, state_folder(log_dir), limits):
        vectors = group.vectors(stop_words, feature_bits).filter(is_labelled())
        metrics_df = evaluation.class_metrics(
            scoring.classify(vectors, models), "batch_no", "classifier"
        )
        # There are only three rows per batch, so write the whole group to a single log file.
        sorted_df = metrics_df.coalesce(1).sortWithinPartitions(
            "batch_no", "classifier"
        )
        EVALUATION_LOG.write(sorted_df.withColumns(config_cols), log_dir, group.name)
        logger.info("evaluated up to batch %d", group.batches[-1].batch_no)
    return EVALUATION_LOG.read(feed.spark, log_dir)


def evaluate_by_class(
    feed: Feed,
    catalog: ModelCatalog,
    log_dir: str,
    stop_words: Collection[str],
    feature_bits: int = FEATURE_BITS,
    batch_size: int = CLASSIFIER_BATCH_SIZE,
    limits: Limits = NO_LIMITS,
) -> DataFrame:
    """Evaluate classifiers like `evaluate_classifiers`, but for arbitrary classes.

    Writes confusion counts to the `confusion` log and returns the per-class `classes` log. A record
    whose label is unknown to the classifiers counts as a misclassification.
    """
    models = catalog.load_for_scoring(*classifier_keys(feature_bits, batch_size))
    classes = _get_common_classes(models)
    predictions = to_tagged_structs(
        "classifier", "prediction", {c: F.col(c)["prediction"] for c in CLASSIFIERS}
    )
    for group in FeedBatches(feed, state_folder(log_dir), limits):
        scored_df = group.vectors(stop_words, feature_bits).dropna(subset="label")
        for model in models:
            scored_df = scoring.with_classification(scored_df, model, model.key.model)
        predictions_df = scored_df.select("batch_no", "label", F.inline(predictions))
        confusion = predictions_df.groupBy(predictions_df.columns).agg(
            F.count("*").alias("n_rows")
        )
        _write_class_log(confusion, classes, log_dir, group.name)
    return _read_class_log(feed.spark, log_dir)
