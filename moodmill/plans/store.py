"""Model selection, reset and checkpointing."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.models import (
    MODEL_KINDS,
    NB,
    Model,
    ModelKey,
    classifier_keys,
    cluster_key,
)
from moodmill.operators import bayes, evaluation, model_reports
from moodmill.plans.inputs import TRAIN, Inputs
from moodmill.storage.background import background_writer
from moodmill.storage.model_store import KEY_COLUMNS, RESET_TARGETS, has_key


def model_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version for each combination of model, hash width and batch size."""
    return (
        Inputs(spark, data_dir)
        .catalog.describe_current()
        .select(
            *KEY_COLUMNS, "model_id", "saved_at", "n_learned", "n_weights", "n_versions"
        )
    )


def model_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each reset target to a copy of the store and summarise the default models."""
    inputs = Inputs(spark, data_dir)

    def reset_and_describe(target: str) -> DataFrame:
        store = inputs.filled_store()
        store.reset(target)
        current = store.describe_current().filter(
            has_key(*classifier_keys(), cluster_key())
        )
        return evaluation.reindex_by_values(current, "model", MODEL_KINDS).select(
            F.lit(target).alias("target"),
            "model",
            "n_learned",
            "n_weights",
            F.get("intercepts", 0).alias("intercept"),
        )

    return reduce(DataFrame.unionByName, map(reset_and_describe, RESET_TARGETS)).fillna(
        0
    )


def model_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint naive Bayes before training and after each batch, then summarise each version."""
    inputs = Inputs(spark, data_dir)
    store = inputs.empty_store()
    initial_model = Model.blank(ModelKey(NB))
    with background_writer(spark) as submit:
        submit(store.save, [initial_model])
        for batch_no, model in bayes.fit_batch_by_batch(
            initial_model, inputs.labelled_vectors(TRAIN)
        ):
            submit(store.save, [model], batch_no)
    return model_reports.get_mass_history(store, initial_model.key)
