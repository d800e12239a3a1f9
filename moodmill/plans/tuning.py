"""Hyperparameter tuning and version comparison for the classifiers."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions import text
from moodmill.functions.labels import is_labelled
from moodmill.models import PA, SGD
from moodmill.operators import experiments, inspection, rebatching
from moodmill.plans.inputs import TEST, TRAIN, Inputs
from moodmill.plans.text import HASH_WIDTHS

# Hyperparameter grids, formatted as they appear in the reports.
BATCH_SIZES = (1_000, 5_000, 10_000)
NB_ALPHAS = ("0.01", "0.1", "1", "10")
PA_STEP_LIMITS = ("0.01", "0.1", "1")
SGD_PENALTIES = ("0.00001", "0.0001", "0.001")
N_FOLDS = 5


def stored_model_grid_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every stored classifier configuration on the same test posts."""
    inputs = Inputs(spark, data_dir)
    return inspection.rank_current_classifiers(
        inputs.labelled_posts(TEST), inputs.stop_words, inputs.catalog
    )


def model_version_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test predictions that improved or regressed between successive classifier versions."""
    inputs = Inputs(spark, data_dir)
    return inspection.version_flips(
        inputs.labelled_posts(TEST), inputs.stop_words, inputs.catalog
    )


def hash_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare naive Bayes accuracy across hash widths."""
    inputs = Inputs(spark, data_dir)
    return experiments.hash_width_sweep(
        inputs.labelled_posts(TRAIN),
        inputs.labelled_posts(TEST),
        inputs.stop_words,
        HASH_WIDTHS,
    )


def batch_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare naive Bayes accuracy over time on the same posts at different batch sizes."""
    inputs = Inputs(spark, data_dir)
    labelled_posts = inputs.stored_posts(TRAIN).filter(is_labelled())
    return rebatching.sweep_batch_sizes(labelled_posts, inputs.stop_words, BATCH_SIZES)


def nb_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute naive Bayes test accuracy as training batches are added."""
    inputs = Inputs(spark, data_dir)
    return experiments.learning_curve(
        inputs.labelled_vectors(TRAIN), inputs.labelled_vectors(TEST)
    )


def nb_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation over the naive Bayes smoothing parameter."""
    vectors = Inputs(spark, data_dir).labelled_vectors(TRAIN)
    return experiments.cross_validation(vectors, N_FOLDS, NB_ALPHAS)


def linear_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three regularisation values for each linear classifier, trained in one pass."""
    inputs = Inputs(spark, data_dir)
    candidates = [(PA, c) for c in PA_STEP_LIMITS] + [
        (SGD, alpha) for alpha in SGD_PENALTIES
    ]
    train = inputs.stored_posts(TRAIN).filter(is_labelled())
    test = inputs.labelled_posts(TEST)
    return experiments.linear_setting_sweep(train, test, inputs.stop_words, candidates)


def cleaning_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect on accuracy of removing stop words and words adjacent to a period."""
    inputs = Inputs(spark, data_dir)
    stop_words = inputs.stop_words
    tokenizers = {
        "standard": lambda raw: text.extract_terms(raw, stop_words),
        "keep_stop_words": lambda raw: text.extract_terms(raw, ()),
        "split_full_stops": lambda raw: text.extract_terms(
            text.replace_periods(raw, " "), stop_words
        ),
    }
    return experiments.cleaning_ablation(
        inputs.labelled_posts(TRAIN), inputs.labelled_posts(TEST), tokenizers
    )
