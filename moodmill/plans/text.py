"""Text cleaning, feature hashing and vocabulary statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions import text
from moodmill.functions.vectors import vector_entries
from moodmill.operators import features, profiling, vocabulary
from moodmill.plans.inputs import TEST, TRAIN, Inputs

# Candidate hash widths, in bits.
HASH_WIDTHS = (12, 14, 16, 18, 20)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text of each training post, preserving nulls."""
    inputs = Inputs(spark, data_dir)
    cleaned = text.clean_text(F.col("text"), inputs.stop_words)
    return inputs.posts(TRAIN).select(
        "row_id", "batch_no", "label", cleaned.alias("cleaned")
    )


def token_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token in the test posts with the cleaning step that removes it, if any."""
    inputs = Inputs(spark, data_dir)
    return profiling.token_trace(inputs.posts(TEST), inputs.stop_words)


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each cleaning step removes from each training batch."""
    inputs = Inputs(spark, data_dir)
    return profiling.compute_cleaning_losses(inputs.posts(TRAIN), inputs.stop_words)


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms in each hash bucket for each training post."""
    inputs = Inputs(spark, data_dir)
    counts = features.with_term_counts(
        features.with_terms(inputs.posts(TRAIN), inputs.stop_words)
    )
    return counts.select("row_id", F.inline(vector_entries("counts"))).selectExpr(
        "row_id", "feature", "bigint(value) AS n_terms"
    )


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the L2-normalized training vectors; a zero vector yields one row with feature -1."""
    vectors = Inputs(spark, data_dir).vectors(TRAIN)
    return (
        vectors.select("*", F.inline_outer(vector_entries()))
        .select("row_id", "feature", "batch_no", "label", "value")
        .fillna({"feature": -1, "value": 0.0})
    )


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each training term to its hash bucket and frequencies, for interpreting hashed models."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.term_dictionary(inputs.posts(TRAIN), inputs.stop_words)


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hash collisions among the training terms at each hash width."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.compute_hash_collisions(
        inputs.posts(TRAIN), inputs.stop_words, HASH_WIDTHS
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the terms and hash buckets first seen in each training batch."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.compute_vocabulary_growth(inputs.posts(TRAIN), inputs.stop_words)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct training terms without storing a vocabulary."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.estimate_vocabulary_size(inputs.posts(TRAIN), inputs.stop_words)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms making up at least 0.1% of a label's term occurrences."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.find_frequent_terms(
        inputs.labelled_posts(TRAIN), inputs.stop_words
    )
