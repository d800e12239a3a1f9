"""Queries that validate, split and limit stored batches."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.labels import has_text, is_labelled
from moodmill.operators import profiling, sampling
from moodmill.plans.inputs import TRAIN, Inputs

SPLIT_COLUMNS = ("row_id", "batch_no", "label", "is_test")


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each training batch's labels, flagging batches with a missing or unknown class."""
    return profiling.check_batch_classes(Inputs(spark, data_dir).stored_posts(TRAIN))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled training posts, holding out exactly 20% of each batch, rounded up."""
    labelled_posts = Inputs(spark, data_dir).stored_posts(TRAIN).filter(is_labelled())
    return sampling.with_holdout(labelled_posts).select(*SPLIT_COLUMNS)


def approx_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled training posts, holding out each with 20% probability."""
    labelled_posts = Inputs(spark, data_dir).stored_posts(TRAIN).filter(is_labelled())
    return sampling.with_approximate_holdout(labelled_posts).select(*SPLIT_COLUMNS)


def batch_row_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5,000 posts with text from each training batch."""
    posts = Inputs(spark, data_dir).stored_posts(TRAIN).filter(has_text())
    return sampling.first_of_each_batch(posts).select(
        "row_id", "batch_no", "place", "label", "text", "n_batch"
    )
