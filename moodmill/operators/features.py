"""Hash text into sparse vectors row by row, without a vocabulary, corpus weights or a shuffle."""

from collections.abc import Collection

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions import text
from moodmill.functions.labels import has_text
from moodmill.functions.vectors import vector_indices
from moodmill.models import bucket_count
from moodmill.settings import FEATURE_BITS


def with_terms(posts_df: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Filter to posts that have text and add a `terms` column."""
    return posts_df.filter(has_text()).withColumn(
        "terms", text.extract_terms(F.col("text"), stop_words)
    )


def with_term_counts(
    df: DataFrame, bits: int = FEATURE_BITS, terms_col: str = "terms"
) -> DataFrame:
    """Add `counts`, the term frequency per hash bucket (MurmurHash3 with seed 42)."""
    hashing_tf = HashingTF(
        inputCol=terms_col, outputCol="counts", numFeatures=bucket_count(bits)
    )
    return hashing_tf.transform(df)


def with_vector(
    df: DataFrame, bits: int = FEATURE_BITS, output_col: str = "vector"
) -> DataFrame:
    """Add the L2-normalized hashed counts of `terms`. Empty `terms` yield the zero vector."""
    normalizer = Normalizer(inputCol="counts", outputCol=output_col, p=2.0)
    return normalizer.transform(with_term_counts(df, bits)).drop("counts")


def vectorize(
    posts_df: DataFrame, stop_words: Collection[str], bits: int = FEATURE_BITS
) -> DataFrame:
    """Filter to posts that have text and add the feature `vector` used by all models."""
    return with_vector(with_terms(posts_df, stop_words), bits).drop("terms")


def get_vector_size(vectors_df: DataFrame) -> int:
    """Return the size of the `vector` column from its MLlib metadata."""
    return vectors_df.schema["vector"].metadata["ml_attr"]["num_attrs"]


def with_feature_index(vocabulary_df: DataFrame, bits: int = FEATURE_BITS) -> DataFrame:
    """Add `feature`, the hash bucket index of each `term`, or null if the term is null."""
    single_term_df = vocabulary_df.withColumn("alone", F.array_compact(F.array("term")))
    return (
        with_term_counts(single_term_df, bits, "alone")
        .withColumn("feature", F.get(vector_indices("counts"), 0))
        .drop("alone", "counts")
    )
