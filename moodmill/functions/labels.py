"""Filters for valid posts, and mappings between margins, clusters and sentiment labels."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.settings import LABELS, NEGATIVE, POSITIVE, TIE_TOLERANCE


def has_text() -> Column:
    """Check whether a post has non-null text to score or cluster. Empty strings are valid."""
    return F.col("text").isNotNull()


def is_labelled(classes: Sequence[int] = LABELS) -> Column:
    """Check whether a post has text and a label in `classes`, as training and evaluation require."""
    return has_text() & F.col("label").isin(*classes)


def predicted_label(margin: Column) -> Column:
    """Convert a margin to a label. Ties resolve to the negative class."""
    return F.when(margin > TIE_TOLERANCE, POSITIVE).otherwise(NEGATIVE)


def finite_or_null(score: Column) -> Column:
    """Replace non-finite scores with null. Naive Bayes produces them while a class is unseen."""
    return F.when(F.abs(score) < math.inf, score)


def expected_cluster(label: Column) -> Column:
    """Map a label to its expected cluster: 0 for positive, 1 otherwise."""
    return F.when(label == POSITIVE, 0).otherwise(1)
