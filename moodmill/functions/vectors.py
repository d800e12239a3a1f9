"""Expressions over the sparse MLlib vectors that `operators.features` builds."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.arrays import to_tagged_structs


def vector_indices(vector_col: str = "vector") -> Column:
    """Return the indices of the vector's non-zero entries in ascending order."""
    return F.unwrap_udt(vector_col)["indices"]


def vector_values(vector_col: str = "vector") -> Column:
    """Return the values corresponding to `vector_indices`."""
    return F.unwrap_udt(vector_col)["values"]


def vector_entries(
    vector_col: str = "vector", extras: Mapping[int, Column] | None = None
) -> Column:
    """Convert the vector to an array of (feature, value) structs for use with `inline`.

    `extras` appends entries with negative feature indices, so a single aggregation or join can
    handle per-post values, such as a count or an intercept, alongside the hashed features.
    """
    entries = F.arrays_zip(
        vector_indices(vector_col).alias("feature"),
        vector_values(vector_col).alias("value"),
    )
    return (
        F.concat(entries, to_tagged_structs("feature", "value", extras))
        if extras
        else entries
    )


def vector_sum(vector_col: str = "vector") -> Column:
    return F.aggregate(vector_values(vector_col), F.lit(0.0), lambda acc, x: acc + x)


def squared_norm(vector_col: str = "vector") -> Column:
    """Return the squared L2 norm of a normalised vector: 1, or 0 for a post with no terms."""
    return (F.size(vector_indices(vector_col)) > 0).cast("double")
