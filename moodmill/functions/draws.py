"""Deterministic pseudo-random values derived from a seed, a salt and the row ID.

Unlike `rand`, they are stable across task retries, row orderings and cluster sizes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.settings import SEED


def random_long(salt: str, seed: int = SEED) -> Column:
    """Return a 64-bit value per `row_id`. Different salts produce independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), "row_id")


def random_uniform(salt: str, seed: int = SEED) -> Column:
    """Return a value per `row_id`, uniformly distributed over the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_long(salt, seed), 12) + 0.5) / float(2**52)
