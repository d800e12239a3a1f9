"""Join helpers that broadcast only tables known to be small and salt hot keys to mitigate skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from moodmill.storage.staging import get_shuffle_partitions, store

MAX_BROADCAST_BYTES = 32 * 2**20

# Per-row overhead in a hash table, and the size of a numeric field.
ROW_BYTES, FIELD_BYTES = 40, 8

# A key is salted if it has more rows than this and at least 1 / `MAX_HOT_KEYS` of such keys' rows.
ROWS_PER_SALT = 256
MAX_HOT_KEYS = 100_000
SALTS_PER_PARTITION = 4


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's row format."""
    if isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        header_bytes = F.lit(2 * FIELD_BYTES).cast("long")
        payload_bytes = F.aggregate(
            value,
            header_bytes,
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
    elif isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    else:
        return F.lit(FIELD_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)) + FIELD_BYTES


def is_broadcastable(table: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether `table` is small enough to broadcast.

    `max_rows` must be a guaranteed upper bound on the row count, and is valid only for numeric
    tables. Without it the table is scanned to estimate its size, so it should be materialized.
    """
    if max_rows is not None:
        return (
            max_rows * (ROW_BYTES + FIELD_BYTES * len(table.columns))
            < MAX_BROADCAST_BYTES
        )
    payload_bytes = sum(
        _estimate_size_bytes(F.col(f"`{field.name}`"), field.dataType)
        for field in table.schema
    )
    return (
        table.select(F.sum(payload_bytes + ROW_BYTES)).first()[0] or 0
    ) < MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to `table` if it `is_broadcastable`, or leave it to a shuffle join."""
    return F.broadcast(table) if is_broadcastable(table, max_rows) else table


def hot_keys(rows: DataFrame, join_keys: Sequence[str]) -> DataFrame | None:
    """Return up to `MAX_HOT_KEYS` hot keys with their number of `salts`, or None if none is hot."""
    frequent_keys_df = store(
        rows.groupBy(*join_keys).count().filter(F.col("count") > ROWS_PER_SALT),
        "hot-keys",
    )
    total_rows = frequent_keys_df.select(F.sum("count")).first()[0]
    if not total_rows:
        return None
    max_salts = F.lit(SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession))
    n_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), max_salts).alias("salts")
    return frequent_keys_df.filter(F.col("count") >= total_rows / MAX_HOT_KEYS).select(
        *join_keys, n_salts
    )


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a lookup `table` with one row per key.

    The table is broadcast if it `is_broadcastable`. Otherwise an extra scan of `rows` finds the hot
    keys. Their rows are salted by a hash of `spread_by`, and their lookup rows replicated per salt.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(table, max_rows):
        return rows.join(F.broadcast(table), join_keys, how)
    hot_keys_df = hot_keys(rows, join_keys)
    if hot_keys_df is None:
        return rows.join(table, join_keys, how)
    n_salts = F.coalesce("salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys_df), join_keys, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    row_salt = F.pmod(F.xxhash64(spread_by), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return (
        with_salt(rows, row_salt)
        .join(with_salt(table, all_salts), [*join_keys, "salt"], how)
        .drop("salt")
    )
