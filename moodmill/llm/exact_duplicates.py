"""Sort-based exact deduplication using only Spark SQL functions.

Normalised contents are range-partitioned using sampled bounds. Spark's external sort makes equal
contents adjacent within a range, and each is compared in full with the previous row, so hash
collisions cannot affect the result. The contents are shuffled once.

The sort key is salted with a hash of the id to handle skew, so heavily duplicated content can be
split across several ranges. Only runs at range boundaries need to be merged afterwards.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.storage.staging import get_shuffle_partitions, store

WHITESPACE = " \t\n\v\f\r"

# Sort key layout: content prefix, content hash (many texts share a prefix), and id hash.
PREFIX_BYTES, HASH_BYTES = 16, 8
CONTENT_KEY_BYTES = PREFIX_BYTES + HASH_BYTES
KEY_BYTES = CONTENT_KEY_BYTES + HASH_BYTES

# Ranges are hash-partitioned across tasks, so each task needs several to balance the load.
# MAX_RANGES caps the key sample at 32 MiB and the range bounds at 2 MiB, regardless of table size.
RANGES_PER_PARTITION = 16
SAMPLES_PER_RANGE = 8
MAX_RANGES = 2**16


def remove_whitespace(text: Column) -> Column:
    """Return `text` as UTF-8 bytes with ASCII whitespace removed. Null becomes empty bytes."""
    stripped = reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)
    return F.coalesce(stripped, F.lit("")).cast("binary")


def _hash_bytes(column: str) -> Column:
    return F.unhex(F.lpad(F.hex(F.xxhash64(column)), 2 * HASH_BYTES, "0"))


def _with_sort_key(documents: DataFrame) -> DataFrame:
    # The lowest rank is kept: most code points, then smallest id, with null ids last.
    rank = F.struct(
        (-F.coalesce(F.length("text"), F.lit(0))).alias("shortness"),
        F.col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
    )
    df = documents.select(
        "doc_id", rank.alias("rank"), remove_whitespace(F.col("text")).alias("content")
    )
    prefix = F.rpad(F.substring("content", 1, PREFIX_BYTES), PREFIX_BYTES, F.lit(b"\0"))
    return df.withColumn(
        "key", F.concat(prefix, _hash_bytes("content"), _hash_bytes("doc_id"))
    )


def _sample_range_bounds(documents: DataFrame, num_ranges: int) -> list[bytes]:
    sample_size = num_ranges * SAMPLES_PER_RANGE
    fraction = min(1.0, sample_size / max(documents.count(), 1))
    sample = _with_sort_key(documents.sample(fraction, seed=0)).select("key")
    keys = sorted(
        bytes(row.key)
        for row in sample.orderBy(F.xxhash64("key")).take(2 * sample_size)
    )
    return keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def _with_range_id(df: DataFrame, range_bounds: list[bytes]) -> DataFrame:
    """Add the `range` id by binary search, and a `may_span` flag for content at a range boundary."""
    packed_bounds = F.lit(b"".join(range_bounds))

    def get_bound(index: Column, width: int) -> Column:
        return F.substring(packed_bounds, (index - 1) * KEY_BYTES + 1, width)

    def advance_search(index: Column, step: Column) -> Column:
        candidate = index + step
        can_advance = (candidate <= len(range_bounds)) & (
            get_bound(candidate, KEY_BYTES) <= F.col("key")
        )
        return F.when(can_advance, candidate).otherwise(index)

    steps = F.lit([2**bit for bit in range(len(range_bounds).bit_length(), -1, -1)])
    adjacent_bounds = [
        get_bound(F.col("range") + offset, CONTENT_KEY_BYTES) for offset in (0, 1)
    ]
    return df.withColumn(
        "range", F.aggregate(steps, F.lit(0), advance_search)
    ).withColumn(
        "may_span", F.substring("key", 1, CONTENT_KEY_BYTES).isin(adjacent_bounds)
    )


def _assign_duplicate_runs(df: DataFrame) -> DataFrame:
    """Assign each row to a run of identical content within its range.

    Content is retained only on the first row of a run that may span ranges.
    """
    range_window = Window.partitionBy("range").orderBy("content", "rank")
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_head = ~F.col("content").eqNullSafe(F.lag("content").over(range_window))
    runs = df.withColumn("is_head", is_head).select(
        "doc_id",
        "range",
        "is_head",
        F.count_if("is_head").over(running_window).alias("run"),
        F.last(F.when(F.col("is_head"), F.col("rank")), True)
        .over(running_window)
        .alias("best"),
        F.when(F.col("is_head") & F.col("may_span"), F.col("content")).alias(
            "open_content"
        ),
        F.sha2("content", 256).alias("text_sha256"),
    )
    return runs.withColumn(
        "size", F.count("*").over(Window.partitionBy("range", "run"))
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Compute the best rank and total size across matching boundary runs (at most two per range)."""
    content_window = Window.partitionBy("open_content")
    return runs.filter(F.col("open_content").isNotNull()).select(
        "range",
        "run",
        F.min("best").over(content_window).alias("overall_best"),
        F.sum("size").over(content_window).alias("overall_size"),
    )


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group texts that are identical ignoring ASCII whitespace, and pick one per group to keep.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`, the
    digest of the normalised text. The longest original is kept; ties are broken by smallest id,
    with null ids last. Null, empty and blank texts form one group. Repeated rows are all counted,
    and exactly one row per group is kept. Texts are compared in full, regardless of length.
    """
    documents = documents.select("doc_id", "text")
    num_ranges = min(
        RANGES_PER_PARTITION * get_shuffle_partitions(documents.sparkSession),
        MAX_RANGES,
    )
    df = _with_range_id(
        _with_sort_key(documents), _sample_range_bounds(documents, num_ranges)
    )
    runs = store(_assign_duplicate_runs(df), "content-runs")
    best_rank = F.coalesce("overall_best", "best")
    return runs.join(
        F.broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left"
    ).select(
        "doc_id",
        best_rank["doc_id"].alias("keep_id"),
        F.coalesce("overall_size", "size").alias("group_size"),
        (F.col("is_head") & (F.col("best") == best_rank)).alias("kept"),
        "text_sha256",
    )
