"""Skew-resistant ranking and running totals.

A window partitioned only by batch would sort each batch in a single task, and one batch may hold a
third of the data. These operators split the sort key into ranges and rank only within a range.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from moodmill.operators.joins import broadcast_if_small
from moodmill.storage.reuse import checkpoint

# Each pass splits a range into 2**SPLIT_BITS bins, until the target range is small enough to sort.
MAX_SORTED_ROWS = 20_000
SPLIT_BITS = 10

MERGE_LANES = 256


def preceding_rows_window(
    partition_cols: Sequence[str], *order: str | Column
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unpartitioned_window(*order: str | Column) -> WindowSpec:
    """Return a global window. Use only on summaries with one row per batch, model or setting."""
    return Window.orderBy(*order)


def window_sum(column: str | Column, window: WindowSpec) -> Column:
    """Sum `column` over `window`, returning 0 instead of null for an empty frame."""
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def merge_salt() -> Column:
    """Return a salt column for merging a group's per-partition results in two stages.

    Without it, one task would receive a sketch or top-k list from every input partition.
    """
    return (F.spark_partition_id() % MERGE_LANES).alias("lane")


def top_k_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows per group, with their rank in `place`. `order` must not have ties.

    Rows are first ranked per salt value, so a group's final sort handles at most `k * MERGE_LANES`
    rows. For `k` up to 1,000, Spark also applies the limit in every partition before the shuffle.
    """
    rows = rows.select("*", merge_salt())
    for partition_cols in ([*group, "lane"], group):
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        rows = rows.withColumn("place", rank).filter(F.col("place") <= k)
    return rows.drop("lane")


def with_prefix_sums(
    rows: DataFrame,
    group: Sequence[str],
    levels: Sequence[str],
    totals: Mapping[str, str],
    max_rows: int | None = None,
) -> DataFrame:
    """Add exclusive prefix sums per group. `totals` maps each output column to the column to sum.

    `levels` are non-null columns that form a group's sort key, coarsest first. Each window spans
    only the values of one level within a single value of its parent level; earlier parent values
    contribute an offset computed from the coarser totals. `rows` is read twice, so it should be
    cheap to compute.

    Given `max_rows`, an upper bound on group size, `rows` is computed only once: a single window is
    used if groups are small enough to sort, and otherwise `rows` is checkpointed first.
    """
    can_sort = max_rows is not None and max_rows <= MAX_SORTED_ROWS
    outer_levels, order_cols = ([], levels) if can_sort else (levels[:-1], levels[-1:])
    if outer_levels and max_rows is not None:
        rows = checkpoint(rows)
    range_keys = [*group, *outer_levels]
    window = preceding_rows_window(range_keys, *order_cols)
    local_sums = rows.withColumns(
        {name: window_sum(col, window) for name, col in totals.items()}
    )
    if not outer_levels:
        return local_sums
    range_sums = rows.groupBy(*range_keys).agg(
        *(F.sum(col).alias(col) for col in totals.values())
    )
    if len(outer_levels) > 1:
        range_sums = checkpoint(range_sums)
    offset_cols = {f"{name}_carried": col for name, col in totals.items()}
    offsets = with_prefix_sums(range_sums, group, outer_levels, offset_cols).select(
        *range_keys, *offset_cols
    )
    return (
        local_sums.join(offsets, range_keys)
        .withColumns({name: F.col(name) + F.col(f"{name}_carried") for name in totals})
        .drop(*offset_cols)
    )


def flag_lowest_rows(
    rows: DataFrame, sort_key: Column, quota: Callable[[Column], Column], name: str
) -> DataFrame:
    """Add a boolean column `name` flagging exactly the `quota(n_batch)` lowest rows of each batch.

    Rows are ordered by `sort_key`, a long, and then by `row_id`. The batch's row count is also
    added as `n_batch`. The rows themselves are not shuffled: successive histograms of `sort_key`
    locate the last row within the quota, and every row is then compared with that cutoff. The quota
    must be at least 1.
    """
    keys = rows.select("batch_no", sort_key.alias("position"), "row_id")
    ranges = _find_target_range(
        _build_histogram(keys, F.lit(64 - SPLIT_BITS))
        .withColumn("n_batch", F.sum("n").over(Window.partitionBy("batch_no")))
        .withColumn("wanted", F.least(quota(F.col("n_batch")), "n_batch"))
    )
    n_batches = ranges.count()

    def filter_keys(target_ranges: DataFrame) -> DataFrame:
        joined = keys.join(broadcast_if_small(target_ranges, n_batches), "batch_no")
        return joined.filter("position BETWEEN low AND high")

    shift = F.expr(
        f"greatest(ceil(log2(cast(high AS decimal(20)) - low + 1)) - {SPLIT_BITS}, 0)"
    )
    while not ranges.filter(f"n > {MAX_SORTED_ROWS} AND low < high").isEmpty():
        ranges = _find_target_range(
            _build_histogram(filter_keys(ranges), shift, "n_batch", "wanted")
        )

    rank = F.row_number().over(
        Window.partitionBy("batch_no", "low").orderBy("position", "row_id")
    )
    cutoffs = (
        filter_keys(ranges)
        .withColumn("place", rank)
        .filter("place = wanted")
        .select("batch_no", "n_batch", F.struct("position", "row_id").alias("cutoff"))
    )
    return (
        rows.join(broadcast_if_small(checkpoint(cutoffs), n_batches), "batch_no")
        .withColumn(
            name, F.struct(sort_key.alias("position"), "row_id") <= F.col("cutoff")
        )
        .drop("cutoff")
    )


def _build_histogram(keys: DataFrame, shift: Column, *extra_cols: str) -> DataFrame:
    """Bin each batch by `position >> shift` and return the row count and bounds of each bin."""
    high_bits = F.call_function("shiftright", F.col("position"), shift.cast("int"))
    bounds = [F.min("position").alias("low"), F.max("position").alias("high")]
    bins = keys.groupBy("batch_no", *extra_cols, high_bits.alias("range"))
    return bins.agg(F.count("*").alias("n"), *bounds).drop("range")


def _find_target_range(histogram: DataFrame) -> DataFrame:
    """Return each batch's range containing rank `wanted`, with the rank made relative to it."""
    preceding_count = window_sum("n", preceding_rows_window(["batch_no"], "low"))
    with_relative_rank = histogram.withColumn(
        "wanted", F.col("wanted") - preceding_count
    )
    return checkpoint(with_relative_rank.filter("wanted BETWEEN 1 AND n"))
