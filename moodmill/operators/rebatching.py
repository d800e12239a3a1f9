"""Naive Bayes accuracy over time when the same posts are rebatched at fixed batch sizes.

The number of batches, and therefore of models, grows with the data, so the models are never
materialised. The ordered posts are split into *segments* that hold whole batches of every size.
Each segment starts from the feature sums of all prior segments and accumulates its own posts with
window functions.
"""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions import metrics
from moodmill.functions.labels import has_text
from moodmill.operators import bayes, features, scoring
from moodmill.operators.ranking import window_sum, with_prefix_sums
from moodmill.storage.reuse import cached, checkpoint
from moodmill.storage.staging import get_shuffle_partitions

MIN_SEGMENT_ROWS = 10_000
MAX_SEGMENT_ROWS = 1_000_000

# Running totals are computed in chunks of 2**STRETCH_BITS steps or segments.
STRETCH_BITS = 13

# Columns that identify and order the id ranges within a batch.
ID_RANGE = ["batch_no", "coarse", "fine"]

# Target posts per partition, since each task sorts the exploded features of all its posts.
ROWS_PER_PARTITION = 50_000


def sweep_batch_sizes(
    labelled_posts: DataFrame, stop_words: Collection[str], batch_sizes: Sequence[int]
) -> DataFrame:
    """Compute prequential (test-then-train) accuracy per batch size and `step`, from step 2."""
    segment_size = _compute_segment_size(batch_sizes)
    segment = F.expr(f"position div {segment_size}")
    with cached(_vectors_by_range(labelled_posts, stop_words)) as indexed:
        ranges = checkpoint(indexed.groupBy(ID_RANGE).count())
        n_ranges, n_posts = ranges.selectExpr(
            "count(*)", "coalesce(sum(count), 0)"
        ).first()
        posts = _with_global_position(indexed, ranges, n_ranges).filter("has_text")
        vectors = posts.select(segment.alias("segment"), "position", "label", "vector")
        prior_sums = _compute_prior_segment_masses(
            vectors, math.ceil(n_posts / segment_size)
        )
        margins = _margins_by_batch_size(vectors, prior_sums, batch_sizes, n_posts)
        step_counts = checkpoint(
            scoring.unpivot_margins(
                margins, [str(size) for size in batch_sizes], "batch_size"
            )
            .withColumn("batch_size", F.col("batch_size").cast("long"))
            .groupBy("batch_size", F.expr("position div batch_size + 1 AS step"))
            .agg(*metrics.accuracy_counts())
        )
    cumulative_counts = with_prefix_sums(
        step_counts.filter("step > 1").withColumn(
            "stretch", F.shiftright("step", STRETCH_BITS)
        ),
        group=["batch_size"],
        levels=["stretch", "step"],
        totals={"rows_before": "n_rows", "correct_before": "n_correct"},
        max_rows=n_posts // min(batch_sizes),
    )
    return cumulative_counts.selectExpr(
        "batch_size",
        "step",
        "n_rows",
        "n_correct",
        "n_correct / n_rows AS accuracy",
        "(correct_before + n_correct) / (rows_before + n_rows) AS accuracy_so_far",
    )


def _compute_segment_size(batch_sizes: Sequence[int]) -> int:
    lcm = math.lcm(*batch_sizes)
    if not 0 < lcm <= MAX_SEGMENT_ROWS:
        raise ValueError(
            f"the batch sizes need a common multiple of at most {MAX_SEGMENT_ROWS}"
        )
    return lcm * math.ceil(MIN_SEGMENT_ROWS / lcm)


def _vectors_by_range(posts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return each post's feature vector and its index (`place`) within its `ID_RANGE`.

    Ids are unique, so range sizes are bounded. Posts without text are indexed too, and can be
    filtered out with `has_text`.
    """
    helper_cols = {
        "coarse": F.shiftright("row_id", 38),
        "fine": F.shiftright("row_id", STRETCH_BITS),
        "one": F.lit(1),
    }
    indexed = with_prefix_sums(
        posts.withColumns(helper_cols), ID_RANGE, ["row_id"], {"place": "one"}
    )
    filled = indexed.withColumn("has_text", has_text()).fillna({"text": ""})
    vectors = features.vectorize(filled, stop_words)
    return vectors.select(*ID_RANGE, "place", "has_text", "label", "vector")


def _with_global_position(
    indexed: DataFrame, ranges: DataFrame, n_ranges: int
) -> DataFrame:
    """Add a zero-based `position` in (batch_no, row_id) order, using each range's `count`."""
    offsets = with_prefix_sums(
        ranges, [], ID_RANGE, {"start": "count"}, max_rows=n_ranges
    )
    return indexed.join(offsets, ID_RANGE).withColumn(
        "position", F.col("start") + F.col("place")
    )


def _compute_prior_segment_masses(vectors: DataFrame, n_segments: int) -> DataFrame:
    """For each feature in a segment, return its per-label sums over all prior segments."""
    segment_sums = bayes.sum_features_by_label(vectors, "segment")
    prior_cols = {f"earlier_{name}": name for name in bayes.FEATURE_SUM_COLUMNS}
    totals = with_prefix_sums(
        segment_sums.withColumn("stretch", F.shiftright("segment", STRETCH_BITS)),
        group=["feature"],
        levels=["stretch", "segment"],
        totals=prior_cols,
        max_rows=n_segments,
    )
    return totals.select("segment", "feature", *prior_cols).withColumnsRenamed(
        prior_cols
    )


def _margins_by_batch_size(
    vectors: DataFrame, prior_sums: DataFrame, batch_sizes: Sequence[int], n_posts: int
) -> DataFrame:
    """Compute each post's margin under a model of the prior batches, one column per batch size."""
    # A union of co-partitioned tables keeps their partitioning, so posts are shuffled but their
    # exploded features are not.
    n_partitions = max(
        get_shuffle_partitions(vectors.sparkSession), n_posts // ROWS_PER_PARTITION
    )
    vectors = vectors.repartition(n_partitions, "segment")
    prior_sums = prior_sums.repartition(n_partitions, "segment")
    # Prior sums have a null position, so they sort before the segment's first batch.
    feature_rows = (
        bayes.explode_features(vectors, "segment", "position")
        .withColumns(bayes.value_by_label())
        .unionByName(prior_sums, allowMissingColumns=True)
    )
    feature_window = Window.partitionBy("feature", "segment").orderBy("position")
    prior_window = feature_window.rowsBetween(Window.unboundedPreceding, -1)
    feature_rows = (
        feature_rows.withColumns(
            {name: window_sum(name, prior_window) for name in bayes.FEATURE_SUM_COLUMNS}
        )
        .withColumn("previous", F.lag("position").over(feature_window))
        .withColumn("weight", bayes.log_odds(features.get_vector_size(vectors)))
    )

    # The weight at a feature's first occurrence in a batch reflects only prior batches, so
    # forward-fill it through the rest of the batch.
    def get_batch_start_weight(size: int) -> Column:
        is_first = F.expr(f"previous div {size} IS DISTINCT FROM position div {size}")
        running_window = feature_window.rowsBetween(Window.unboundedPreceding, 0)
        return F.last(F.when(is_first, F.col("weight")), ignorenulls=True).over(
            running_window
        )

    contributions = {
        str(size): F.col("value") * get_batch_start_weight(size) for size in batch_sizes
    }
    return (
        feature_rows.withColumns(contributions)
        .dropna(subset="position")
        .groupBy("segment", "position", "label")
        .agg(*(F.sum(name).alias(name) for name in contributions))
    )
