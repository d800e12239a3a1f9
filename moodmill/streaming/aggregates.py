"""Streaming jobs that maintain running sums. Sums are order-independent, so late rows are counted.

Each job stores its table and checkpoint in `folder`, resumes from there, and returns the table's
contents when it stops.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions import metrics
from moodmill.functions.labels import is_labelled
from moodmill.functions.vectors import vector_entries
from moodmill.models import COUNT_FEATURE, Model
from moodmill.operators import evaluation, features, scoring
from moodmill.operators.joins import broadcast_if_small
from moodmill.settings import FEATURE_BITS, LABELS, POSITIVE
from moodmill.sources import feeds
from moodmill.storage.tables import MergedTable
from moodmill.streaming import runner

MASS_SCHEMA = "label int, feature int, mass double, last_seen timestamp"


def track_feed_metrics(
    feed: feeds.Feed, folder: str, time_limit: float | None = None
) -> DataFrame:
    """Count the lines, bytes, malformed lines and records received from a feed per second."""
    lines = feed.lines.withColumn(
        "bytes", F.coalesce(F.octet_length("payload"), F.lit(0))
    )
    counts = (
        feeds.decode(lines)
        .groupBy(feeds.batch_start())
        .agg(
            F.expr("count_if(pos <= 0) AS n_lines"),
            F.expr("sum(if(pos <= 0, bytes, 0)) AS n_bytes"),
            F.expr("count_if(fault = 'bad_line') AS n_bad_lines"),
            F.expr("count_if(pos >= 0) AS n_records"),
        )
    )
    return runner.maintain_aggregate(
        counts, ["batch_start"], folder, feed.live, time_limit
    )


def maintain_naive_bayes(
    feed: feeds.Feed,
    folder: str,
    stop_words: Collection[str],
    feature_bits: int = FEATURE_BITS,
    time_limit: float | None = None,
) -> DataFrame:
    """Incrementally train a naive Bayes model, stored as a table, on all labelled records.

    The result has `mass` and `last_seen` per `label` and `feature`, plus the label's `n_docs`.
    The table itself serves as the state: each micro-batch's sums are merged into it.
    """
    table = MergedTable(feed.spark, f"{folder}/table", MASS_SCHEMA)

    def upsert_batch(lines: DataFrame, load_id: str) -> None:
        posts = feeds.decode(lines).filter(is_labelled())
        updates_df = features.vectorize(posts, stop_words, feature_bits).select(
            "label",
            F.inline(vector_entries(extras={COUNT_FEATURE: F.lit(1.0)})).alias(
                "feature", "mass"
            ),
            F.col("received_at").alias("last_seen"),
        )
        table.merge(
            load_id,
            lambda existing_df: updates_df.unionByName(existing_df)
            .groupBy("label", "feature")
            .agg(F.sum("mass").alias("mass"), F.max("last_seen").alias("last_seen")),
        )

    runner.run_stream(
        feed.lines,
        upsert_batch,
        runner.checkpoint_folder(folder, feed),
        feed.live,
        time_limit,
    )
    model_df = table.read()
    is_doc_count = F.col("feature") == COUNT_FEATURE
    doc_counts = model_df.filter(is_doc_count).selectExpr(
        "label", "bigint(mass) AS n_docs"
    )
    return model_df.filter(~is_doc_count).join(
        broadcast_if_small(doc_counts, len(LABELS)), "label"
    )


def monitor_accuracy(
    posts: DataFrame,
    classifiers: Sequence[Model],
    folder: str,
    stop_words: Collection[str],
    live: bool = False,
    time_limit: float | None = None,
) -> DataFrame:
    """Track each frozen classifier's cumulative and recent accuracy per batch of streamed posts."""
    feature_bits = classifiers[0].key.feature_bits
    vectors = features.vectorize(posts.filter(is_labelled()), stop_words, feature_bits)
    keys = ["batch_no", "classifier"]
    counts = (
        scoring.classify(vectors, classifiers)
        .groupBy(*keys)
        .agg(*metrics.accuracy_counts())
    )
    return evaluation.with_running_accuracy(
        runner.maintain_aggregate(counts, keys, folder, live, time_limit)
    )


def track_sentiment(
    posts: DataFrame,
    classifier: Model,
    folder: str,
    stop_words: Collection[str],
    window: str = "10 minutes",
    live: bool = False,
    time_limit: float | None = None,
) -> DataFrame:
    """Track the fraction of posts predicted positive per event-time window on `posted_at`.

    There is no watermark, so a post updates its window no matter how late it arrives. This costs
    four counters of state per window, regardless of the number of posts.
    """
    timestamped_posts = posts.filter(F.col("posted_at").isNotNull())
    vectors = features.vectorize(
        timestamped_posts, stop_words, classifier.key.feature_bits
    )
    counts = (
        scoring.classify(vectors, [classifier])
        .groupBy(F.window("posted_at", window)["start"].alias("window_start"))
        .agg(
            *metrics.accuracy_counts(),
            F.count_if(F.col("prediction") == POSITIVE).alias("n_positive"),
            F.count_if(F.col("label").isin(*LABELS)).alias("n_labelled"),
        )
    )
    return runner.maintain_aggregate(
        counts, ["window_start"], folder, live, time_limit
    ).selectExpr(
        "window_start",
        "n_rows",
        "n_positive",
        "n_positive / n_rows AS positive_share",
        "n_labelled",
        "try_divide(n_correct, n_labelled) AS accuracy",
    )
