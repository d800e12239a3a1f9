"""Data profiling before training: label validation and text cleaning statistics."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions import text
from moodmill.functions.labels import has_text
from moodmill.settings import LABELS, MAX_SLOTS


def count_posts_by_batch(posts: DataFrame) -> dict[int, int]:
    """Return post counts in ascending `batch_no` order, for jobs that iterate over batches."""
    return dict(sorted(posts.groupBy("batch_no").count().collect()))


def collect_classes(posts: DataFrame) -> tuple[int, ...]:
    """Return the sorted distinct labels of posts with text.

    Raises `ValueError` if there are more labels than a model supports.
    """
    labels = (
        posts.filter(has_text()).select("label").dropna().distinct().take(MAX_SLOTS + 1)
    )
    if len(labels) > MAX_SLOTS:
        raise ValueError(f"the posts have more than {MAX_SLOTS} different labels")
    return tuple(sorted(row.label for row in labels))


def check_batch_classes(posts: DataFrame) -> DataFrame:
    """Report, per batch, the labels of posts with text and whether they match the expected two."""
    label = F.col("label")
    conditions = {
        "n_no_text": ~F.col("has_text"),
        "n_no_label": F.col("has_text") & label.isNull(),
        **{f"n_{expected}": label == expected for expected in LABELS},
        "n_other": ~label.isin(*LABELS),
    }
    return (
        posts.groupBy(
            "batch_no",
            has_text().alias("has_text"),
            F.when(has_text(), label).alias("label"),
        )
        .agg(F.count("*").alias("n"))
        .groupBy("batch_no")
        .agg(
            F.sort_array(F.collect_list(label)).alias("classes"),
            F.sum("n").alias("n_rows"),
            *(
                F.sum(F.when(cond, F.col("n")).otherwise(0)).alias(k)
                for k, cond in conditions.items()
            ),
        )
        .withColumn("as_expected", F.col("classes") == F.lit(list(LABELS)))
    )


def token_trace(posts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return each token with its position, normalised form and the step that removes it, if any."""
    return (
        posts.select(
            "row_id", F.posexplode(text.tokenize(F.col("text"))).alias("pos", "token")
        )
        .withColumn("normalized", text.normalize_token(F.col("token")))
        .withColumn("fate", text.classify_token(F.col("normalized"), stop_words))
    )


def compute_cleaning_losses(posts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Count, per batch, the tokens removed by each cleaning step and the posts left without terms.

    `n_full_stop` counts the terms that are dropped only because they are adjacent to a full stop.
    """
    raw_text = F.col("text")
    token_counts = (
        posts.filter(has_text())
        .withColumn("alphanumeric", text.extract_alphanumeric_tokens(raw_text))
        .withColumn("words", text.remove_stop_words(F.col("alphanumeric"), stop_words))
        .select(
            "batch_no",
            F.size(text.tokenize(raw_text)).alias("tokens"),
            F.size("alphanumeric").alias("alphanumeric"),
            F.size("words").alias("words"),
            F.size(
                F.filter("words", lambda w: F.length(w) >= text.MIN_TERM_LENGTH)
            ).alias("terms"),
            F.size(
                text.extract_terms(text.replace_periods(raw_text, ""), stop_words)
            ).alias("rescued"),
        )
    )
    return token_counts.groupBy("batch_no").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(tokens) AS n_tokens"),
        F.expr("sum(tokens - alphanumeric) AS n_not_alnum"),
        F.expr("sum(alphanumeric - words) AS n_stop_words"),
        F.expr("sum(words - terms) AS n_too_short"),
        F.expr("sum(terms) AS n_terms"),
        F.expr("sum(rescued - terms) AS n_full_stop"),
        F.expr("count_if(terms = 0) AS n_zero_rows"),
    )
