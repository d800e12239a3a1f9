"""Classifier evaluation metrics.

`scored` is a DataFrame with one row per post and classifier, as returned by `scoring.classify`.
`margins` has one column per classifier, as returned by `scoring.with_margins`.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions import metrics
from moodmill.functions.arrays import to_tagged_structs
from moodmill.functions.labels import predicted_label
from moodmill.operators.ranking import top_k_per_group, with_prefix_sums
from moodmill.settings import NEGATIVE, POSITIVE
from moodmill.storage.reuse import checkpoint

# Margins are compared at this many decimals, so that floating-point error does not break ties.
MARGIN_DECIMALS = 6

# Width of the margin ranges that partition cumulative sums: at most 62,500 distinct values each.
MARGIN_RANGE = 1 / 16

# The rank error of a margin quantile is at most the number of rows divided by this.
QUANTILE_ACCURACY = 1000


def confusion_matrix(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the four confusion matrix counts, grouped by `group_cols`."""
    return predictions.groupBy(*group_cols).agg(*metrics.confusion_counts())


def class_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute confusion counts, accuracy, and per-label recall, precision and F1 for each group."""
    return confusion_matrix(predictions, *group_cols).withColumns(
        metrics.class_metrics()
    )


def metrics_by_class(
    confusion: DataFrame, classes: Sequence[int], *group_cols: str
) -> DataFrame:
    """Compute one-vs-rest metrics from the `n_rows` of each `label` and `prediction` pair.

    `accuracy` is over all classes. Recall and precision are 0 where undefined, and F1 is then null.
    """

    def count_where(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, n_rows, 0))")

    recall, precision = (
        metrics.divide_or_zero("n_right", n) for n in ("n_labelled", "n_predicted")
    )
    return (
        confusion.withColumn("class_label", F.explode(F.lit(list(classes))))
        .groupBy(*group_cols, "class_label")
        .agg(
            count_where("label = class_label AND prediction = label").alias("n_right"),
            count_where("label = class_label").alias("n_labelled"),
            count_where("prediction = class_label").alias("n_predicted"),
            (count_where("prediction = label") / F.sum("n_rows")).alias("accuracy"),
        )
        .withColumns({"recall": recall, "precision": precision})
        .withColumn("f1", F.try_divide(2 * precision * recall, precision + recall))
    )


def reindex_by_values(
    summary: DataFrame, key_col: str, values: Sequence[int | str]
) -> DataFrame:
    """Return one `summary` row per listed value of `key_col`, with nulls for missing keys."""
    keys = summary.sparkSession.range(1).select(
        F.explode(F.lit(list(values))).alias(key_col)
    )
    return keys.join(summary, key_col, "left")


def pairwise_agreement(margins: DataFrame, classifiers: Sequence[str]) -> DataFrame:
    """Compute the contingency table, agreement rate and McNemar's statistic per classifier pair."""
    label = F.col("label")
    correct_flags = [
        (predicted_label(F.col(name)) == label).alias(name) for name in classifiers
    ]
    pairs = [
        F.struct(
            F.lit(a).alias("classifier_a"),
            F.lit(b).alias("classifier_b"),
            F.col(a).alias("a"),
            F.col(b).alias("b"),
        )
        for a, b in combinations(sorted(classifiers), 2)
    ]
    outcomes = {
        "both_right": "a AND b",
        "only_a_right": "a AND NOT b",
        "only_b_right": "b AND NOT a",
        "both_wrong": "NOT a AND NOT b",
    }
    n_agreed = F.expr("both_right + both_wrong")
    n_disagreed = F.expr("only_a_right + only_b_right")
    correct_diff = F.expr("only_a_right - only_b_right")
    return (
        margins.groupBy(*correct_flags)
        .agg(F.count("*").alias("n"))
        .select(F.inline(F.array(*pairs)), "n")
        .groupBy("classifier_a", "classifier_b")
        .agg(
            *(
                F.expr(f"sum(if({cond}, n, 0))").alias(name)
                for name, cond in outcomes.items()
            )
        )
        .withColumn("agreement", n_agreed / (n_agreed + n_disagreed))
        .withColumn("mcnemar", F.try_divide(F.pow(correct_diff, 2), n_disagreed))
    )


def majority_vote(margins: DataFrame, classifiers: Sequence[str]) -> DataFrame:
    """Compute majority-vote metrics and unanimous prediction counts for each batch."""
    votes = sum(
        (predicted_label(F.col(name)) == POSITIVE).cast("int") for name in classifiers
    )
    majority_label = F.when(2 * F.col("votes") > len(classifiers), POSITIVE).otherwise(
        NEGATIVE
    )
    is_unanimous = F.col("votes").isin(0, len(classifiers))
    is_correct = F.expr("prediction = label")
    conditions = {
        "n_unanimous": is_unanimous,
        "n_unanimous_right": is_unanimous & is_correct,
    }
    return (
        margins.withColumn("votes", votes)
        .withColumn("prediction", majority_label)
        .groupBy("batch_no")
        .agg(
            *metrics.confusion_counts(),
            *(F.count_if(c).alias(n) for n, c in conditions.items()),
        )
        .withColumns(metrics.class_metrics())
        .select(
            "batch_no", *metrics.CONFUSION_COLUMNS, *metrics.METRIC_COLUMNS, *conditions
        )
    )


def _cumulative_counts_by_margin(scored: DataFrame) -> DataFrame:
    """Count each label's posts at and below each distinct rounded margin, per classifier."""
    counts = scored.groupBy(
        "classifier", F.round("margin", MARGIN_DECIMALS).alias("margin")
    ).agg(
        F.count_if(F.col("label") == NEGATIVE).alias("n_0"),
        F.count_if(F.col("label") == POSITIVE).alias("n_4"),
    )
    margin_range = F.floor(F.col("margin") / MARGIN_RANGE)
    binned_counts = checkpoint(counts).dropna().withColumn("range", margin_range)
    sum_cols = {"below_0": "n_0", "below_4": "n_4"}
    return with_prefix_sums(
        binned_counts, ["classifier"], ["range", "margin"], sum_cols
    )


def roc_auc(scored: DataFrame, classifiers: Sequence[str]) -> DataFrame:
    """Compute each classifier's exact ROC AUC from correctly ranked (positive, negative) pairs."""
    summary = (
        _cumulative_counts_by_margin(scored)
        .groupBy("classifier")
        .agg(
            F.sum("n_0").alias("n_0"),
            F.sum("n_4").alias("n_4"),
            F.expr("sum(n_4 * (below_0 + n_0 / 2))").alias("pairs_won"),
        )
        .withColumn("auc", F.expr("try_divide(pairs_won, double(n_0) * n_4)"))
        .drop("pairs_won")
    )
    return reindex_by_values(summary, "classifier", classifiers).fillna(
        0, ["n_0", "n_4"]
    )


def find_best_threshold(scored: DataFrame) -> DataFrame:
    """Find the lowest inclusive decision threshold that maximizes each classifier's accuracy."""
    candidate = F.struct(
        F.expr("below_4 - below_0").alias("loss"), "margin", "below_0", "below_4"
    )
    return (
        _cumulative_counts_by_margin(scored)
        .groupBy("classifier")
        .agg(
            F.min(candidate).alias("best"),
            F.sum("n_0").alias("n_0"),
            F.sum("n_4").alias("n_4"),
        )
        .selectExpr(
            "classifier",
            "best.margin AS threshold",
            "best.below_0 AS cm00",
            "n_0 - best.below_0 AS cm04",
            "best.below_4 AS cm40",
            "n_4 - best.below_4 AS cm44",
        )
        .withColumn("accuracy", metrics.accuracy())
    )


def calibration_curve(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted and observed positive rates per bin. Margins must be log odds."""
    p = F.col("p")
    y = (F.col("label") == POSITIVE).cast("double")
    bin_no = F.when(p == 1, n_bins - 1).otherwise(F.floor(n_bins * p)).cast("int")
    return (
        scored.withColumn("p", 1 / (1 + F.exp(-F.col("margin"))))
        .groupBy(bin_no.alias("bin"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(p).alias("mean_p"),
            F.avg(y).alias("share_4"),
            F.avg((p - y) * (p - y)).alias("brier"),
        )
        .filter(F.col("mean_p").isNotNull())
    )


def confident_errors(scored: DataFrame, k: int = 50) -> DataFrame:
    """Return the top `k` misclassified posts by absolute margin, per classifier and true label."""
    misclassified = scored.filter("prediction != label AND margin IS NOT NULL")
    order_cols = [F.round(F.abs("margin"), MARGIN_DECIMALS).desc(), F.col("row_id")]
    return top_k_per_group(misclassified, ["classifier", "label"], order_cols, k)


def margin_quantiles(scored: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate margin percentiles per batch and classifier using mergeable sketches."""
    fractions = [pct / 100 for pct in percentiles]
    margin_by_percentile = {
        pct: F.col("margins")[i] for i, pct in enumerate(percentiles)
    }
    return (
        scored.groupBy("batch_no", "classifier")
        .agg(
            F.count("margin").alias("n_rows"),
            F.percentile_approx("margin", fractions, QUANTILE_ACCURACY).alias(
                "margins"
            ),
        )
        .filter("n_rows > 0")
        .select("*", F.inline(to_tagged_structs("pct", "margin", margin_by_percentile)))
        .select("batch_no", "classifier", "pct", "n_rows", "margin")
    )


def with_running_accuracy(batch_counts: DataFrame, window_size: int = 3) -> DataFrame:
    """Add cumulative and rolling accuracy per classifier, pooling `n_correct` and `n_rows`."""
    cumulative = Window.partitionBy("classifier").orderBy("batch_no")
    rolling = cumulative.rowsBetween(1 - window_size, 0)
    return batch_counts.withColumns(
        {
            "n_so_far": F.sum("n_rows").over(cumulative),
            "accuracy_so_far": F.sum("n_correct").over(cumulative)
            / F.sum("n_rows").over(cumulative),
            "recent_accuracy": F.sum("n_correct").over(rolling)
            / F.sum("n_rows").over(rolling),
        }
    )
