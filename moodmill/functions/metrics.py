"""Classification metrics. All derive from the 2x2 confusion matrix, so one aggregation suffices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.settings import LABELS

# The first digit is the true label, the second the prediction.
CONFUSION_COLUMNS = ("cm00", "cm04", "cm40", "cm44")
CONFUSION_SCHEMA = ", ".join(f"{name} long" for name in CONFUSION_COLUMNS)
METRIC_COLUMNS = (
    "accuracy",
    "recall_0",
    "recall_4",
    "precision_0",
    "precision_4",
    "f1_0",
    "f1_4",
)


def confusion_counts() -> list[Column]:
    """Return the `CONFUSION_COLUMNS` aggregates over `label` and `prediction`."""
    return [
        F.expr(f"count_if(label = {actual} AND prediction = {predicted})").alias(
            f"cm{actual}{predicted}"
        )
        for actual in LABELS
        for predicted in LABELS
    ]


def accuracy_counts() -> list[Column]:
    """Return the `n_rows` and `n_correct` aggregates over `label` and `prediction`."""
    return [
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(prediction = label) AS n_correct"),
    ]


def n_scored() -> Column:
    return F.expr("cm00 + cm04 + cm40 + cm44")


def n_correct() -> Column:
    return F.expr("cm00 + cm44")


def accuracy() -> Column:
    """Return the fraction of correct predictions, or null if no rows were scored."""
    return F.try_divide(n_correct(), n_scored())


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def recall(label: int) -> Column:
    """Return the recall for `label`, or 0 if no post has that label."""
    return divide_or_zero(f"cm{label}{label}", F.expr(f"cm{label}0 + cm{label}4"))


def precision(label: int) -> Column:
    """Return the precision for `label`, or 0 if it was never predicted."""
    return divide_or_zero(f"cm{label}{label}", F.expr(f"cm0{label} + cm4{label}"))


def f1(label: int) -> Column:
    """Return the harmonic mean of precision and recall, or null if both are 0."""
    p, r = precision(label), recall(label)
    return F.try_divide(2 * p * r, p + r)


def class_metrics() -> dict[str, Column]:
    """Map each name in `METRIC_COLUMNS` to its expression over `CONFUSION_COLUMNS`."""
    return {
        "accuracy": accuracy(),
        **{f"recall_{label}": recall(label) for label in LABELS},
        **{f"precision_{label}": precision(label) for label in LABELS},
        **{f"f1_{label}": f1(label) for label in LABELS},
    }
