"""Multinomial naive Bayes implemented with aggregations and joins.

The model is a sum over posts, so "the model after batch 7" or "without fold 3" is a window over
per-batch sums, and a whole series of models can be trained and applied in one job.

A post's margin is linear in its augmented features: its vector, plus a `COUNT_FEATURE` entry for
the prior and a `TOTAL_FEATURE` entry for the smoothed denominators.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.labels import finite_or_null
from moodmill.functions.vectors import vector_entries, vector_sum
from moodmill.models import COUNT_FEATURE, LinearScore, Model, Weights, class_scores
from moodmill.operators import blocks, scoring
from moodmill.operators.features import get_vector_size
from moodmill.operators.ranking import preceding_rows_window, window_sum
from moodmill.settings import LABELS, NB_SMOOTHING
from moodmill.storage.reuse import cached

TOTAL_FEATURE = -2
FEATURE_SUM_COLUMNS = tuple(f"mass_{label}" for label in LABELS)


def explode_features(vectors: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per post and augmented feature: `keep_cols`, `label`, `feature`, `value`."""
    # Summing in a separate projection keeps the generator within whole-stage code generation.
    with_total = vectors.withColumn("total", vector_sum())
    extras = {COUNT_FEATURE: F.lit(1.0), TOTAL_FEATURE: F.col("total")}
    return with_total.select(
        *keep_cols, "label", F.inline(vector_entries(extras=extras))
    )


def value_by_label() -> dict[str, Column]:
    """Return an exploded feature row's contribution to each of the `FEATURE_SUM_COLUMNS`."""
    return {
        name: F.expr(f"if(label = {label}, value, 0D)")
        for name, label in zip(FEATURE_SUM_COLUMNS, LABELS)
    }


def feature_sum_aggs(
    only: Column | None = None, aliases: Sequence[str] = FEATURE_SUM_COLUMNS
) -> list[Column]:
    """Build aggregates that sum exploded features by label, optionally filtered by `only`."""
    values = (
        value if only is None else F.when(only, value)
        for value in value_by_label().values()
    )
    return [F.sum(value).alias(name) for name, value in zip(aliases, values)]


def feature_sum_columns_for(model_id: int) -> list[str]:
    """Return one model's feature sum column names in a wide table of several models."""
    return [f"{name}_{model_id}" for name in FEATURE_SUM_COLUMNS]


def sum_features_by_label(vectors: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the `FEATURE_SUM_COLUMNS` for every feature, grouped by `group_cols`."""
    return (
        explode_features(vectors, *group_cols)
        .groupBy(*group_cols, "feature")
        .agg(*feature_sum_aggs())
    )


def log_odds(
    n_buckets: int | Column,
    alpha: float = NB_SMOOTHING,
    masses: Sequence[str] = FEATURE_SUM_COLUMNS,
) -> Column:
    """Return the log-odds weight of `feature` from the two feature sum columns in `masses`.

    Smoothing is applied over `n_buckets` buckets. The prior term is infinite while a label is
    unseen, so that the other label is predicted.
    """
    negative, positive = (F.col(name) for name in masses)
    prior = F.when(positive == 0, -math.inf).when(negative == 0, math.inf)
    smoothing = alpha * n_buckets
    return (
        F.when(
            F.col("feature") == COUNT_FEATURE,
            prior.otherwise(F.ln(positive / negative)),
        )
        .when(
            F.col("feature") == TOTAL_FEATURE,
            F.ln((negative + smoothing) / (positive + smoothing)),
        )
        .otherwise(F.ln((positive + alpha) / (negative + alpha)))
    )


def partial_fit(model: Model, vectors: DataFrame) -> Model:
    """Return `model` incrementally trained on the labelled `vectors`."""
    return _add_feature_sums(
        model, scoring.collect_weights(sum_features_by_label(vectors))
    )


def fit_batch_by_batch(model: Model, vectors: DataFrame) -> Iterator[tuple[int, Model]]:
    """Yield each `batch_no` in order with the updated model, scanning `vectors` only once."""
    # Each batch is already aggregated by feature, so the model size bounds each collected list.
    batches = (
        sum_features_by_label(vectors, "batch_no")
        .groupBy("batch_no")
        .agg(F.collect_list(F.struct("feature", *FEATURE_SUM_COLUMNS)).alias("sums"))
        .select(
            "batch_no",
            "sums.feature",
            *(f"sums.{name}" for name in FEATURE_SUM_COLUMNS),
        )
    )
    for batch_no, features, *sums in batches.orderBy("batch_no").toLocalIterator():
        model = _add_feature_sums(
            model, Weights.summed(np.array(features), np.array(sums).T)
        )
        yield batch_no, model


def _add_feature_sums(model: Model, masses: Weights) -> Model:
    return replace(
        model,
        weights=model.weights + masses.without_tallies(),
        rows=model.rows_plus(masses.tally(COUNT_FEATURE)),
    )


def predict(model: Model, vectors: DataFrame) -> DataFrame:
    """Add the per-label log scores `score_0` and `score_4`, plus `margin` and `prediction`."""
    score_cols = [f"score_{label}" for label in LABELS]
    scored = scoring.with_scores(vectors, dict(zip(score_cols, class_scores(model))))
    margin = (
        F.col("score_4") - F.col("score_0") if model.n_learned else F.lit(-math.inf)
    )
    predictions = scoring.with_prediction(scored.withColumn("margin", margin))
    return predictions.withColumns(
        {name: finite_or_null(F.col(name)) for name in score_cols}
    )


def predict_prequential(
    vectors: DataFrame,
    order_cols: Sequence[str] = ("batch_no",),
    only: Column | None = None,
) -> DataFrame:
    """Predict each labelled post with a model trained on all earlier steps in `order_cols`.

    `only` is a filter on `order_cols` that selects the steps to predict. The result has `row_id`,
    `order_cols`, `label`, `margin` and `prediction`. A bucket's window partition holds one row per
    step, not per post. `vectors` is read twice, so consider caching it.
    """
    step_filter = F.lit(True) if only is None else only
    preceding_window = preceding_rows_window(["feature"], *order_cols)
    weights = (
        sum_features_by_label(vectors, *order_cols)
        .withColumns(
            {name: window_sum(name, preceding_window) for name in FEATURE_SUM_COLUMNS}
        )
        .select(
            *order_cols, "feature", log_odds(get_vector_size(vectors)).alias("margin")
        )
        .filter(step_filter & (F.col("margin") != 0))
    )
    test_features = explode_features(vectors.filter(step_filter), "row_id", *order_cols)
    margins = scoring.join_dot_products(
        test_features, weights, ["margin"], on=order_cols
    )
    return scoring.with_prediction(margins)


def predict_out_of_fold(
    vectors: DataFrame, n_folds: int, alphas: Mapping[str, float]
) -> DataFrame:
    """Predict each labelled post, once per named `alpha`, with a model trained on the other folds.

    The models have one row per fold and bucket regardless of the number of posts, so they are
    broadcast to avoid shuffling post features. `vectors` is read twice, so consider caching it.
    """
    with_folds = vectors.withColumn("fold", F.pmod("row_id", n_folds).cast("int"))
    feature_window = Window.partitionBy("feature")
    weights = (
        sum_features_by_label(with_folds, "fold")
        .withColumns(
            {
                name: F.sum(name).over(feature_window) - F.col(name)
                for name in FEATURE_SUM_COLUMNS
            }
        )
        .withColumns(
            {
                name: log_odds(get_vector_size(vectors), alpha)
                for name, alpha in alphas.items()
            }
        )
        .drop(*FEATURE_SUM_COLUMNS)
    )
    with cached(weights):
        fold_tables = (
            weights.filter(F.col("fold") == fold).drop("fold")
            for fold in range(n_folds)
        )
        scores = {
            f"margin_{fold}_{slot}": _build_margin_score(fold_weights.slots(slot))
            for fold, fold_weights in enumerate(
                map(scoring.collect_weights, fold_tables)
            )
            for slot in range(len(alphas))
        }

    def margin_agg(slot: int) -> Column:
        fold_margins = F.array(*(f"margin_{fold}_{slot}" for fold in range(n_folds)))
        return F.coalesce(F.sum(F.get(fold_margins, "fold")), F.lit(0.0))

    group_cols = ["row_id", "fold", "label"]
    grouped = blocks.scored(with_folds.select(*group_cols, "vector"), scores).groupBy(
        *group_cols
    )
    margins = grouped.agg(
        *(margin_agg(slot).alias(name) for slot, name in enumerate(alphas))
    )
    return scoring.unpivot_margins(margins, list(alphas), "alpha")


def _build_margin_score(weights: Weights) -> LinearScore:
    """Build the margin function from the `log_odds` weights of all features."""
    return LinearScore(
        weights.without_tallies(),
        weights.tally(COUNT_FEATURE).item(),
        weights.tally(TOTAL_FEATURE).item(),
    )


def predict_per_variant(
    masses: DataFrame,
    test_features: DataFrame,
    variant_col: str,
    bucket_counts: Mapping[int, int],
    bundle_by: Sequence[str] = (),
) -> DataFrame:
    """Predict posts once per value of `variant_col`, using that variant's exploded features.

    `bucket_counts` maps each variant to its number of buckets. `masses` has one row per feature,
    with each variant's sums (see `feature_sum_columns_for`), which are null where a model has not
    seen the feature. For `bundle_by`, see `scoring.join_dot_products`.
    """
    weight_exprs = {
        str(model_id): log_odds(n, masses=feature_sum_columns_for(model_id))
        for model_id, n in bucket_counts.items()
    }
    weights = masses.withColumns(weight_exprs).select(
        *bundle_by, "feature", *weight_exprs
    )
    max_rows = None if bundle_by else masses.count()
    margins = scoring.join_dot_products(
        test_features,
        weights,
        list(weight_exprs),
        max_rows=max_rows,
        variant=variant_col,
        bundle_by=bundle_by,
    )
    predictions = scoring.unpivot_margins(margins, list(weight_exprs), variant_col)
    return predictions.withColumn(variant_col, F.col(variant_col).cast("int"))
