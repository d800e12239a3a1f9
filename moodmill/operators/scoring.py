"""Score feature vectors with classifiers and cluster models."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.labels import finite_or_null, predicted_label
from moodmill.functions.vectors import vector_entries, vector_sum, squared_norm
from moodmill.models import (
    NB,
    LinearScore,
    Model,
    Weights,
    bucket_count,
    class_scores,
    decision_score,
)
from moodmill.operators.features import get_vector_size
from moodmill.operators.joins import skew_aware_join
from moodmill.settings import TIE_TOLERANCE
from moodmill.storage.reuse import checkpoint

# Maximum number of weights (48 MB) sent with each task. Larger models are joined as a table.
MAX_SHIPPED_WEIGHTS = 4_000_000

Scorer = Callable[[DataFrame, Mapping[str, LinearScore]], DataFrame]


def build_weights_table(
    spark: SparkSession, weights: Weights, names: Sequence[str]
) -> DataFrame:
    """Convert `weights` to a DataFrame with a `feature` column and one named column per slot."""
    columns = {
        "feature": weights.features.astype("int32"),
        **dict(zip(names, weights.values.T)),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_weights(table: DataFrame) -> Weights:
    """Collect a weights table to the driver; the inverse of `build_weights_table`.

    The table should have at most a few rows per bucket.
    """
    arrow_table = table.toArrow()
    values = arrow_table.drop_columns("feature").to_pandas().to_numpy(dtype="float64")
    return Weights.summed(arrow_table["feature"].to_numpy(), values)


def join_dot_products(
    entries_df: DataFrame,
    table: DataFrame,
    names: Sequence[str],
    on: Sequence[str] = (),
    max_rows: int | None = None,
    variant: str | None = None,
    bundle_by: Sequence[str] = (),
) -> DataFrame:
    """Compute each post's dot products with the `names` columns of a weights table.

    `table` is keyed by `on` and `feature`. `entries_df` has one row per vector entry, with its
    `feature`, its `value` and the post's columns, including `row_id`. Use this for weights that
    vary by batch or are too large to send with each task.

    `max_rows` is an upper bound on the table's size. If omitted, the table is checkpointed and
    counted. If the table is too large to broadcast, skewed buckets are salted.

    If a post has different entries for each of the `names`, the `variant` column identifies them.

    `bundle_by` names columns of both tables that are derived from `feature`. Features with the same
    values in them, which should be a few hundred at most, are packed into one row of arrays before
    the join. This shrinks the table enough that a model with a million buckets can be broadcast.
    """
    weights = {name: F.col(f"`{name}`") for name in names}
    join_keys = [*on, *(bundle_by or ["feature"])]
    if bundle_by:
        bundles = (
            _collect_weights(weight).alias(name) for name, weight in weights.items()
        )
        table = checkpoint(table.groupBy(*join_keys).agg(*bundles))
        max_rows = None
        weights = {name: _lookup_weight(bundle) for name, bundle in weights.items()}
    elif max_rows is None:
        table = checkpoint(table)
        max_rows = table.count()
    if variant:
        weights = {
            name: F.when(F.col(variant) == name, weight)
            for name, weight in weights.items()
        }
    entry_columns = ("feature", "value", variant, *bundle_by)
    post_columns = [name for name in entries_df.columns if name not in entry_columns]
    dot_products = [
        F.coalesce(F.sum(F.col("value") * weight), F.lit(0.0)).alias(name)
        for name, weight in weights.items()
    ]
    joined_df = skew_aware_join(
        entries_df, table, join_keys, "row_id", "left", max_rows
    )
    return joined_df.groupBy(*post_columns).agg(*dot_products)


def _collect_weights(weight: Column) -> Column:
    """Aggregate a group's non-null weights into a struct of `features` and `weights` arrays."""
    pairs = F.collect_list(
        F.when(weight.isNotNull(), F.struct("feature", weight.alias("weight")))
    )
    return F.struct(
        pairs["feature"].alias("features"), pairs["weight"].alias("weights")
    )


def _lookup_weight(bundle: Column) -> Column:
    """Return the weight of the row's `feature` in a `_collect_weights` struct; null if absent."""
    position = F.array_position(bundle["features"], F.col("feature")).cast("int")
    return F.get(bundle["weights"], position - 1)


def with_scores(vectors: DataFrame, scores: Mapping[str, LinearScore]) -> DataFrame:
    """Add one column per score.

    Up to `MAX_SHIPPED_WEIGHTS`, this is a stateless projection with no shuffle. Above that limit,
    streaming input is rejected because it cannot be regrouped by post; score each micro-batch
    instead.
    """
    n_weights = sum(len(score.weights.features) for score in scores.values())
    can_broadcast = n_weights <= MAX_SHIPPED_WEIGHTS
    if vectors.isStreaming and not can_broadcast:
        raise ValueError(f"{n_weights} weights are too many to apply inside a stream")
    products_df = (_broadcast_dot_products if can_broadcast else _joined_dot_products)(
        vectors, scores
    )
    columns = {}
    for name, score in scores.items():
        columns[name] = F.col(name) + float(score.bias)
        if score.base:
            columns[name] += vector_sum() * score.base
    return products_df.withColumns(columns)


def _broadcast_dot_products(
    vectors: DataFrame, scores: Mapping[str, LinearScore]
) -> DataFrame:
    weighted_df = vectors
    for name, score in scores.items():
        features = score.weights.features
        values = score.weights.values[:, 0]
        weighted_df = ElementwiseProduct(
            scalingVec=SparseVector(get_vector_size(vectors), features, values),
            inputCol="vector",
            outputCol=name,
        ).transform(weighted_df)
    return weighted_df.withColumns({name: vector_sum(name) for name in scores})


def _joined_dot_products(
    vectors: DataFrame, scores: Mapping[str, LinearScore]
) -> DataFrame:
    weights = Weights.side_by_side([score.weights for score in scores.values()])
    weights_df = build_weights_table(vectors.sparkSession, weights, list(scores))
    entries_df = vectors.select("row_id", F.inline_outer(vector_entries()))
    products_df = join_dot_products(
        entries_df, weights_df, list(scores), max_rows=len(weights.features)
    )
    return vectors.join(products_df, "row_id")


def _validate_feature_width(vectors: DataFrame, models: Sequence[Model]) -> None:
    for model in models:
        if bucket_count(model.key.feature_bits) != get_vector_size(vectors):
            raise ValueError(
                f"{model.key} does not fit vectors of {get_vector_size(vectors)} buckets"
            )


def with_margins(vectors: DataFrame, classifiers: Sequence[Model]) -> DataFrame:
    """Add one margin column per classifier, named after the classifier."""
    _validate_feature_width(vectors, classifiers)
    return with_scores(
        vectors, {model.key.model: decision_score(model) for model in classifiers}
    )


def with_classification(vectors: DataFrame, classifier: Model, name: str) -> DataFrame:
    """Add a struct column with the classifier's per-class `scores`, `margin` and `prediction`.

    Ties resolve to the lowest class. The score is null for a class that naive Bayes has not seen,
    and the margin is null unless the classifier is binary.
    """
    _validate_feature_width(vectors, [classifier])
    scores = {
        f"class_{slot}": score for slot, score in enumerate(class_scores(classifier))
    }
    decision_values = list(map(F.col, scores))
    margin = F.lit(None).cast("double")
    if len(scores) == 2:
        # A binary linear model has a single hyperplane, so its score is compared with zero.
        decision_values[0] = (
            decision_values[0] if classifier.key.model == NB else F.lit(0.0)
        )
        margin = finite_or_null(decision_values[1] - decision_values[0])
    classification = F.struct(
        F.array(*(finite_or_null(F.col(score)) for score in scores)).alias("scores"),
        margin.alias("margin"),
        F.lit(list(classifier.classes))[argmin("costs", len(scores))].alias(
            "prediction"
        ),
    )
    return (
        with_scores(vectors, scores)
        .withColumn("costs", F.array(*(-value for value in decision_values)))
        .withColumn(name, classification)
        .drop("costs", *scores)
    )


def with_prediction(margins_df: DataFrame) -> DataFrame:
    """Derive `prediction` from `margin` and replace infinite margins with null."""
    margin = F.col("margin")
    return margins_df.withColumns(
        {"margin": finite_or_null(margin), "prediction": predicted_label(margin)}
    )


def unpivot_margins(
    margins_df: DataFrame, names: Sequence[str], tag: str = "classifier"
) -> DataFrame:
    """Unpivot the margin columns into rows with `tag`, `margin` and `prediction`."""
    id_columns = [
        name for name in margins_df.columns if name not in names and name != "vector"
    ]
    return with_prediction(
        margins_df.unpivot(id_columns, [f"`{name}`" for name in names], tag, "margin")
    )


def classify(vectors: DataFrame, classifiers: Sequence[Model]) -> DataFrame:
    """Return one row per post and classifier, with `classifier`, `margin` and `prediction`."""
    names = [model.key.model for model in classifiers]
    return unpivot_margins(with_margins(vectors, classifiers), names)


def with_distances(
    vectors: DataFrame, centres: Weights, scorer: Scorer = with_scores
) -> DataFrame:
    """Add `distances`, an array with the squared Euclidean distance to each centre."""
    scores = {
        f"to_centre_{slot}": LinearScore(centres.slots(slot) * -2.0, bias=sq_norm)
        for slot, sq_norm in enumerate(centres.squared_lengths())
    }
    distances = [
        F.greatest(F.col("own_length") + F.col(score), F.lit(0.0)) for score in scores
    ]
    scored_df = scorer(vectors.withColumn("own_length", squared_norm()), scores)
    return scored_df.withColumn("distances", F.array(*distances)).drop(
        "own_length", *scores
    )


def argmin(array_column: str, max_length: int) -> Column:
    """Return the index of the minimum of an array column; ties resolve to the lowest index."""
    tie_threshold = F.array_min(array_column) + TIE_TOLERANCE
    return F.coalesce(
        *(
            F.when(F.get(array_column, index) <= tie_threshold, index)
            for index in range(max_length)
        )
    )


def assign_clusters(
    vectors: DataFrame, centres: Weights, scorer: Scorer = with_scores
) -> DataFrame:
    """Add the nearest `cluster` and the `sq_distance` to its centre."""
    return (
        with_distances(vectors, centres, scorer)
        .withColumn("cluster", argmin("distances", centres.n_slots))
        .withColumn("sq_distance", F.expr("distances[cluster]"))
        .drop("distances")
    )
