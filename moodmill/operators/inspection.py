"""Inspect saved classifiers on posts: top terms, vocabulary coverage and version comparisons."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moodmill.functions import metrics
from moodmill.functions.labels import predicted_label
from moodmill.models import CLASSIFIERS, LinearScore, Model, Weights, decision_score
from moodmill.operators import evaluation, features, scoring, vocabulary
from moodmill.operators.ranking import unpartitioned_window, top_k_per_group
from moodmill.settings import LABELS, POSITIVE
from moodmill.storage.model_store import ModelCatalog, n_learned, version_history_window
from moodmill.storage.staging import store, workspace

# Maximum number of model versions loaded and scored in one scan of the posts.
VERSIONS_PER_SCAN = 32


def top_weighted_terms(
    posts_df: DataFrame,
    stop_words: Collection[str],
    classifiers: Sequence[Model],
    k: int = 25,
) -> DataFrame:
    """Return each classifier's `k` terms in `posts_df` weighted most towards each label."""
    bits = classifiers[0].key.feature_bits
    # A term's weight is the margin of a post containing only that term, excluding the bias.
    single_term_df = vocabulary.compute_term_frequencies(posts_df, stop_words).select(
        "term", "n_rows", F.col("term").alias("row_id"), F.array("term").alias("terms")
    )
    zero_bias_scores = {
        model.key.model: replace(decision_score(model), bias=0.0)
        for model in classifiers
    }
    weights_df = (
        scoring.with_scores(
            features.with_vector(single_term_df, bits), zero_bias_scores
        )
        .unpivot(["term", "n_rows"], list(zero_bias_scores), "classifier", "weight")
        .withColumn("label", F.explode(F.lit(list(LABELS))))
    )
    label_weight = F.expr(f"round(if(label = {POSITIVE}, weight, -weight), 6)")
    top_terms_df = top_k_per_group(
        weights_df, ["classifier", "label"], [label_weight.desc(), F.col("term")], k
    )
    return features.with_feature_index(top_terms_df, bits).select(
        "classifier", "label", "place", "term", "feature", "weight", "n_rows"
    )


def compute_vocabulary_coverage(
    posts_df: DataFrame, stop_words: Collection[str], classifiers: Sequence[Model]
) -> DataFrame:
    """Count out-of-vocabulary terms, and posts with no known terms, per batch and classifier.
    A term is out of vocabulary if the classifier has no weight for its bucket."""
    counts_df = features.with_term_counts(
        features.with_terms(posts_df, stop_words), classifiers[0].key.feature_bits
    ).selectExpr("row_id", "batch_no", "size(terms) AS terms", "counts AS vector")
    known_term_scores = {
        model.key.model: LinearScore(
            Weights(model.weights.features, np.ones((len(model.weights.features), 1)))
        )
        for model in classifiers
    }
    return (
        scoring.with_scores(counts_df, known_term_scores)
        .unpivot(["batch_no", "terms"], list(known_term_scores), "classifier", "known")
        .groupBy("batch_no", "classifier")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("sum(terms) AS n_terms"),
            F.expr("sum(terms - bigint(known)) AS n_unseen"),
            F.expr(
                "try_divide(sum(terms - bigint(known)), sum(terms)) AS unseen_share"
            ),
            F.expr("count_if(known = 0) AS n_blind_rows"),
        )
    )


def _is_trained_classifier() -> Column:
    return F.col("model").isin(*CLASSIFIERS) & (n_learned() > 0)


def _with_predictions(
    terms_df: DataFrame, catalog: ModelCatalog, versions: Sequence[Row]
) -> DataFrame:
    """Add `predictions`, a map from model id to predicted label, hashing once per width."""
    models = dict(
        zip((version.model_id for version in versions), catalog.load(versions))
    )
    for bits in sorted({model.key.feature_bits for model in models.values()}):
        scores = {
            f"margin_{model_id}": decision_score(model)
            for model_id, model in models.items()
            if model.key.feature_bits == bits
        }
        terms_df = scoring.with_scores(
            features.with_vector(terms_df, bits), scores
        ).drop("vector")
    labels = [predicted_label(F.col(f"margin_{model_id}")) for model_id in models]
    predictions = F.map_from_arrays(F.lit(list(models)), F.array(*labels)).cast(
        "map<long, int>"
    )
    return terms_df.select("label", predictions.alias("predictions"))


def _chunk_versions(versions: Sequence[Row], size: int) -> list[Sequence[Row]]:
    """Split `versions` into chunks. Empty input yields one empty chunk so results keep a schema."""
    return list(batched(versions, size)) or [()]


def rank_current_classifiers(
    labelled_df: DataFrame, stop_words: Collection[str], catalog: ModelCatalog
) -> DataFrame:
    """Evaluate the current version of every classifier and setting, and rank them by accuracy."""
    current_df = catalog.current_versions().filter(_is_trained_classifier())
    terms_df = features.with_terms(labelled_df, stop_words)
    prediction_dfs = [
        _with_predictions(terms_df, catalog, versions).select(
            "label", F.explode_outer("predictions").alias("model_id", "prediction")
        )
        for versions in _chunk_versions(
            current_df.orderBy("feature_bits").collect(), VERSIONS_PER_SCAN
        )
    ]
    counts_df = evaluation.confusion_matrix(
        reduce(DataFrame.unionByName, prediction_dfs), "model_id"
    )
    return counts_df.join(catalog.versions(), "model_id").select(
        F.col("model").alias("classifier"),
        "feature_bits",
        "batch_size",
        "model_id",
        *metrics.CONFUSION_COLUMNS,
        metrics.accuracy().alias("accuracy"),
        F.rank().over(unpartitioned_window(metrics.n_correct().desc())).alias("place"),
    )


def _count_prediction_flips(
    terms_df: DataFrame, catalog: ModelCatalog, pairs: Sequence[Row]
) -> DataFrame:
    """Count prediction flips between each pair's `version` and `previous` in a single scan."""
    versions_by_id = {version.model_id: version for pair in pairs for version in pair}
    id_pairs = [[pair.version.model_id, pair.previous.model_id] for pair in pairs]
    return (
        _with_predictions(terms_df, catalog, list(versions_by_id.values()))
        .withColumn("pair", F.explode(F.lit(id_pairs).cast("array<array<long>>")))
        .selectExpr(
            "pair[0] AS model_id",
            "pair[1] AS previous_id",
            "predictions[pair[0]] = label AS is_right",
            "predictions[pair[1]] = label AS was_right",
        )
        .groupBy("model_id", "previous_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(is_right) AS n_correct"),
            F.expr("count_if(is_right AND NOT was_right) AS n_fixed"),
            F.expr("count_if(was_right AND NOT is_right) AS n_broken"),
        )
    )


def _paginate(pairs_df: DataFrame, size: int) -> Iterator[list[Row]]:
    """Yield version pairs in pages of up to `size` rows, using keyset pagination on model id."""
    model_id = F.col("version.model_id")
    remaining_df = pairs_df
    while page := remaining_df.orderBy(model_id).take(size):
        yield page
        remaining_df = pairs_df.filter(model_id > page[-1].version.model_id)


def version_flips(
    labelled_df: DataFrame, stop_words: Collection[str], catalog: ModelCatalog
) -> DataFrame:
    """Count each trained classifier version's fixes and regressions against the previous version.

    A history too long for one scan is paginated. In that case the posts are tokenized once, and
    only one page of versions and weights is held in memory at a time.
    """
    trained_df = catalog.versions().filter(_is_trained_classifier())
    version = F.struct(*trained_df.columns)
    previous = F.lag(version).over(version_history_window())
    pairs_df = trained_df.select(
        version.alias("version"), previous.alias("previous")
    ).dropna()

    terms_df, page_size = (
        features.with_terms(labelled_df, stop_words),
        VERSIONS_PER_SCAN // 2,
    )
    if len(first_page := pairs_df.take(page_size + 1)) <= page_size:
        flip_dfs = [_count_prediction_flips(terms_df, catalog, first_page)]
    else:
        with workspace(labelled_df.sparkSession, "version-flips") as staging:
            terms_df = staging.store(
                terms_df.select("row_id", "label", "terms"), "terms"
            )
            pages = _paginate(staging.store(pairs_df, "pairs"), page_size)
            flip_dfs = [
                store(_count_prediction_flips(terms_df, catalog, page), "flips")
                for page in pages
            ]
    names_df = trained_df.selectExpr("model_id", "model AS classifier")
    counts_df = reduce(DataFrame.unionByName, flip_dfs).join(names_df, "model_id")
    return counts_df.select(
        "model_id",
        "previous_id",
        "classifier",
        "n_rows",
        "n_correct",
        "n_fixed",
        "n_broken",
    )
