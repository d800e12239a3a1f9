"""Hyperparameter tuning experiments: each trains and evaluates a series of models.

`train_df` and `test_df` are labelled posts. Models in a series share their scans of the data.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from itertools import batched, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions import metrics
from moodmill.functions.arrays import to_tagged_structs
from moodmill.functions.vectors import vector_indices
from moodmill.models import (
    COUNT_FEATURE,
    Model,
    ModelKey,
    bucket_count,
    classifier_keys,
    decision_score,
)
from moodmill.operators import bayes, evaluation, features, online, scoring
from moodmill.operators.ranking import unpartitioned_window
from moodmill.storage.reuse import cached, checkpoint
from moodmill.storage.tables import create_small_table

# Maximum number of models scored in one scan of the test set.
MODELS_PER_SCAN = 32

# Sentinel hash width for a vector that can be reused at every width.
ANY_WIDTH = 0

# The hash width sweep partitions buckets by their low bits into at most this many groups (`lane`).
# Each group's weights are broadcast in bundles of `BUCKETS_PER_BUNDLE` buckets.
MAX_PARALLEL_SLOTS = 4096
BUCKETS_PER_BUNDLE = 256


def _aggregate_by_variant(
    predictions_df: DataFrame, variant_col: str, values: Sequence[int | str]
) -> DataFrame:
    """Return confusion counts and accuracy per variant, including variants with no test posts."""
    counts_df = evaluation.confusion_matrix(predictions_df, variant_col)
    reindexed_df = evaluation.reindex_by_values(counts_df, variant_col, values).fillna(
        0
    )
    return reindexed_df.withColumn("accuracy", metrics.accuracy())


def prequential_metrics(vectors_df: DataFrame) -> DataFrame:
    """Evaluate naive Bayes on each batch after the first, training on all earlier batches."""
    with cached(vectors_df.select("row_id", "batch_no", "label", "vector")) as posts_df:
        predictions_df = bayes.predict_prequential(posts_df)
        batch_metrics_df = checkpoint(
            evaluation.class_metrics(predictions_df, "batch_no")
        )
    n_trained = (
        F.sum(metrics.n_scored()).over(unpartitioned_window("batch_no"))
        - metrics.n_scored()
    )
    return batch_metrics_df.select(
        "batch_no",
        n_trained.alias("n_trained"),
        *metrics.CONFUSION_COLUMNS,
        *metrics.METRIC_COLUMNS,
    ).filter("n_trained > 0")


def online_prequential_metrics(
    train_df: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Compute `prequential_metrics` for all three classifiers in a single training pass."""
    initial_models = [Model.blank(key) for key in classifier_keys()]
    history = online.train_in_batch_order(initial_models, train_df, stop_words)
    counts_df = create_small_table(
        train_df.sparkSession,
        (
            (
                batch_no,
                model.key.model,
                model.n_learned - sum(confusion_counts),
                *confusion_counts,
            )
            for batch_no, steps in history
            for model, confusion_counts in steps
        ),
        f"batch_no long, classifier string, n_trained long, {metrics.CONFUSION_SCHEMA}",
    )
    return counts_df.filter("n_trained > 0").withColumns(metrics.class_metrics())


def cross_validation(
    vectors_df: DataFrame, n_folds: int, alphas: Sequence[str]
) -> DataFrame:
    """Return naive Bayes accuracy per alpha and fold; `is_best` ties go to the larger alpha."""
    with cached(vectors_df.select("row_id", "label", "vector")) as posts_df:
        predictions_df = bayes.predict_out_of_fold(
            posts_df, n_folds, {a: float(a) for a in alphas}
        )
        fold_counts_df = checkpoint(
            predictions_df.groupBy("alpha", "fold").agg(*metrics.accuracy_counts())
        )
    alpha_window = Window.partitionBy("alpha")
    rank_window = unpartitioned_window(
        F.desc("all_correct"), F.col("alpha").cast("double").desc()
    )
    return (
        fold_counts_df.withColumn("accuracy", F.expr("n_correct / n_rows"))
        .withColumn("all_correct", F.sum("n_correct").over(alpha_window))
        .withColumn(
            "pooled_accuracy", F.col("all_correct") / F.sum("n_rows").over(alpha_window)
        )
        .withColumn("is_best", F.rank().over(rank_window) == 1)
        .drop("all_correct")
    )


def learning_curve(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return naive Bayes test metrics after each training batch. Both inputs must be vectorized."""
    feature_sums_df = checkpoint(bayes.sum_features_by_label(train_df, "batch_no"))
    n_trained = F.sum(F.expr("bigint(mass_0 + mass_4)")).over(
        unpartitioned_window("batch_no")
    )
    batch_counts_df = feature_sums_df.filter(F.col("feature") == COUNT_FEATURE)
    train_sizes_df = batch_counts_df.select("batch_no", n_trained.alias("n_trained"))
    prediction_dfs = [
        _predict_after_batches(
            feature_sums_df, test_df, [row.batch_no for row in chunk]
        )
        for chunk in batched(batch_counts_df.collect(), MODELS_PER_SCAN)
    ]
    empty_df = test_df.selectExpr("batch_no", "label", "label AS prediction").limit(0)
    confusion_df = evaluation.confusion_matrix(
        reduce(DataFrame.unionByName, prediction_dfs, empty_df), "batch_no"
    )
    curve_df = train_sizes_df.join(confusion_df, "batch_no", "left").fillna(0)
    return curve_df.withColumn("accuracy", metrics.accuracy())


def _predict_after_batches(
    feature_sums_df: DataFrame, test_df: DataFrame, batch_nos: list[int]
) -> DataFrame:
    """Score `test_df` with the model as of each batch, joining one weight column per model."""
    n_buckets = features.get_vector_size(test_df)
    history_window = Window.partitionBy("feature").orderBy("batch_no")
    effective_batches = F.filter(
        F.lit(batch_nos),
        lambda n: (n >= F.col("batch_no"))
        & F.coalesce(n < F.col("next_batch"), F.lit(True)),
    )
    weights_df = (
        feature_sums_df.withColumns(
            {
                name: F.sum(name).over(history_window)
                for name in bayes.FEATURE_SUM_COLUMNS
            }
        )
        .withColumn("weight", bayes.log_odds(n_buckets))
        .withColumn("next_batch", F.lead("batch_no").over(history_window))
        .select("feature", "weight", F.explode(effective_batches).alias("model"))
        .groupBy("feature")
        .pivot("model", batch_nos)
        .sum("weight")
    )
    model_cols = [str(batch_no) for batch_no in batch_nos]
    margins_df = scoring.join_dot_products(
        bayes.explode_features(test_df, "row_id"), weights_df, model_cols
    )
    predictions_df = scoring.unpivot_margins(margins_df, model_cols, "batch_no")
    return predictions_df.selectExpr(
        "bigint(batch_no) AS batch_no", "label", "prediction"
    )


def hash_width_sweep(
    train_df: DataFrame,
    test_df: DataFrame,
    stop_words: Collection[str],
    widths: Sequence[int],
) -> DataFrame:
    """Return naive Bayes test metrics and the number of used buckets for each hash width.

    A post with no hash collisions at any width has the same feature values at all widths, and its
    bucket indices are the low bits of those at the largest width. This holds for nearly all posts,
    so they are hashed and aggregated only once.

    Buckets that merge at a smaller width share a `lane`, so the sums are repartitioned by `lane`
    before being exploded per width. Merging them and bundling their weights needs no extra shuffle.
    """
    n_buckets = {bits: bucket_count(bits) for bits in widths}
    n_lanes = min(MAX_PARALLEL_SLOTS, *n_buckets.values())
    bundle_keys = {
        "lane": F.col("feature") % n_lanes,
        "bundle": F.expr(f"int(feature div {n_lanes * BUCKETS_PER_BUNDLE})"),
    }

    def explode_by_width(df: DataFrame) -> DataFrame:
        target_widths = F.when(F.col("bits") == ANY_WIDTH, F.lit(list(widths)))
        low_bits = F.expr("if(feature < 0, feature, feature % (1 << feature_bits))")
        return (
            df.withColumn(
                "feature_bits", F.explode(target_widths.otherwise(F.array("bits")))
            )
            .withColumn("feature", low_bits)
            .drop("bits")
        )

    sum_aggs = [
        F.sum(F.when(F.col("feature_bits") == bits, F.col(input_col))).alias(output_col)
        for bits in widths
        for input_col, output_col in zip(
            bayes.FEATURE_SUM_COLUMNS, bayes.feature_sum_columns_for(bits)
        )
    ]
    train_sums_df = bayes.sum_features_by_label(
        _hash_at_widths(train_df, stop_words, widths), "bits"
    )
    partitioned_df = train_sums_df.withColumn("lane", bundle_keys["lane"]).repartition(
        "lane"
    )
    merged_df = (
        explode_by_width(partitioned_df).groupBy("lane", "feature").agg(*sum_aggs)
    )
    test_features_df = explode_by_width(
        bayes.explode_features(
            _hash_at_widths(test_df, stop_words, widths), "row_id", "bits"
        )
    )
    with cached(
        merged_df.withColumn("bundle", bundle_keys["bundle"])
    ) as feature_sums_df:
        used_buckets_df = checkpoint(_count_used_buckets(feature_sums_df, widths))
        predictions_df = bayes.predict_per_variant(
            feature_sums_df,
            test_features_df.withColumns(bundle_keys),
            "feature_bits",
            n_buckets,
            list(bundle_keys),
        )
    return (
        evaluation.reindex_by_values(used_buckets_df, "feature_bits", widths)
        .fillna(0)
        .join(
            _aggregate_by_variant(predictions_df, "feature_bits", widths),
            "feature_bits",
        )
    )


def _count_used_buckets(feature_sums_df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Count the non-empty buckets (`n_buckets`) at each hash width (`feature_bits`)."""
    counts = {bits: F.count(bayes.feature_sum_columns_for(bits)[0]) for bits in widths}
    counts_by_width = to_tagged_structs("feature_bits", "n_buckets", counts).alias(
        "by_width"
    )
    return (
        feature_sums_df.filter("feature >= 0")
        .agg(counts_by_width)
        .select(F.inline("by_width"))
    )


def _hash_at_widths(
    posts_df: DataFrame, stop_words: Collection[str], widths: Sequence[int]
) -> DataFrame:
    """Return each post's widest `vector` tagged `ANY_WIDTH`, or one per width if terms collide."""
    *smaller_widths, max_width = sorted(widths)
    min_width_indices = F.transform(
        vector_indices(), lambda bucket: bucket % bucket_count(min(widths))
    )
    hashed_df = (
        features.with_vector(features.with_terms(posts_df, stop_words), max_width)
        .withColumn(
            "collides",
            F.size(F.array_distinct(min_width_indices)) < F.size(vector_indices()),
        )
        .withColumn(
            "terms", F.when(F.col("collides"), F.col("terms")).otherwise(F.array())
        )
    )
    vectors = {max_width: F.col("vector")}
    for bits in smaller_widths:
        hashed_df = features.with_vector(hashed_df, bits, f"vector_{bits}")
        vectors[bits] = F.col(f"vector_{bits}")
    shared_vector = to_tagged_structs("bits", "vector", {ANY_WIDTH: vectors[max_width]})
    tagged_vectors = F.when(
        F.col("collides"), to_tagged_structs("bits", "vector", vectors)
    ).otherwise(shared_vector)
    return hashed_df.select("row_id", "label", F.inline(tagged_vectors))


def cleaning_ablation(
    train_df: DataFrame,
    test_df: DataFrame,
    tokenizers: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return naive Bayes test metrics for each named text cleaning and tokenization variant.

    The variants share most buckets, so their feature sums are aggregated into one row per bucket.
    The hash width bounds that table's size: up to nine variants are broadcast at any data volume.
    """
    variant_names = list(tokenizers)
    variant_ids = range(len(tokenizers))
    terms = F.array(*(tokenize(F.col("text")) for tokenize in tokenizers.values()))

    def vectorize_variants(posts_df: DataFrame) -> DataFrame:
        terms_df = posts_df.select(
            "row_id", "label", F.posexplode(terms).alias("way", "terms")
        )
        return features.with_vector(terms_df)

    train_vectors_df = vectorize_variants(train_df).withColumn(
        "n_terms", F.size("terms")
    )
    stat_exprs = {
        "n_train_terms": F.col("n_terms"),
        "n_zero_rows": F.expr("int(n_terms = 0)"),
    }
    # Each post has one `COUNT_FEATURE` entry, so that feature's row holds the table-wide totals.
    is_count_feature = F.col("feature") == COUNT_FEATURE

    def aggregate_stats(variant_id: int) -> Column:
        is_variant_count = is_count_feature & (F.col("way") == variant_id)
        totals = (
            F.sum(F.when(is_variant_count, expr)).alias(name)
            for name, expr in stat_exprs.items()
        )
        return F.struct(F.lit(variant_id).alias("way"), *totals)

    sum_aggs = (
        bayes.feature_sum_aggs(F.col("way") == i, bayes.feature_sum_columns_for(i))
        for i in variant_ids
    )
    feature_sums_df = checkpoint(
        bayes.explode_features(train_vectors_df, "way", "n_terms")
        .groupBy("feature")
        .agg(
            *chain(*sum_aggs),
            F.when(is_count_feature, F.array(*map(aggregate_stats, variant_ids))).alias(
                "sizes"
            ),
        )
    )
    train_stats_df = feature_sums_df.filter(is_count_feature).select(F.inline("sizes"))
    test_features_df = bayes.explode_features(
        vectorize_variants(test_df), "row_id", "way"
    )
    n_buckets = dict.fromkeys(variant_ids, features.get_vector_size(train_vectors_df))
    predictions_df = bayes.predict_per_variant(
        feature_sums_df, test_features_df, "way", n_buckets
    )
    return (
        evaluation.reindex_by_values(train_stats_df, "way", variant_ids)
        .fillna(0)
        .join(_aggregate_by_variant(predictions_df, "way", variant_ids), "way")
        .select(F.lit(variant_names)[F.col("way")].alias("cleaning"), "*")
        .drop("way")
    )


def linear_setting_sweep(
    train_df: DataFrame,
    test_df: DataFrame,
    stop_words: Collection[str],
    candidates: Sequence[tuple[str, str]],
) -> DataFrame:
    """Train a new model per (classifier, setting) pair in one pass and return its test metrics."""
    initial_models = [
        Model.blank(ModelKey(name), setting=float(setting))
        for name, setting in candidates
    ]
    models = online.fit_in_batch_order(initial_models, train_df, stop_words)
    scores = {str(index): decision_score(model) for index, model in enumerate(models)}
    margins_df = scoring.with_scores(features.vectorize(test_df, stop_words), scores)
    predictions_df = scoring.unpivot_margins(margins_df, list(scores), "place")
    candidate = F.lit(list(map(list, candidates)))[F.col("place").cast("int")]
    return _aggregate_by_variant(predictions_df, "place", list(scores)).select(
        candidate[0].alias("classifier"),
        candidate[1].alias("setting"),
        F.lit(models[0].n_learned).cast("long").alias("n_trained"),
        metrics.n_scored().alias("n_tested"),
        F.expr("cm40 + cm44 AS n_tested_4"),
        *metrics.CONFUSION_COLUMNS,
        "accuracy",
    )
