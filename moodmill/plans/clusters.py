"""Queries for k-means clustering and SVD projection of stored posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators import (
    cluster_quality,
    features,
    kmeans,
    model_reports,
    profiling,
    scoring,
    seeding,
    svd,
)
from moodmill.operators.blocks import packed
from moodmill.plans.inputs import TEST, TRAIN, Inputs
from moodmill.storage.reuse import checkpoint
from moodmill.storage.tables import create_small_table

CLUSTER_COUNTS = (2, 4, 8)


def kmeans_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two k-means++ initial centres from the first training batch that can supply them."""
    inputs = Inputs(spark, data_dir)
    vectors = inputs.vectors(TRAIN)
    batch_counts = profiling.count_posts_by_batch(inputs.stored_posts(TRAIN))
    batch_no, sampled_posts = seeding.find_initial_centres(
        (number, vectors.filter(F.col("batch_no") == number)) for number in batch_counts
    )
    rows = [
        (cluster, feature, value, post.row_id, batch_no)
        for cluster, post in enumerate(sampled_posts)
        for feature, value in zip(post.vector.indices, post.vector.values)
    ]
    schema = "cluster int, feature int, value double, row_id long, batch_no long"
    return create_small_table(spark, rows, schema)


def kmeans_partial_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored centres by one mini-batch step per training batch; save a new version."""
    inputs = Inputs(spark, data_dir)
    store = inputs.filled_store()
    model = inputs.clusters()
    store.save([kmeans.fit_in_batch_order(model, inputs.vectors(TRAIN))])
    return model_reports.get_current_centres(store, model.key).drop("origin")


def kmeans_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the stored centres to convergence on all training posts and return the assignments."""
    inputs = Inputs(spark, data_dir)
    model = inputs.clusters()
    vectors = inputs.vectors(TRAIN).select("row_id", "vector")
    with packed(vectors) as blocks:
        clustering = kmeans.run_lloyd_iterations(blocks, model.weights)
    inputs.filled_store().save([clustering.as_model(model.key)])
    assignments_df = kmeans.compute_cluster_assignments(vectors, [clustering]).drop("k")
    return assignments_df.withColumn("n_rounds", F.lit(clustering.n_passes))


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the training posts with k = 2, 4 and 8 to check whether two clusters are enough."""
    vectors = checkpoint(
        Inputs(spark, data_dir).vectors(TRAIN).select("row_id", "vector")
    )
    return kmeans.compute_cluster_assignments(
        vectors, kmeans.fit_until_converged(vectors, CLUSTER_COUNTS)
    )


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each test post to its nearest stored centre."""
    inputs = Inputs(spark, data_dir)
    assignments_df = scoring.assign_clusters(
        inputs.vectors(TEST), inputs.clusters().weights
    )
    return assignments_df.select("row_id", "batch_no", "cluster", "sq_distance")


def cluster_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the stored clusters and sentiment labels for each test batch."""
    inputs = Inputs(spark, data_dir)
    assignments_df = scoring.assign_clusters(
        inputs.vectors(TEST), inputs.clusters().weights
    )
    best_accuracy = F.expr("greatest(accuracy, 1 - accuracy)")
    return cluster_quality.label_agreement(assignments_df).withColumn(
        "best_accuracy", best_accuracy
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the stored clusters on the test posts."""
    inputs = Inputs(spark, data_dir)
    return cluster_quality.silhouette(inputs.vectors(TEST), inputs.clusters().weights)


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 terms that best distinguish each stored cluster's test posts from the other's."""
    inputs = Inputs(spark, data_dir)
    vectors = features.with_vector(
        features.with_terms(inputs.posts(TEST), inputs.stop_words)
    )
    assignments_df = scoring.assign_clusters(vectors, inputs.clusters().weights)
    return cluster_quality.distinguishing_terms(assignments_df)


def centroid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved cluster model's centres and their changes since the previous version."""
    return model_reports.compute_centre_changes(Inputs(spark, data_dir).catalog)


def svd_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each test post onto the top three singular vectors of its own batch."""
    inputs = Inputs(spark, data_dir)
    vectors = checkpoint(inputs.vectors(TEST).select("row_id", "batch_no", "vector"))
    return svd.project_by_batch(vectors, svd.fit_batch_axes(vectors))


def svd_shared_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project test posts onto axes fitted once to all training posts, so batches are comparable."""
    inputs = Inputs(spark, data_dir)
    axes = svd.fit_axes(inputs.vectors(TRAIN))
    axes.save(spark, inputs.new_folder("axes"))
    sigmas = [
        F.lit(s).alias(f"sigma{n}")
        for n, s in enumerate(axes.singular_values.tolist(), 1)
    ]
    return svd.project(inputs.vectors(TEST), axes).select(
        "row_id", "batch_no", *svd.AXES, *sigmas
    )
