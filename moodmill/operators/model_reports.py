"""Tabular reports on saved models: current parameters and changes between versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.models import KM, ModelKey
from moodmill.operators.joins import broadcast_if_small
from moodmill.settings import MAX_SLOTS
from moodmill.storage.model_store import (
    ModelCatalog,
    ModelStore,
    has_key,
    slot_row_count,
    version_history_window,
)


def get_current_masses(catalog: ModelCatalog, key: ModelKey) -> DataFrame:
    """Return current naive Bayes feature sums (`mass`) with each label's `n_docs` and `total`."""
    feature_sums_df = catalog.current_weights(key)
    totals_df = feature_sums_df.groupBy("slot").agg(F.sum("weight").alias("total"))
    return feature_sums_df.join(
        broadcast_if_small(totals_df, MAX_SLOTS), "slot"
    ).select(
        F.get("classes", "slot").alias("label"),
        "feature",
        F.col("weight").alias("mass"),
        slot_row_count(F.col("slot")).alias("n_docs"),
        "total",
    )


def get_current_centres(store: ModelStore, key: ModelKey) -> DataFrame:
    """Return the current centre coordinates with each cluster's `n_rows` and JSON `origin`."""
    return store.current_weights(key).select(
        F.col("slot").alias("cluster"),
        "feature",
        F.col("weight").alias("value"),
        slot_row_count(F.col("slot")).alias("n_rows"),
        F.get("origins", "slot").alias("origin"),
    )


def get_mass_history(store: ModelStore, key: ModelKey) -> DataFrame:
    """Return post and feature counts and total mass per naive Bayes `version` (0-based) and label."""
    summary_aggs = [F.count("*").alias("n_features"), F.sum("weight").alias("total")]
    return (
        store.versions()
        .filter(has_key(key))
        .withColumn(
            "version", F.row_number().over(version_history_window()).cast("long") - 1
        )
        .select("*", F.posexplode("rows").alias("slot", "n_docs"))
        .join(
            store.weights().groupBy("model_id", "slot").agg(*summary_aggs),
            ["model_id", "slot"],
            "left",
        )
        .withColumn("label", F.get("classes", "slot"))
        .select("version", "label", "batch_no", "n_docs", "n_features", "total")
        .fillna(0, ["n_features", "total"])
    )


def _get_cluster_versions(catalog: ModelCatalog) -> DataFrame:
    """Return the saved k-means versions with `version_no` and the next version's model id."""
    return (
        catalog.versions()
        .filter(F.col("model") == KM)
        .withColumn("version_no", F.row_number().over(version_history_window()))
        .withColumn("next_id", F.lead("model_id").over(version_history_window()))
    )


def compute_centre_changes(catalog: ModelCatalog) -> DataFrame:
    """Return every saved centre coordinate and its `change` from the previous version."""
    versions_df = _get_cluster_versions(catalog)
    # Add each coordinate to its own version and subtract it from the next to avoid an outer join.
    stack_expr = "stack(2, model_id, weight, weight, next_id, 0D, -weight) AS (model_id, value, change)"
    coordinates_df = (
        catalog.weights()
        .join(versions_df.select("model_id", "next_id"), "model_id")
        .selectExpr("slot AS cluster", "feature", stack_expr)
        .groupBy("model_id", "cluster", "feature")
        .agg(F.sum("value").alias("value"), F.sum("change").alias("change"))
    )
    return coordinates_df.join(versions_df, "model_id").select(
        "model_id",
        "cluster",
        "feature",
        "version_no",
        slot_row_count(F.col("cluster")).alias("n_rows"),
        "value",
        "change",
    )


def compute_centre_movement(store: ModelStore, key: ModelKey) -> DataFrame:
    """Return each centre's assignment count and shift for every version saved by a streaming run."""
    centre_stats_df = (
        compute_centre_changes(store)
        .groupBy("model_id", "cluster")
        .agg(
            F.expr("sum(value * value) AS sq_norm"),
            F.expr("sqrt(sum(change * change)) AS moved"),
        )
    )
    return (
        _get_cluster_versions(store)
        .withColumn("rows_before", F.lag("rows").over(version_history_window()))
        .filter(has_key(key) & F.col("batch_no").isNotNull())
        .select("*", F.posexplode("rows").alias("cluster", "n_rows"))
        .withColumn(
            "n_assigned", F.expr("n_rows - coalesce(get(rows_before, cluster), 0)")
        )
        .join(centre_stats_df, ["model_id", "cluster"], "left")
        .select("batch_no", "cluster", "n_assigned", "n_rows", "sq_norm", "moved")
        .fillna(0.0)
    )
