"""Connected components computed with iterative joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.operators.joins import skew_aware_join
from moodmill.storage.staging import Workspace


def _orient_edges(
    edges_df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Deduplicate edges, drop self-loops and orient from the larger `node` to the smaller `parent`."""
    return (
        edges_df.filter(src != dst)
        .groupBy(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"))
        .agg(F.bool_or(changed).alias("moved"))
    )


def connected_components(input_edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each `node` to its `component` (smallest reachable node), given edges from `a` to `b`.

    Edges are undirected and nodes may be of any orderable type. The smallest node of each component
    is omitted from the result. Each iteration reattaches a node's other edges to its smallest
    neighbour and points the node at that neighbour's smallest neighbour (pointer jumping). Path
    lengths halve on every iteration, and the edge count never grows.
    """
    edges_df = workspace.store(
        _orient_edges(input_edges_df, F.col("a"), F.col("b"), F.lit(True)), "edges"
    )
    while not edges_df.filter("moved").isEmpty():
        min_parent_df = workspace.store(
            edges_df.groupBy("node").agg(F.min("parent").alias("lowest")), "lowest"
        )
        joined_df = skew_aware_join(edges_df, min_parent_df, "node", spread_by="parent")
        joined_df = skew_aware_join(
            joined_df,
            min_parent_df.toDF("parent", "above"),
            "parent",
            "node",
            how="left",
        )
        is_min_parent = F.col("parent") == F.col("lowest")
        updated_edges_df = _orient_edges(
            joined_df,
            F.when(is_min_parent, F.col("node")).otherwise(F.col("lowest")),
            F.coalesce("above", "parent"),
            ~is_min_parent | F.col("above").isNotNull(),
        )
        edges_df = workspace.store(updated_edges_df, "edges")
    return edges_df.select("node", F.col("parent").alias("component"))
