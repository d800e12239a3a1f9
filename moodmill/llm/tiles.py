"""Tile comparisons within heavily skewed groups to avoid enumerating all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.operators.joins import skew_aware_join
from moodmill.storage.staging import Workspace


def tile_skewed_groups(
    members: DataFrame, tile_capacity: int, staging: Workspace
) -> tuple[DataFrame, DataFrame] | None:
    """Partition the remaining comparisons of groups too large for one task into tiles.

    `members` has the columns `group`, `member`, `weight` and `label` (the member's known cluster).
    Members of a group's highest-weight cluster need no comparison with each other, so only the
    remaining members ("stragglers") must be compared with the whole group.

    Returns the stragglers and all members as two DataFrames, or None if there are no stragglers.
    Both have an `is_straggler` flag and are replicated across tiles keyed by (`group`, `tile_row`,
    `tile_column`), with a total weight of about `tile_capacity` per side. Each straggler shares
    exactly one tile with each member of its group.
    """
    label_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    grids = label_weights.groupBy("group").agg(
        F.max(F.struct("weight", "label"))["label"].alias("main_label"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_capacity).alias("tile_rows"),
        F.ceil(F.sum("weight") / tile_capacity).alias("tile_columns"),
    )
    grids = staging.store(grids.filter(F.col("tile_rows") > 0), "grids")
    if grids.isEmpty():
        return None
    members_with_grid = skew_aware_join(
        members, grids, "group", spread_by="member"
    ).withColumn("is_straggler", F.col("label") != F.col("main_label"))

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        return df.select(
            *members.columns,
            "is_straggler",
            F.pmod(F.xxhash64("member"), F.col(f"{hash_axis}s")).alias(hash_axis),
            F.explode(
                F.sequence(F.lit(0).cast("long"), F.col(f"{replica_axis}s") - 1)
            ).alias(replica_axis),
        )

    stragglers = assign_tiles(
        members_with_grid.filter("is_straggler"), "tile_row", "tile_column"
    )
    return stragglers, assign_tiles(members_with_grid, "tile_column", "tile_row")
