import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from moodmill.operators import ranking
from moodmill.storage.tables import create_small_table
from tests.helpers import get_physical_plan, collect_sorted_tuples


@pytest.fixture
def tiny_ranges(monkeypatch):
    """Lower the sort limit so small inputs trigger the range narrowing used at scale."""
    monkeypatch.setattr(ranking, "MAX_SORTED_ROWS", 5)


def make_id_table(spark, ids_by_batch):
    rows = [
        (batch_no, row_id) for batch_no, ids in ids_by_batch.items() for row_id in ids
    ]
    return create_small_table(spark, rows, "batch_no long, row_id long").repartition(3)


def test_prefix_sums_accumulate_across_all_levels(spark):
    df = spark.range(-150, 150).selectExpr(
        "pmod(id, 2) AS side",
        "id >> 6 AS coarse",
        "id >> 3 AS fine",
        "id",
        "id * id AS amount",
    )
    sums_df = ranking.with_prefix_sums(
        df, ["side"], ["coarse", "fine", "id"], {"sum": "amount"}
    )
    for side in (0, 1):
        ids = range(side - 150, 150, 2)
        expected = list(zip(ids, accumulate((n * n for n in ids), initial=0)))
        assert (
            collect_sorted_tuples(sums_df.filter(F.col("side") == side), "id", "sum")
            == expected
        )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("side", F.col("id") % 2)
    top_df = ranking.top_k_per_group(df, ["side"], [F.desc("id")], 2)
    assert "Partial" in get_physical_plan(top_df).rpartition("Exchange")[2]
    assert collect_sorted_tuples(top_df, "id", "place") == [
        (996, 2),
        (997, 2),
        (998, 1),
        (999, 1),
    ]
