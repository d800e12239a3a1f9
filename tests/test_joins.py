import pytest
from pyspark.sql import functions as F

from moodmill.operators import joins
from moodmill.plans import training
from tests.helpers import assert_same_rows, get_physical_plan, session_settings


@pytest.fixture
def shuffles_only(spark, monkeypatch):
    """Return a context manager factory that forces shuffle joins: no broadcasts and no AQE."""

    def activate():
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
        return session_settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.enabled": "false",
            },
        )

    return activate


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_key_is_distributed_across_partitions(spark, shuffles_only, how):
    skewed_df = spark.range(8_000).selectExpr(
        "id", "if(id % 2 = 0, 1, nullif(id % 999, 7)) AS key"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "id * 2 AS value")
    with shuffles_only():
        joined_df = joins.skew_aware_join(skewed_df, lookup_df, "key", "id", how)
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
        assert max(row["count"] for row in partition_counts) < 2_000


def test_few_rows_with_large_values_are_not_broadcastable(spark):
    assert joins.is_broadcastable(spark.range(1_000)) and not joins.is_broadcastable(
        spark.range(1), max_rows=10**6
    )
    assert not joins.is_broadcastable(
        spark.range(40).selectExpr("array(repeat('x', 1000000)) AS texts")
    )


@pytest.mark.parametrize(
    "run", [training.nb_prequential_metrics, training.nb_holdout_predictions]
)
def test_per_batch_naive_bayes_is_unchanged_by_salted_joins(
    spark, handmade_dir, shuffles_only, run
):
    expected = run(spark, handmade_dir).toArrow()
    with shuffles_only():
        assert_same_rows(run(spark, handmade_dir), expected)
