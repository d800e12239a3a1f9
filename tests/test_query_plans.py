"""Check the physical plan properties that queries need to scale to large datasets."""

import pytest

from moodmill.plans.registry import QUERIES


@pytest.mark.parametrize("query", QUERIES)
def test_query_runs_without_cross_joins_or_scalar_python_udfs(executed):
    assert "FileScan parquet" in executed
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in executed
    ]


@pytest.mark.needs_rows
@pytest.mark.parametrize(
    "query",
    [
        "pa_partial_fit",
        "linear_svm_converged",
        "kmeans_k_sweep",
        "svd_project",
    ],
)
def test_training_cleans_text_in_jvm_and_passes_only_vectors_to_python(executed):
    python_nodes = [node for node in executed.splitlines() if "InArrow" in node]
    assert "regexp_extract_all" in executed and python_nodes
    assert not [node for node in python_nodes if "text#" in node]


@pytest.mark.needs_rows
@pytest.mark.parametrize(
    "query",
    [
        "clean_text",
        "token_trace",
        "hashed_term_counts",
        "l2_normalize",
        "nb_predict",
        "linear_predict",
        "kmeans_assign",
        "svd_shared_axes",
    ],
)
def test_row_wise_queries_tokenize_once_without_extra_shuffles(result):
    # The only exchange allowed is the repartition that spreads a small table across cores.
    assert result.plan.count("Exchange") == result.plan.count("REPARTITION_BY_NUM") <= 1
    assert result.plan.count("regexp_extract_all") == 1
    assert "posted_at" not in result.plan


@pytest.mark.needs_rows
@pytest.mark.parametrize(
    "query",
    [
        "class_metrics",
        "classifier_agreement",
        "majority_vote",
        "nb_calibration",
        "confident_errors",
        "top_weighted_terms",
        "model_coverage",
        "approx_margin_quantiles",
        "stored_model_grid_eval",
        "model_version_flips",
        "cluster_accuracy",
        "term_dictionary",
        "hash_collision_report",
        "approx_vocabulary_size",
        "approx_frequent_terms",
    ],
)
def test_reports_tokenize_once_regardless_of_model_count(result):
    assert result.plan.count("regexp_extract_all") == 1
