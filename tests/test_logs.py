import pytest
from pyspark.sql import functions as F

from moodmill.operators import run_logs
from moodmill.plans import logs, sql
from moodmill.plans.inputs import TEST, Inputs
from tests.helpers import assert_same_rows, run_sql

SAMPLE_ENTRY = (3, "PA", 1 / 3, 0.0, 1.0, 0.0, 1e-7, None, 0.5, 10000)


@pytest.mark.parametrize("page_bits", [0, 3])
def test_training_curves_continue_across_page_boundaries(
    spark, handmade_dir, monkeypatch, page_bits
):
    monkeypatch.setattr(run_logs, "PAGE_BITS", page_bits)
    expected = run_sql(sql.load_query_sql("training_curves"), handmade_dir)
    assert_same_rows(logs.training_curves(spark, handmade_dir), expected)


def test_late_arriving_lines_do_not_overwrite_newer_results(
    spark, handmade_dir, tmp_path
):
    lines = Inputs(spark, handmade_dir).log_lines(TEST)
    results = run_logs.EvaluationResults(spark, str(tmp_path))
    for load_id, file_id in enumerate((30, 1, 2, 1)):
        results.load(f"load-{load_id}", lines.filter(F.col("file_id") == file_id))
    assert_same_rows(
        results.read(), run_sql(sql.load_query_sql("latest_evaluations"), handmade_dir)
    )
