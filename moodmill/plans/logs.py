"""Queries that import and analyse the CSV logs of earlier runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators import run_logs
from moodmill.plans.inputs import TEST, TRAIN, Inputs
from moodmill.sources.logs import EVALUATION_LOG, POINT_LOG, TRAINING_LOG, Layout

logger = logging.getLogger(__name__)


def _import_log(inputs: Inputs, kind: str, layout: Layout) -> DataFrame:
    output_dir = inputs.new_folder(f"{kind}-log")
    valid_df, quarantine_df = run_logs.import_lines(
        inputs.log_lines(kind), layout, output_dir
    )
    logger.info("set %d invalid lines aside in %s", quarantine_df.count(), output_dir)
    return valid_df


def import_training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the training logs into a typed table, quarantining malformed lines."""
    return _import_log(Inputs(spark, data_dir), TRAIN, TRAINING_LOG)


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build continuous learning curves from training logs whose batch counter resets each run."""
    lines = Inputs(spark, data_dir).log_lines(TRAIN)
    return run_logs.build_learning_curves(
        run_logs.parse_valid_entries(lines, TRAINING_LOG)
    )


def import_evaluation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import evaluation logs as a typed table, checking each line against its confusion counts."""
    entries_df = _import_log(Inputs(spark, data_dir), TEST, EVALUATION_LOG)
    return entries_df.withColumn("is_consistent", run_logs.is_consistent())


def latest_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert older, then newer log files into a results table so reruns replace earlier results."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.log_lines(TEST)
    results = run_logs.EvaluationResults(spark, inputs.new_folder("results"))
    median_file_id = lines.agg(F.percentile_approx("file_id", 0.5, 100)).first()[0]
    results.load("older-files", lines.filter(F.col("file_id") <= median_file_id))
    results.load("newer-files", lines.filter(F.col("file_id") > median_file_id))
    return results.read()


def evaluation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank classifiers, hash widths and batch sizes across all logged evaluations."""
    lines = Inputs(spark, data_dir).log_lines(TEST)
    return run_logs.rank_settings(run_logs.parse_consistent_evaluations(lines))


def point_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin exported cluster points into a grid per batch, so they can be inspected at any scale."""
    return run_logs.compute_point_density(
        _import_log(Inputs(spark, data_dir), "point", POINT_LOG)
    )
