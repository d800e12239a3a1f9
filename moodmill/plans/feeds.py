"""Queries that decode, validate, batch and ingest the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.plans.inputs import TEST, TRAIN, Inputs
from moodmill.sources import feeds
from moodmill.streaming import batches, records


def json_batch_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the training feed into one row per record, with its label and text."""
    decoded_df = feeds.decode(Inputs(spark, data_dir).feed_lines(TRAIN))
    return decoded_df.filter(F.col("pos") != feeds.WHOLE_LINE_POS).select(
        "line_id", "pos", "label", "text"
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training feed's invalid lines and records to a quarantine table, with reasons."""
    inputs = Inputs(spark, data_dir)
    rejected_df = feeds.decode(inputs.feed_lines(TRAIN)).filter(
        F.col("fault").isNotNull()
    )
    output_dir = inputs.new_folder("quarantine")
    rejected_df.write.parquet(output_dir)
    quarantine_df = spark.read.schema(rejected_df.schema).parquet(output_dir)
    return quarantine_df.selectExpr("line_id", "pos", "received_at", "fault AS reason")


def microbatch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training feed into the numbered one-second batches used by streaming jobs.

    The job is stopped after its first batch and restarted, which does not affect the result.
    """
    inputs = Inputs(spark, data_dir)
    state_dir = inputs.new_folder("batches")
    for limits in (batches.Limits(batches=1), batches.NO_LIMITS):
        batch_log_df = batches.number_batches(inputs.feed(TRAIN), state_dir, limits)
    return batch_log_df.select(
        "batch_no", "batch_start", "n_lines", "n_records", "n_labelled"
    )


def feed_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the test feed's skipped lines and records by batch and error type."""
    inputs = Inputs(spark, data_dir)
    batch_log_df = batches.number_batches(
        inputs.feed(TEST), inputs.new_folder("batches")
    )
    return batches.fault_shares(batch_log_df)


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the labelled records of both feeds into one table."""
    inputs = Inputs(spark, data_dir)
    output_dir = inputs.new_folder("records")
    records.ingest_feed(inputs.feed(TRAIN), TRAIN, output_dir)
    return records.ingest_feed(inputs.feed(TEST), TEST, output_dir).read()
