"""Readers for stored tables: posts, log lines, stop words and exported models."""

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from moodmill.settings import LABELS
from moodmill.storage import folders
from moodmill.storage.model_store import ModelCatalog

POST_SCHEMA = (
    "row_id long, batch_no long, posted_at timestamp, feature0 int, feature1 string"
)
VERSION_SCHEMA = """
    model_id long, model string, feature_bits int, batch_size long, saved_at timestamp,
    rows_0 long, rows_1 long, intercept double
"""
WEIGHT_SCHEMA = "model_id long, slot int, feature int, weight double"
LOG_LINE_SCHEMA = "file_id long, line_no long, csv_line string"

# Maps source field names to a post's label and text columns.
POST_FIELDS = {"feature0": "label", "feature1": "text"}

# Stop words are inlined in the cleaning expression, so the list must be small.
MAX_STOP_WORDS = 100_000

# Below SPREAD_BELOW_BYTES per core, a table has too few row groups to use every core.
# Partitions smaller than MIN_PARTITION_BYTES are not worth the task overhead.
SPREAD_BELOW_BYTES = 8 * 2**20
MIN_PARTITION_BYTES = 2**18

# Bytes read per core between stream checkpoints, which bounds reprocessing after a crash.
READ_BYTES_PER_CORE = 2**29


def spread(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition a small table by `key` to parallelise expensive text processing.

    Large tables, and tables too small to be worth splitting, are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = folders.size_in_bytes(rows.sparkSession, path)
    if not MIN_PARTITION_BYTES < size_bytes < cores * SPREAD_BELOW_BYTES:
        return rows
    return rows.repartition(
        min(cores, math.ceil(size_bytes / MIN_PARTITION_BYTES)), key
    )


def file_stream(spark: SparkSession, files_per_read: int | None) -> DataStreamReader:
    """Return a stream reader that limits input per trigger and does not skip old files."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_read:
        return reader.option("maxFilesPerTrigger", files_per_read)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * READ_BYTES_PER_CORE)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_read: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream."""
    if folders.is_file(spark, path):
        # The file source requires a directory or glob, so convert the file name to a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return file_stream(spark, files_per_read).schema(schema).parquet(path)


def select_posts(
    table: DataFrame, row_id: Column, batch_no: Column, label: Column, text: Column
) -> DataFrame:
    """Map a table to the post columns. `row_id` must be unique; non-integer labels become null."""
    return table.select(
        row_id.cast("long").alias("row_id"),
        batch_no.cast("long").alias("batch_no"),
        label.cast("string").try_cast("int").alias("label"),
        text.cast("string").alias("text"),
    )


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read stored posts with columns `row_id`, `batch_no`, `posted_at`, `label` and `text`."""
    return spark.read.schema(POST_SCHEMA).parquet(path).withColumnsRenamed(POST_FIELDS)


def stream_posts(
    spark: SparkSession, path: str, files_per_read: int | None = None
) -> DataFrame:
    """Read stored posts as a stream with the same columns as `read_posts`."""
    posts = stream_parquet(spark, path, POST_SCHEMA, files_per_read)
    return spread(posts, path, "row_id").withColumnsRenamed(POST_FIELDS)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read unparsed CSV log lines from a Parquet table."""
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(path)


def read_stop_words(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return the sorted, non-null values of a Parquet table's `word` column."""
    rows = (
        spark.read.schema("word string").parquet(path).dropna().take(MAX_STOP_WORDS + 1)
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"{path} holds more than {MAX_STOP_WORDS} stop words")
    return tuple(sorted(row.word for row in rows))


class ModelTables(ModelCatalog):
    """Read-only catalog of two-class or two-cluster models, backed by version and weight tables."""

    def __init__(
        self, spark: SparkSession, versions_path: str, weights_path: str
    ) -> None:
        self._spark = spark
        self._versions_path = versions_path
        self._weights_path = weights_path

    def versions(self) -> DataFrame:
        exported = self._spark.read.schema(VERSION_SCHEMA).parquet(self._versions_path)
        catalog_cols = {
            "rows": F.array("rows_0", "rows_1"),
            "intercepts": F.array("intercept"),
            "origins": F.array().cast("array<string>"),
            "classes": F.lit(list(LABELS)),
            "setting": F.lit(None).cast("double"),
            "steps": F.col("rows_0") + F.col("rows_1"),
            "lineage": F.col("model_id"),
        }
        return exported.withColumns(catalog_cols).drop("rows_0", "rows_1", "intercept")

    def weights(self) -> DataFrame:
        return self._spark.read.schema(WEIGHT_SCHEMA).parquet(self._weights_path)
