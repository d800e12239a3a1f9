"""Sources and decoding for feeds: streams of text lines, each a JSON envelope of records.

A valid line looks like `{"0": {"feature0": 4, "feature1": "some text"}, "1": {...}}`, where
`feature0` is the label, `feature1` is the text, and the top-level keys are ignored.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.settings import LABELS
from moodmill.sources.tables import file_stream, spread, stream_parquet

FEED_SCHEMA = "line_id long, received_at timestamp, payload string"
RECORD_SCHEMA = "struct<feature0: string, feature1: string>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Error codes for lines and individual records that the classifiers cannot use.
LINE_FAULTS = ("bad_line", "empty_envelope")
RECORD_FAULTS = ("no_text", "no_label", "unknown_label")
FAULTS = LINE_FAULTS + RECORD_FAULTS

# Sentinel `pos` for a row that represents a whole line.
WHOLE_LINE_POS = -1

ALLOWED_LATENESS_SECONDS = 1

BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Feed:
    """A stream of `received_at` and `payload`, with `line_id` if the source has one.

    A job resumes from its last position when given a feed with the same `identity`. A `live` feed
    is read until the job is stopped; other feeds are read to the end of the available input.

    On a live feed, a line may arrive up to `lateness` seconds after its one-second window ends and
    still be included in that window's batch. File-based feeds add each line's source `file`, and
    `arrivals()` returns `file` and `received_at` for all data currently in the source directory.
    """

    lines: DataFrame
    identity: str
    live: bool = False
    is_resumable: bool = True
    arrivals: Callable[[], DataFrame] | None = None
    lateness: float = ALLOWED_LATENESS_SECONDS

    @property
    def spark(self) -> SparkSession:
        return self.lines.sparkSession


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored feed as a batch DataFrame."""
    return spread(spark.read.schema(FEED_SCHEMA).parquet(path), path, "line_id")


def table_feed(
    spark: SparkSession,
    path: str,
    live: bool = False,
    files_per_read: int | None = None,
) -> Feed:
    """Create a feed from a Parquet table with `FEED_SCHEMA`. Rows may be stored in any order."""
    file_col = F.col("_metadata.file_path").alias("file")

    def read_arrivals() -> DataFrame:
        return (
            spark.read.schema(FEED_SCHEMA).parquet(path).select(file_col, "received_at")
        )

    lines = stream_parquet(spark, path, FEED_SCHEMA, files_per_read).select(
        "*", file_col
    )
    return Feed(
        spread(lines, path, "line_id"), f"table:{path}", live, arrivals=read_arrivals
    )


def text_feed(
    spark: SparkSession,
    input_dir: str,
    live: bool = False,
    files_per_read: int | None = None,
) -> Feed:
    """Create a feed from newline-delimited text files found recursively under `input_dir`.

    `received_at` is the Unix time in an enclosing `second=...` partition directory, falling back
    to the file's modification time.
    """
    raw_lines = file_stream(spark, files_per_read).text(
        input_dir, recursiveFileLookup=True
    )
    epoch_second = F.regexp_extract(
        "_metadata.file_path", r".*/second=(-?\d+)/", 1
    ).try_cast("long")
    received_at = F.coalesce(
        F.timestamp_seconds(epoch_second), "_metadata.file_modification_time"
    )
    metadata_cols = F.col("_metadata.file_path").alias("file"), received_at.alias(
        "received_at"
    )
    # This key orders file splits by arrival. Each split is read sequentially by a single task.
    split_key = F.struct(
        *(f"_metadata.file_{f}" for f in ("modification_time", "path", "block_start"))
    )

    def read_arrivals() -> DataFrame:
        return spark.read.load(
            input_dir, "binaryFile", recursiveFileLookup=True
        ).select(*metadata_cols)

    lines = raw_lines.select(
        *metadata_cols, split_key.alias("stretch"), F.col("value").alias("payload")
    )
    return Feed(lines, f"text:{input_dir}", live, arrivals=read_arrivals)


def socket_feed(spark: SparkSession, host: str, port: int) -> Feed:
    """Create a feed from a TCP socket, timestamping each line on arrival.

    A socket is not replayable, so every connection is a new feed. Data already ingested from
    earlier connections is retained, and batch numbering continues.
    """
    stream = spark.readStream.format("socket").load(
        host=host, port=port, includeTimestamp=True
    )
    return timestamped_feed(stream)


def timestamped_feed(stream: DataFrame, live: bool = True) -> Feed:
    """Create a non-resumable feed from any stream with `value` and `timestamp` columns."""
    lines = stream.selectExpr("timestamp AS received_at", "string(value) AS payload")
    return Feed(lines, f"connection:{uuid.uuid4()}", live, is_resumable=False)


def write_text_feed(lines: DataFrame, output_dir: str) -> None:
    """Write non-null payloads unchanged to a new directory, in the layout `text_feed` reads."""
    payloads = lines.select(arrival_second().alias("second"), "payload").dropna()
    partition_cols = ["second", "part"]
    line_number = F.row_number().over(
        Window.partitionBy(partition_cols).orderBy("order")
    )
    # Readers strip a file's leading BOM, so prepend an extra one if the first payload starts with one.
    needs_extra_bom = (F.col("place") == 1) & F.col("payload").startswith(
        BYTE_ORDER_MARK
    )
    escaped_payloads = (
        payloads.withColumns(
            {"part": F.spark_partition_id(), "order": F.monotonically_increasing_id()}
        )
        .withColumn("place", line_number)
        .sortWithinPartitions(*partition_cols, "place")
        .select(
            *partition_cols,
            F.concat(F.when(needs_extra_bom, BYTE_ORDER_MARK).otherwise(""), "payload"),
        )
    )
    escaped_payloads.write.partitionBy(partition_cols).option(
        "maxRecordsPerFile", 0
    ).text(output_dir)


def arrival_second() -> Column:
    """Return a line's arrival time in whole seconds since the Unix epoch."""
    return F.unix_seconds("received_at")


def batch_start() -> Column:
    return F.timestamp_seconds(arrival_second()).alias("batch_start")


def _parse_payload(payload: Column, sentinel: str) -> Column:
    """Parse a payload into an array of its envelope and, if nothing else follows, the sentinel.

    `from_json` stops after the first complete value and would accept trailing content. Wrapping the
    payload in an array puts that content before the sentinel, so the line fails validation.
    """
    wrapped = F.concat(F.lit("["), payload, F.lit(f', {{"{sentinel}": null}}]'))
    typed_parse = F.from_json(
        wrapped, f"array<map<string, {RECORD_SCHEMA}>>", STRICT_JSON_OPTIONS
    )
    # A non-object member fails the whole typed parse, but should only invalidate its own record.
    per_member_parse = F.transform(
        F.from_json(wrapped, "array<map<string, string>>", STRICT_JSON_OPTIONS),
        lambda envelope: F.transform_values(
            envelope, lambda _, m: F.from_json(m, RECORD_SCHEMA)
        ),
    )
    return F.coalesce(typed_parse, per_member_parse)


def decode(lines: DataFrame) -> DataFrame:
    """Parse and explode `payload` into one row per record, with `pos`, `label`, `text` and `fault`.

    `fault` is null for valid records. No line is dropped: a line without records yields a single
    row at `WHOLE_LINE_POS`, with one of `LINE_FAULTS` and its payload in `raw_line`.
    """
    # Use a random sentinel so that a payload cannot forge it.
    parsed = F.col("parsed")
    member = F.col("member")
    sentinel = uuid.uuid4().hex
    is_well_formed = (F.size(parsed) == 2) & F.map_contains_key(
        F.get(parsed, 1), sentinel
    )
    is_integer = member["feature0"].rlike(r"\A[+-]?[0-9]+\z")
    line_fault = F.when(F.col("members").isNull(), "bad_line").when(
        F.size("members") == 0, "empty_envelope"
    )
    record_fault = (
        F.when(F.col("text").isNull(), "no_text")
        .when(F.col("label").isNull(), "no_label")
        .when(~F.col("label").isin(*LABELS), "unknown_label")
    )
    passthrough_cols = [name for name in lines.columns if name != "payload"]
    return (
        lines.withColumn("parsed", _parse_payload(F.col("payload"), sentinel))
        .withColumn("members", F.when(is_well_formed, F.map_values(F.get(parsed, 0))))
        .withColumn("fault", line_fault)
        .withColumn("raw_line", F.when(F.col("fault").isNotNull(), F.col("payload")))
        .select(
            *passthrough_cols,
            "fault",
            "raw_line",
            F.posexplode_outer("members").alias("pos", "member"),
        )
        .select(
            *passthrough_cols,
            F.coalesce("pos", F.lit(WHOLE_LINE_POS)).alias("pos"),
            F.when(is_integer, member["feature0"].try_cast("int")).alias("label"),
            member["feature1"].alias("text"),
            "fault",
            "raw_line",
        )
        .withColumn("fault", F.coalesce("fault", record_fault))
    )


def records_to_posts(records: DataFrame) -> DataFrame:
    """Add `row_id`, the composite key (line_id, pos) that operators use to identify a post."""
    return records.withColumn("row_id", F.struct("line_id", "pos"))
