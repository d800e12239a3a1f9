"""Write pages to WARC 1.1 archives and read selected pages back through an index.

Each record is a separate gzip member. The task that writes an archive also emits each record's
offset, length, URL and digest, and these rows form a Parquet index. Readers filter the index, sort
the matching entries by file and offset, and fetch nearby records in a single ranged read.

Each task attempt writes to a unique file name, and Spark commits only the index rows of the
successful attempt, so orphaned files from a lost executor are never read.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodmill.operators.joins import skew_aware_join
from moodmill.storage.folders import qualify_path
from moodmill.storage.staging import get_shuffle_partitions, store, workspace

RESPONSE, REVISIT = "response", "revisit"

# Constants defined by the WARC and HTTP specifications.
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
EMPTY_LINE = b"\r\n\r\n"
URI_SIGNS = "!#$%&'()*+,/:;=?@[]"
GZIP_WINDOW = 31

ARCHIVE_BYTES = 2**30

# Limits for a coalesced read: the largest gap between records, and the largest total size.
MAX_GAP_BYTES = 2**16
MAX_READ_BYTES = 2**22

INDEX_BATCH_ROWS = 4_096

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "digest": pa.string(),
        "record_id": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and a path within it."""
    location = urlsplit(quote(folder, safe=":/@"))
    scheme = {"s3a": "s3"}.get(location.scheme, location.scheme)
    return FileSystem.from_uri(f"{scheme}://{location.netloc}{location.path}")


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(folder: str, page_id: int | None, content_key: str) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}/{page_id}/{content_key}').urn}>"
    )


def encode_record(headers: dict[str, object], block: bytes, gzip_level: int) -> bytes:
    """Serialize a WARC record as a gzip member."""
    lines = [
        VERSION,
        *(f"{k}: {v}" for k, v in (headers | {"Content-Length": len(block)}).items()),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + EMPTY_LINE + block + EMPTY_LINE,
        gzip_level,
        GZIP_WINDOW,
    )


def decode_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a gzip member into headers and content block, raising on a bad checksum or length."""
    raw_headers, _, body = zlib.decompress(gzip_member, GZIP_WINDOW).partition(
        EMPTY_LINE
    )
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if version != VERSION or len(body) != int(headers["Content-Length"]) + len(
        EMPTY_LINE
    ):
        raise ValueError("not a whole WARC record")
    return headers, body[: -len(EMPTY_LINE)]


class _ArchiveWriter:
    """Writes a task's pages to archives, rolling over by size, and yields their index rows."""

    def __init__(self, folder: str, captured_at: datetime, gzip_level: int) -> None:
        self._folder, self._level = folder, gzip_level
        self._date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def _info_record(self, name: str) -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": self._date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        return encode_record(headers, b"software: moodmill\r\n", self._level)

    def _page_record(self, page: dict) -> tuple[bytes, dict]:
        is_revisit = page["refers_to"] is not None
        entry = {
            "page_id": page["page_id"],
            "url": page["url"],
            "record_type": REVISIT if is_revisit else RESPONSE,
            "digest": _payload_digest(page["payload"]),
            "record_id": _record_id(self._folder, page["page_id"], page["content_key"]),
        }
        headers = {
            "WARC-Type": entry["record_type"],
            "WARC-Record-ID": entry["record_id"],
            "WARC-Date": self._date,
            "WARC-Target-URI": quote(page["url"] or "about:blank", safe=URI_SIGNS),
            "WARC-Payload-Digest": entry["digest"],
            "Content-Type": "application/http; msgtype=response",
        }
        block = HTTP_HEAD % len(page["payload"])
        if is_revisit:
            headers["WARC-Profile"] = REVISIT_PROFILE
            headers["WARC-Refers-To"] = _record_id(
                self._folder, page["refers_to"], page["content_key"]
            )
        else:
            block += page["payload"]
        return encode_record(headers, block, self._level), entry

    def _fill_archive(self, pages: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_file_system(self._folder)
        file_system.create_dir(path)
        name, entries = f"{uuid.uuid4().hex}.warc.gz", []
        with file_system.open_output_stream(f"{path}/{name}", None, 2**20) as archive:
            offset = archive.write(self._info_record(name))
            for page in pages:
                record, entry = self._page_record(page)
                entries.append(
                    entry | {"file": name, "offset": offset, "length": len(record)}
                )
                offset += archive.write(record)
                if offset >= ARCHIVE_BYTES:
                    break
                if len(entries) == INDEX_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)
                    entries = []
        yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in batch.to_pylist())
        for first_page in pages:
            yield from self._fill_archive(chain([first_page], pages))


def coalesce_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group one file's index entries into ranged reads. Entries must be sorted by `offset`."""
    range_entries = []
    for entry in entries:
        if range_entries and (
            entry["offset"] - range_entries[-1]["offset"] - range_entries[-1]["length"]
            > MAX_GAP_BYTES
            or entry["offset"] + entry["length"] - range_entries[0]["offset"]
            > MAX_READ_BYTES
        ):
            yield range_entries
            range_entries = []
        range_entries.append(entry)
    if range_entries:
        yield range_entries


def _read_coalesced_range(
    archive: pa.NativeFile, entries: list[dict]
) -> Iterator[dict]:
    start = entries[0]["offset"]
    buffer = memoryview(
        archive.read_at(entries[-1]["offset"] + entries[-1]["length"] - start, start)
    )
    for entry in entries:
        headers, block = decode_record(
            buffer[entry["offset"] - start :][: entry["length"]]
        )
        if headers["WARC-Record-ID"] != entry["record_id"]:
            raise ValueError(
                f"{entry['file']} does not match its index at {entry['offset']}"
            )
        yield entry | {
            "record_type": headers["WARC-Type"],
            "original_id": headers.get("WARC-Refers-To"),
            "payload": block.partition(EMPTY_LINE)[2],
        }


class WarcCollection:
    """A folder of WARC `archives` and their `index`. Must be accessible to both Spark and Arrow."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._archives = qualify_path(spark, f"{folder}/archives")
        self._index = qualify_path(spark, f"{folder}/index")

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 1_000,
        captured_at: datetime | None = None,
        gzip_level: int = 4,
    ) -> None:
        """Write a new collection with one record per row of `page_id`, `url` and `html`.

        The payload is the full `html` in UTF-8, or empty if null. Identical payloads of at least
        `min_revisit_bytes` are deduplicated: the largest `page_id` is written as a response and
        smaller ones as revisit records. Rows with a null id are always responses, and duplicate
        rows are not dropped. A null URL becomes `about:blank` in the record and stays null in the
        index. Other columns are ignored.
        """
        payload = F.coalesce("html", F.lit("")).cast("binary")
        payloads = pages.select(
            F.col("page_id").cast("long"), "url", payload.alias("payload")
        )
        payloads = payloads.withColumn("content_key", F.sha2("payload", 256))
        writer = _ArchiveWriter(
            self._archives, captured_at or datetime.now(UTC), gzip_level
        )
        with workspace(self._spark, "warc") as staging:
            originals = (
                payloads.where(F.length("payload") >= min_revisit_bytes)
                .groupBy("content_key")
                .agg(
                    F.max("page_id").alias("original"), F.min("page_id").alias("first")
                )
                .where("first < original")
            )
            originals = staging.store(originals.drop("first"), "originals")
            refers_to = F.when(F.col("page_id") < F.col("original"), F.col("original"))
            records = skew_aware_join(
                payloads, originals, "content_key", "page_id", how="left"
            )
            records = records.withColumn("refers_to", refers_to)
            entries = records.mapInArrow(writer.write, from_arrow_schema(INDEX_SCHEMA))
            entries.write.parquet(self._index)

    def index(self) -> DataFrame:
        """Read the index: `page_id`, `url`, `record_type`, `digest`, `record_id` and location."""
        return self._spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            self._index
        )

    def records(self, entries: DataFrame) -> DataFrame:
        """Read the records for the given index entries as stored; revisits have no payload."""
        folder = self._archives

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, path = _resolve_file_system(folder)
            rows = (row for batch in batches for row in batch.to_pylist())
            for name, file_entries in groupby(rows, itemgetter("file")):
                with file_system.open_input_file(f"{path}/{name}") as archive:
                    for range_entries in coalesce_ranges(file_entries):
                        yield pa.RecordBatch.from_pylist(
                            [*_read_coalesced_range(archive, range_entries)],
                            RECORD_SCHEMA,
                        )

        return (
            entries.select("page_id", "url", "record_id", "file", "offset", "length")
            .repartitionByRange(get_shuffle_partitions(self._spark), "file", "offset")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
        )

    def pages(self, where: Column | None = None) -> DataFrame:
        """Read the pages whose index rows match `where`, or all pages if it is None.

        Revisits are resolved to the payload of their original response. Returns `page_id`, `url`,
        `record_type`, `refers_to` (the original response's page id) and `payload`.
        """
        columns = ["page_id", "url", "record_type", "refers_to", "payload"]
        entries = self.index() if where is None else self.index().where(where)
        is_revisit = F.col("record_type") == REVISIT
        responses = self.records(entries.where(~is_revisit))
        responses = responses.withColumn("refers_to", F.lit(None).cast("long")).select(
            columns
        )
        if entries.where(is_revisit).isEmpty():
            return responses

        revisits = store(
            self.records(entries.where(is_revisit)).drop("payload"), "revisits"
        )
        original_ids = revisits.select(
            F.col("original_id").alias("record_id")
        ).distinct()
        original_entries = (
            self.index().join(original_ids, "record_id").dropDuplicates(["record_id"])
        )
        originals = self.records(original_entries).select(
            F.col("record_id").alias("original_id"),
            F.col("page_id").alias("refers_to"),
            "payload",
        )
        resolved = skew_aware_join(
            revisits, store(originals, "originals"), "original_id", "record_id"
        )
        return responses.union(resolved.select(columns))
