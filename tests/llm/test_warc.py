import gzip
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from moodmill.llm import warc
from moodmill.llm.warc import WarcCollection, coalesce_ranges
from moodmill.storage.tables import create_small_table
from tests.llm.corpora import sort_rows, collect_sorted_rows, with_clashing_columns

LARGE, SMALL = "é" * 500, "x" * 999

# Synthetic pages; page 9 contains a fake record terminator and an injected header.
PAGES = [
    (1, "http://example.org/1", LARGE, 3),
    (1, "http://example.org/1", LARGE, 3),
    (2, None, LARGE, 3),
    (3, "http://example.org/ü 3", LARGE, None),
    (None, "http://example.org/", LARGE, None),
    (4, "", SMALL, None),
    (5, "http://example.org/5", SMALL, None),
    (6, "http://example.org/6", None, None),
    (7, "http://example.org/7", "", None),
    (8, "http://example.org/8", "".join(map(str, range(1_000_000))), None),
    (9, "http://example.org/\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\0", None),
]


def make_collection(spark, base_dir, pages):
    pages_df = create_small_table(
        spark, [page[:3] for page in pages], "page_id long, url string, html string"
    )
    collection = WarcCollection(spark, str(base_dir / "a crawl"))
    collection.write(with_clashing_columns(pages_df.repartition(3)))
    return collection


def expected_records(pages):
    return sort_rows(
        (
            page_id,
            url,
            "revisit" if refers_to else "response",
            refers_to,
            (html or "").encode(),
        )
        for page_id, url, html, refers_to in pages
    )


def test_round_trip(spark, tmp_path, monkeypatch, either_join_plan):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1_000)
    assert collect_sorted_rows(
        make_collection(spark, tmp_path, PAGES).pages()
    ) == expected_records(PAGES)


def test_archives_can_be_read_sequentially_without_index(spark, tmp_path):
    make_collection(spark, tmp_path, PAGES)
    record_types = []
    for archive_path in tmp_path.rglob("*.warc.gz"):
        remaining = gzip.decompress(archive_path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            record_types += re.findall(rb"\r\nWARC-Type: (\w+)", header)
            remaining = remaining[length + 4 :]
    assert (record_types.count(b"response"), record_types.count(b"revisit")) == (8, 3)


def test_filtered_read_skips_corrupt_record_and_full_read_raises(spark, tmp_path):
    collection = make_collection(spark, tmp_path, PAGES)
    entry = collection.index().filter("page_id = 8").first()
    with next(tmp_path.rglob(entry.file)).open("r+b") as archive:
        archive.seek(entry.offset + 500)
        archive.write(b"damaged on purpose")
    assert collect_sorted_rows(
        collection.pages(F.col("page_id").isin(2, 5))
    ) == expected_records([PAGES[2], PAGES[6]])
    with pytest.raises(PythonException):
        collection.pages().collect()


def test_nearby_ranges_are_coalesced_up_to_max_read_size():
    far_offset = 200 + 2 * warc.MAX_GAP_BYTES
    max_length = warc.MAX_READ_BYTES
    ranges = [
        (0, 50),
        (50, 50),
        (150, 50),
        (far_offset, 10),
        (far_offset + 10, max_length),
        (far_offset + 10 + max_length, 5),
    ]
    groups = coalesce_ranges(
        {"offset": offset, "length": length} for offset, length in ranges
    )
    assert [len(group) for group in groups] == [3, 1, 1, 1]


def test_empty_input_creates_empty_collection(spark, tmp_path):
    assert make_collection(spark, tmp_path, []).pages().count() == 0
