"""Tests for envelope decoding, using synthetic valid and malformed feed lines."""

import pytest

from moodmill.sources import feeds
from moodmill.storage.tables import create_small_table
from tests.helpers import get_physical_plan, collect_sorted_tuples

BAD_LINE_ROWS = [(-1, None, None, "bad_line")]

DECODE_CASES = {
    '{"2": {"feature0": 4, "feature1": "b"}, "10": {"feature1": " a ", "feature0": "0"}}': [
        (0, 4, "b", None),
        (1, 0, " a ", None),
    ],
    '{"1": {"feature0": 4, "feature1": "", "more": {}}, "1": null}': [
        (0, 4, "", None),
        (1, None, None, "no_text"),
    ],
    r'{"0": {"feature0": -1, "feature1": "\ud83d\ude00\n"}}': [
        (0, -1, "😀\n", "unknown_label")
    ],
    '{"0": {"feature0": "pos", "feature1": "a"}}': [(0, None, "a", "no_label")],
    '{"0": {"feature0": 4.0, "feature1": "a"}}': [(0, None, "a", "no_label")],
    '{"0": {"feature0": 2147483648, "feature1": "a"}}': [(0, None, "a", "no_label")],
    '{"0": {"feature0": 4}}': [(0, 4, None, "no_text")],
    '{"n": 1, "0": {"feature0": 0, "feature1": "a"}}': [
        (0, None, None, "no_text"),
        (1, 0, "a", None),
    ],
    " {} ": [(-1, None, None, "empty_envelope")],
    '{"0": {"feature0": 4, "feature1": "a"}, "1": ': BAD_LINE_ROWS,
    '{"0": {"feature0": 4, "feature1": "a"}} x': BAD_LINE_ROWS,
    '{"0": {"feature0": 4, "feature1": "a"}}]': BAD_LINE_ROWS,
    '{"0": {"feature0": NaN, "feature1": "a"}}': BAD_LINE_ROWS,
    '{"0": {"feature0": 4, "feature1": "a"}}, {"end of the envelope": null}] junk': BAD_LINE_ROWS,
    "{}, {}": BAD_LINE_ROWS,
    "[{}]": BAD_LINE_ROWS,
    "null": BAD_LINE_ROWS,
    "": BAD_LINE_ROWS,
    None: BAD_LINE_ROWS,
}


@pytest.fixture(scope="module")
def decoded(spark):
    lines = create_small_table(
        spark, enumerate(DECODE_CASES), "line_id long, payload string"
    )
    return collect_sorted_tuples(
        feeds.decode(lines), "line_id", "pos", "label", "text", "fault", "raw_line"
    )


@pytest.mark.parametrize("line_id, payload", list(enumerate(DECODE_CASES)))
def test_decoding(decoded, line_id, payload):
    rows = [row for row in decoded if row[0] == line_id]
    assert [row[1:5] for row in rows] == DECODE_CASES[payload]
    assert all(
        row[5] == (payload if row[1] == feeds.WHOLE_LINE_POS else None) for row in rows
    )


def test_json_is_parsed_in_one_plan_node_despite_downstream_filters(
    spark, handmade_dir
):
    lines = feeds.read_feed(spark, f"{handmade_dir}/train_feed.parquet")
    plan = get_physical_plan(
        feeds.decode(lines).filter("fault IS NOT NULL AND pos >= 0")
    )
    assert sum("from_json" in node for node in plan.splitlines()) == 1


def test_every_socket_connection_is_a_new_live_feed(spark):
    # No connection is opened until a job starts the stream.
    first, second = (feeds.socket_feed(spark, "localhost", 6100) for _ in range(2))
    assert first.lines.isStreaming and first.live
    assert first.lines.dtypes == [("received_at", "timestamp"), ("payload", "string")]
    assert first.identity != second.identity
