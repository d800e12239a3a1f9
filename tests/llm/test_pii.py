"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodmill.llm import queries
from moodmill.llm.pii import PiiDetector, detect_pii, redact_pii
from tests.llm.corpora import make_documents, sort_rows, collect_sorted_rows


def passes_luhn(digits):
    doubled = (
        str(int(digit) * (1 + pos % 2)) for pos, digit in enumerate(reversed(digits))
    )
    return sum(map(int, "".join(doubled))) % 10 == 0


def find_pii_with_regex(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, d: 13 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


PII_FRAGMENTS = [
    *"a_@.+- (0😀а​",
    "a@b.c",
    "255.",
    "256",
    "1.2",
    "4111 1111 ",
    "+49 30 12345",
]
OBFUSCATIONS = [
    " at ",
    " dot ",
    "[at]",
    " (dot) ",
    "one ",
    "two",
    "plus ",
    " AT ",
    "１",
]
OBFUSCATIONS += ["-at-", "-dot-", "_at_", "_dot_", "at", "dot", "org", "double ", "oh "]


@given(
    st.lists(st.sampled_from(PII_FRAGMENTS + OBFUSCATIONS), max_size=30).map("".join)
)
@settings(max_examples=1_000, deadline=None)
def test_plain_spans_match_regex_reference_despite_obfuscations(text):
    spans = PiiDetector().spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_pii_with_regex(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo(AT)example.org"),
        ("email", "jo dot doe at mail dot example dot org"),
        ("email", "jo AT example.org"),
        ("email", "jo_at_example_dot_org"),
        ("email", "jo-at-mail-host-dot-example-dot-org"),
        ("email", "jo at example (dot) org"),
        ("email", "jo  [at]  example  [dot]  org"),
        ("email", "jо＠exаmple．org"),
        ("email", "jo​@exam‍ple.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "192 dot 0 dot two dot one seven"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "Four one one one 1111 1111 one-one-one-one"),
        ("phone", "plus one five five five, zero one zero, zero one nine nine"),
        ("phone", "plus one triple five oh one double oh one double nine"),
        ("phone", "＋١ ٥٥٥ ٠١٠ ٠١٩٩"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    prefix = "İ😀​ one two [dot] ａ: "
    assert PiiDetector().spans(f"{prefix}{disguise}; more") == [
        (kind, len(prefix), len(prefix) + len(disguise), True)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at one.",
        "Look at this dot product.",
        "a stay-at-home polka-dot-dress day",
        "oh, one, two, three",
        "one, two, three",
        "the dot at the end",
        "Привет, мир",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert PiiDetector().spans(text) == []


@pytest.mark.parametrize(
    "piece", ["a", "1", "1 ", "a@", "+1", " at a", " dot ", "one ", "а", "[ "]
)
def test_long_repetitive_input_takes_linear_time(piece):
    assert PiiDetector().spans(piece * 100_000 + "; jo@example.org")[-1].kind == "email"


def test_handles_edge_case_rows(spark):
    email_text = "to jo dot doe@example.org."
    long_text = "word " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, email_text),
        (3, email_text),
        (None, long_text + "192.0.2.1"),
    ]
    text_col = F.col("text")
    columns = F.size(detect_pii(text_col)).alias("n"), redact_pii(text_col).alias(
        "masked"
    )
    assert collect_sorted_rows(
        make_documents(spark, rows).select("doc_id", *columns)
    ) == sort_rows(
        [
            (1, 0, ""),
            (2, 0, ""),
            *[(3, 2, "to [EMAIL].")] * 2,
            (None, 1, long_text + "[IP]"),
        ]
    )
    assert make_documents(spark, []).select(*columns).collect() == []


def test_report_on_stored_documents_matches_regex_reference(spark, corpus_dir):
    documents_df = queries.read_table(spark, corpus_dir, "documents")
    rows = (
        queries.build_pii_report(spark, corpus_dir)
        .join(documents_df, "doc_id")
        .collect()
    )
    for row in rows:
        expected_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in find_pii_with_regex(row.text)
        )
        assert (row.spans, row.base_sha256) == (
            expected_spans,
            sha256(expected_spans.encode()).hexdigest(),
        )
        assert row[1:5] == tuple(
            map(expected_spans.count, ("email", "ip", "card", "phone"))
        )
    assert any(row.spans for row in rows)
