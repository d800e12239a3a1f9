"""Detect email addresses, IP addresses, card numbers and phone numbers, even when obfuscated.

The original text is scanned first. A chain of transducers then normalises homoglyphs, spelled-out
digits and spelled-out "at" and "dot". Each step records its edits, so matches in the normalised
text can be mapped back to code point offsets in the source.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PII_KINDS = ("email", "ip", "card", "phone")

EMAIL_LOCAL_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids retrying the match at every digit of a long number.
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic letters, Greek letters and Unicode punctuation mapped to their ASCII look-alikes.
HOMOGLYPHS = dict(
    zip(
        "аеіјорсѕухАВЕКМНОРСТХαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ。‐‑‒–−",
        "aeijopcsyxABEKMHOPCTXaikvopuABEZHIKMNOPTYX.-----",
        strict=True,
    )
)

NON_ASCII_PATTERN = re.compile(r"[^\x00-\x7f]")

# English digit names and repetition words, as in "double five".
DIGIT_NAMES = dict(
    zip("zero one two three four five six seven eight nine".split(), "0123456789")
)
DIGIT_NAMES["oh"] = "0"
REPEAT_COUNTS = {"double": 2, "triple": 3}
_DIGIT = "|".join(DIGIT_NAMES)
_REPEAT = "|".join(REPEAT_COUNTS)
_NUMBER_PART = rf"(?:(?:{_REPEAT}) (?:{_DIGIT})|{_DIGIT}|[0-9]++)\b"
NUMBER_SEQUENCE_PATTERN = re.compile(
    rf"\b(?:plus )?{_NUMBER_PART}(?:[ ,.-]{{1,2}}(?:dot )?{_NUMBER_PART})++"
)
NUMBER_WORD_PATTERN = re.compile(
    rf"plus |(?:({_REPEAT}) )?({_DIGIT})(?:[ ,-]+(?={_DIGIT}|{_REPEAT}))?"
)

# Common and reserved top-level domains, plus any two-letter country code.
_TOP_LEVEL_DOMAIN = (
    r"(?:app|biz|com|dev|edu|example|gov|info|invalid|mil|name|net|org|test|[a-z]{2})\b"
)

MAX_SPACES = 3
_SPACES = f" {{0,{MAX_SPACES}}}"
BRACKETED_SYMBOL_PATTERN = re.compile(rf"[\[({{<] ?(at|dot|@|\.) ?[\])}}>]{_SPACES}")
# A bare word needs the same separator on both sides. Starting the match at the word is faster.
BARE_DOT_PATTERN = re.compile(r"dot(?<=([ _-])dot)\1(?=[a-z0-9])")
BARE_AT_PATTERN = re.compile(
    r"at(?<=([ _-])at)\1(?="
    rf"(?:[a-z0-9]++(?:\1dot\1|[.-])){{0,8}}[a-z0-9]++\1dot\1{_TOP_LEVEL_DOMAIN}"
    rf"|(?:[a-z0-9]++(?: dot |[.-])){{0,8}}[a-z0-9]++{_SPACES}[\[({{<] ?(?:dot|\.))"
)
EXPLICIT_AT_PATTERN = re.compile(r" (?:AT|@) (?=[a-z0-9-]++\.[a-z]{2})")

SPAN_TYPE = "array<struct<kind string, start int, end int, disguised boolean>>"


class Span(NamedTuple):
    """A PII match at code points [`start`, `end`); `disguised` if only found after normalising."""

    kind: str
    start: int
    end: int
    disguised: bool = False


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


class RewrittenText:
    """An edited text with a mapping from its offsets back to source offsets."""

    def __init__(self, source: str, edits: Iterable[Edit]) -> None:
        self._edits, self._starts = [Edit(0, 0, "")], [0]
        segments, length = [], 0
        for edit in sorted(edits):
            prev_end = self._edits[-1].end
            edit = edit._replace(start=max(edit.start, prev_end))
            segments += source[prev_end : edit.start], edit.replacement
            self._edits.append(edit)
            self._starts.append(length + edit.start - prev_end)
            length = self._starts[-1] + len(edit.replacement)
        self.text = "".join(segments) + source[self._edits[-1].end :]

    def _origin(self, position: int) -> tuple[int, int]:
        """Return the source range that produced the character at `position`."""
        edit_index = bisect_right(self._starts, position) - 1
        edit = self._edits[edit_index]
        offset = position - self._starts[edit_index] - len(edit.replacement)
        return (
            (edit.start, edit.end)
            if offset < 0
            else (edit.end + offset, edit.end + offset + 1)
        )

    def to_source(self, span: Span) -> Span:
        return span._replace(
            start=self._origin(span.start)[0], end=self._origin(span.end - 1)[1]
        )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_valid_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Yield the leftmost email matches, anchoring on each @ to avoid trying every position."""
    prev_end = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = prev_end + len(
            text[prev_end : domain.start()].rstrip(EMAIL_LOCAL_CHARS)
        )
        has_local_part = start < domain.start()
        if has_local_part:
            yield Span("email", start, domain.end())
        prev_end = domain.end() if has_local_part else domain.start()


def find_plain_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping invalid ones."""
    numeric_rules = (
        ("ip", IP_PATTERN, _is_valid_ip),
        ("card", CARD_PATTERN, _is_valid_card),
        ("phone", PHONE_PATTERN, _is_valid_phone),
    )
    return [*_find_emails(text)] + [
        Span(kind, *match.span())
        for kind, pattern, is_valid in numeric_rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _to_ascii_equivalent(character: str) -> str | None:
    """Return the ASCII equivalent of `character`, "" if it is invisible, or None if it has none."""
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category == "Nd":
        return str(unicodedata.digit(character))
    normalized = HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if len(normalized) == 1 and normalized.isascii() else None


class _HomoglyphNormalizer:
    """A transducer that replaces homoglyphs and removes invisible characters."""

    def __init__(self) -> None:
        self._forms: dict[str, str | None] = {}

    def __call__(self, text: str) -> Iterator[Edit]:
        for char in set(NON_ASCII_PATTERN.findall(text)):
            if char not in self._forms:
                self._forms[char] = _to_ascii_equivalent(char)
            if (replacement := self._forms[char]) is not None:
                yield from (
                    Edit(*match.span(), replacement)
                    for match in re.finditer(char, text)
                )


def _ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only. Unlike `str.lower`, this always preserves the length."""
    return text.encode().lower().decode()


def _find_spelled_digit_edits(text: str) -> Iterator[Edit]:
    """Yield edits that convert digit names in runs of at least two digit names or numbers."""
    lowered = _ascii_lower(text)
    for run in NUMBER_SEQUENCE_PATTERN.finditer(lowered):
        for word in NUMBER_WORD_PATTERN.finditer(lowered, *run.span()):
            repeat, name = word.groups()
            yield Edit(
                *word.span(), DIGIT_NAMES.get(name, "+") * REPEAT_COUNTS.get(repeat, 1)
            )


def _find_spans_with_separators(pattern: re.Pattern, text: str) -> set[tuple[int, int]]:
    return {(match.start() - 1, match.end()) for match in pattern.finditer(text)}


def _find_spelled_symbol_edits(text: str) -> Iterator[Edit]:
    """Yield edits that restore obfuscated "@" and "." symbols.

    A bare "at" is a common word, so it is only replaced before an obfuscated domain. A domain with
    only bare "dot"s must also end in a top-level domain, which rules out "at this dot product".
    """
    lowered = _ascii_lower(text)
    for match in BRACKETED_SYMBOL_PATTERN.finditer(lowered):
        prefix = lowered[max(match.start() - MAX_SPACES, 0) : match.start()]
        start = match.start() - len(prefix) + len(prefix.rstrip(" "))
        yield Edit(start, match.end(), "@" if match[1] in ("at", "@") else ".")
    yield from (
        Edit(*span, ".")
        for span in _find_spans_with_separators(BARE_DOT_PATTERN, lowered)
    )
    at_spans = _find_spans_with_separators(BARE_AT_PATTERN, lowered) | {
        match.span() for match in EXPLICIT_AT_PATTERN.finditer(text)
    }
    yield from (Edit(*span, "@") for span in at_spans)


class PiiDetector:
    """Detects and redacts PII. An instance can be reused across texts."""

    def __init__(self) -> None:
        self._transducers = (
            _HomoglyphNormalizer(),
            _find_spelled_digit_edits,
            _find_spelled_symbol_edits,
        )

    def _unmasked(self, text: str) -> list[Span]:
        normalized, rewrites = text, []
        for transducer in self._transducers:
            rewrites.append(RewrittenText(normalized, transducer(normalized)))
            normalized = rewrites[-1].text
        spans = find_plain_spans(normalized) if normalized != text else []
        for rewrite in reversed(rewrites):
            spans = [rewrite.to_source(span) for span in spans]
        return spans

    def spans(self, text: str | None) -> list[Span]:
        """Return both plain and obfuscated PII spans, sorted by kind and then position."""
        plain = find_plain_spans(text or "")
        obfuscated = [
            span._replace(disguised=True)
            for span in {*self._unmasked(text or "")} - {*plain}
        ]
        return sorted(
            plain + obfuscated, key=lambda span: (PII_KINDS.index(span.kind), span)
        )

    def redact(self, text: str | None) -> str:
        """Replace each PII span with `[KIND]`, merging overlapping spans under the first's kind."""
        edits = []
        for span in sorted(self.spans(text), key=lambda span: span.start):
            if edits and span.start < edits[-1].end:
                edits[-1] = edits[-1]._replace(end=max(edits[-1].end, span.end))
            else:
                edits.append(Edit(span.start, span.end, f"[{span.kind.upper()}]"))
        return RewrittenText(text or "", edits).text


def detect_pii(text: Column) -> Column:
    """Return an array of (`kind`, `start`, `end`, `disguised`) for all PII in the full text.

    Null and empty texts yield an empty array. Rows are processed independently, in time linear in
    the text length.
    """
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }

    @F.arrow_udf(SPAN_TYPE)
    def detect_batch(texts: pa.Array) -> pa.Array:
        detector = PiiDetector()
        return pa.array(
            [detector.spans(t.as_py()) for t in texts], pa.list_(pa.struct(fields))
        )

    return detect_batch(text)


def redact_pii(text: Column) -> Column:
    """Return the text with PII redacted. Null becomes an empty string."""

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        detector = PiiDetector()
        return pa.array([detector.redact(t.as_py()) for t in texts], pa.string())

    return redact_batch(text)
