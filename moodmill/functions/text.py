"""Text cleaning.

Text is split on whitespace into *tokens*, which are then normalised. *Words* are the normalised
tokens that are alphanumeric and not stop words, and *terms* are words of two or more characters.
A token containing any other character is dropped entirely. This removes mentions, hashtags and
URLs, but also any word with an attached comma or period.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters, valid word characters, and the punctuation stripped from every token.
WHITESPACE = r"\p{IsWhite_Space}\x1c-\x1f"
ALPHANUMERIC = r"\p{L}\p{N}"
REMOVED_PUNCTUATION = "!?'"

MIN_TERM_LENGTH = 2

# Default stop words: English function words and contraction fragments.
ENGLISH_STOP_WORDS = """
    a about above after again against ain all am an and any are aren as at be because been before
    being below between both but by can couldn d did didn do does doesn doing don down during each
    few for from further had hadn has hasn have haven having he her here hers herself him himself
    his how i if in into is isn it its itself just ll m ma me mightn more most mustn my myself needn
    no nor not now o of off on once only or other our ours ourselves out over own re s same shan she
    should shouldn so some such t than that the their theirs them themselves then there these they
    this those through to too under until up ve very was wasn we were weren what when where which
    while who whom why will with won wouldn y you your yours yourself yourselves
""".split()


def tokenize(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE}]+"), 0)


def replace_periods(text: Column, replacement: str) -> Column:
    return F.replace(text, F.lit("."), F.lit(replacement))


def _lowercase(text: Column) -> Column:
    for char in REMOVED_PUNCTUATION:
        text = F.replace(text, F.lit(char))
    return F.lower(text)


def normalize_token(token: Column) -> Column:
    """Replace periods with spaces, strip `REMOVED_PUNCTUATION` and convert to lowercase."""
    return _lowercase(replace_periods(token, " "))


def classify_token(normalized: Column, stop_words: Collection[str]) -> Column:
    """Return the name of the first filter that drops a normalised token, or `term` if none does."""
    return (
        F.when(~normalized.rlike(rf"\A[{ALPHANUMERIC}]+\z"), "not_alnum")
        .when(normalized.isin(list(stop_words)), "stop_word")
        .when(F.length(normalized) < MIN_TERM_LENGTH, "too_short")
        .otherwise("term")
    )


def extract_alphanumeric_tokens(text: Column, min_length: int = 1) -> Column:
    """Extract the normalised alphanumeric tokens in a single regex pass."""
    alnum_pattern = f"(?>[{ALPHANUMERIC}]{{{min_length},}})"
    token_pattern = f"(?<![^{WHITESPACE}]){alnum_pattern}(?![^{WHITESPACE}])"
    return F.regexp_extract_all(_lowercase(text), F.lit(token_pattern), 0)


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving token order and duplicates."""
    return (
        F.filter(tokens, lambda token: ~token.isin(list(stop_words)))
        if stop_words
        else tokens
    )


def clean_text(text: Column, stop_words: Collection[str]) -> Column:
    """Return the normalised alphanumeric tokens, without stop words, joined by single spaces."""
    return F.array_join(
        remove_stop_words(extract_alphanumeric_tokens(text), stop_words), " "
    )


def extract_terms(text: Column, stop_words: Collection[str]) -> Column:
    """Extract the terms used as model features, preserving order and duplicates."""
    return remove_stop_words(
        extract_alphanumeric_tokens(text, MIN_TERM_LENGTH), stop_words
    )
