import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from moodmill.functions import text
from moodmill.operators import features, profiling
from moodmill.sources import tables
from tests import bruteforce as brute
from tests.helpers import make_posts, collect_sorted_tuples, make_vectors

# Synthetic posts mapped to their expected cleaned text.
EXPECTED_CLEANED_TEXT = {
    "I LOVE this movie!!!": "love movie",
    "Great day. Really good": "great really good",
    "I don't like it": "dont like",
    "not good": "good",
    "@bob #fun http://t.example/x ok": "ok",
    "well, so-so a_b fine": "fine",
    "good good bad": "good good bad",
    "u r 2 gr8": "u r 2 gr8",
    "It's what?ever": "whatever",
    "We'll see, I'm sure": "well im sure",
    "Café ÜBER ΟΔΟΣ İz": "café über οδος",
    "could would won re": "could would",
    "don’t stop": "stop",
    "good day\tbad\nnight\x1cx\u3000y": "good day bad night x",
    "... !!! the": "",
    "": "",
    None: None,
}

TRICKY_CHARACTERS = "abAB1 \t\n\x1f\x85\xa0 \u200b.!?'’,_éΣß\u0301𠮷²😀"


def test_clean_text_with_built_in_stop_words(spark):
    stop_words = text.ENGLISH_STOP_WORDS
    cleaned_col = text.clean_text(F.col("text"), stop_words)
    posts_df = make_posts(spark, [(None, raw) for raw in EXPECTED_CLEANED_TEXT])
    rows = posts_df.select(
        "text", cleaned_col, text.clean_text(cleaned_col, stop_words)
    ).collect()
    assert {raw: cleaned for raw, cleaned, _ in rows} == EXPECTED_CLEANED_TEXT
    assert all(cleaned == cleaned_twice for _, cleaned, cleaned_twice in rows)


def test_tokenize_splits_on_exactly_the_whitespace_characters(spark):
    characters = [chr(code) for code in range(0x3100)]
    posts_df = make_posts(spark, [(None, f"a{character}b") for character in characters])
    split_df = posts_df.filter(F.size(text.tokenize(F.col("text"))) == 2)
    delimiters = [chr(code) for (code,) in collect_sorted_tuples(split_df, "row_id")]
    assert delimiters == list(filter(str.isspace, characters))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(TRICKY_CHARACTERS, max_size=25), min_size=150, max_size=150))
def test_single_pass_cleaning_matches_per_token_cleaning(spark, texts):
    posts_df = make_posts(spark, [(None, raw) for raw in texts])
    stop_words = ("ab", "a")
    expected = [brute.terms(raw, stop_words) for raw in texts]
    actual = collect_sorted_tuples(
        features.with_terms(posts_df, stop_words), "row_id", "terms"
    )
    trace_df = profiling.token_trace(posts_df, stop_words).filter("fate = 'term'")
    assert [terms for _, terms in actual] == expected
    assert [
        row[2] for row in collect_sorted_tuples(trace_df, "row_id", "pos", "normalized")
    ] == sum(expected, [])


def collect_vectors_as_dicts(vectors_df):
    rows = vectors_df.orderBy("row_id").collect()
    return [
        dict(zip(row.vector.indices.tolist(), row.vector.values.tolist()))
        for row in rows
    ]


def test_vectorize_l2_normalizes_and_keeps_posts_without_terms(spark):
    actual = collect_vectors_as_dicts(
        make_vectors(spark, ["good good bad", "", None, "u r"])
    )
    assert actual == [
        approx({113432: 2 / math.sqrt(5), 145380: 1 / math.sqrt(5)}),
        {},
        {},
    ]


@pytest.mark.parametrize("bits", [1, 5, 18, 24])
def test_hash_collisions_are_summed_before_normalization(spark, bits):
    long_text = " ".join(f"wörd{n}" for n in range(9000))
    texts = ["ab abc abcd abcde 𠮷川 ab", long_text]
    expected = [approx(brute.vector(raw, bits=bits)) for raw in texts]
    assert collect_vectors_as_dicts(make_vectors(spark, texts, bits)) == expected


@pytest.mark.parametrize("bits", [0, 25])
def test_rejects_out_of_range_feature_bits(spark, bits):
    with pytest.raises(ValueError, match="feature_bits"):
        make_vectors(spark, ["good"], bits)


def test_rejects_oversized_stop_word_list(spark, handmade_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_STOP_WORDS", 3)
    with pytest.raises(ValueError, match="stop words"):
        tables.read_stop_words(spark, f"{handmade_dir}/stop_words.parquet")


def test_select_posts_maps_custom_columns_to_post_schema(spark):
    df = spark.range(3).selectExpr(
        "id", "array('4', 'pos', '0.5')[id] AS mood", "'hi' AS body"
    )
    posts_df = tables.select_posts(
        df, F.col("id"), F.lit(1), F.col("mood"), F.col("body")
    )
    assert collect_sorted_tuples(posts_df) == [
        (0, 1, 4, "hi"),
        (1, 1, None, "hi"),
        (2, 1, None, "hi"),
    ]
