import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodmill.llm import queries
from moodmill.llm.packing import (
    DOT_PRODUCT,
    RESIDUAL_NORM,
    PackingConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from moodmill.llm.tokenizing import TokenizerFile
from tests.llm.corpora import make_documents, sort_rows, collect_sorted_rows

EDGE_CASE_TEXTS = [
    "",
    "It's  a\n\n test\xa0 ",
    "😀 ſ'S\0\x1c",
    "a<|endoftext|>b",
    "x" * 5_000,
    " " * 5_000,
]


def expected_chunks(tokenizer, rows, max_tokens):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = sorted(range(len(token_ids), 0, -max_tokens))
        for piece_index, end in enumerate(ends):
            start = max(end - max_tokens, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def check_contiguous_sequences(pieces, max_tokens):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= max_tokens
        sequences[piece.sequence_id].append(piece)
    return sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    reference_tokenizer = Tokenizer.from_file(path)
    encode = TokenizerFile(path).encoder()

    def assert_same_ids(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids.tolist() for ids in encode(pa.array(texts, pa.string()))
        ] == expected

    assert_same_ids(EDGE_CASE_TEXTS)
    text_strategy = st.text() | st.text(" \n\t\x85\xa0\u2003\u3000'sa1.é")
    settings(deadline=None, max_examples=500)(
        given(st.lists(text_strategy))(assert_same_ids)
    )()


def test_pieces_are_placed_by_best_fit():
    sequence_ids, offsets = PackingConfig(max_tokens=20).place(
        np.array([12, 9, 9, 2, 12])
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == (
        [0, 2, 2, 2, 1],
        [0, 0, 9, 18, 0],
    )


@given(
    st.lists(st.integers(1, 40), max_size=80),
    st.sampled_from([RESIDUAL_NORM, DOT_PRODUCT]),
)
@settings(deadline=None)
def test_respects_token_piece_and_attention_limits(lengths, selection):
    lengths = np.array(lengths, int)
    sequence_ids, _ = PackingConfig(64, 5, 1_700, (1, 1, 1), selection).place(lengths)
    for piece_lengths in (
        lengths[sequence_ids == sequence_id] for sequence_id in set(sequence_ids)
    ):
        assert (
            piece_lengths.sum() <= 64
            and len(piece_lengths) <= 5
            and (piece_lengths**2).sum() <= 1_700
        )


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="does not fit"):
        PackingConfig(max_attention=99).place(np.array([10]))


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer_path):
    rows = [
        *enumerate([None, *EDGE_CASE_TEXTS, " a" * 63, " a" * 64, "long " * 50_000])
    ]
    rows += [(None, "no id"), (50, "twice"), (50, "twice")]
    pieces_df = tokenize_and_split(
        make_documents(spark, rows), tokenizer_path, max_tokens=64
    )
    clashing_df = pieces_df.selectExpr("*", "'x' AS offset", "'y' AS sequence_id")
    packed_df = pack_pieces(clashing_df, PackingConfig(max_tokens=64), group_pieces=100)
    assert collect_sorted_rows(packed_df, *pieces_df.columns) == sort_rows(
        expected_chunks(Tokenizer.from_file(tokenizer_path), rows, 64)
    )
    sequences = check_contiguous_sequences(packed_df.collect(), 64)
    assert collect_sorted_rows(assemble_sequences(packed_df)) == sort_rows(
        (
            sequence_id,
            b"".join(p.ids for p in pieces),
            [p.doc_id for p in pieces],
            [p.length for p in pieces],
        )
        for sequence_id, pieces in sequences.items()
    )


def test_skewed_doc_id_is_distributed_across_all_groups(spark):
    pieces_df = spark.range(2_000).selectExpr(
        "7L AS doc_id", "0 AS piece", "100L AS length"
    )
    packed = pack_pieces(pieces_df, group_pieces=200).collect()
    assert (
        len(
            {
                sequence_id >> 32
                for sequence_id in check_contiguous_sequences(packed, 2_048)
            }
        )
        == 10
    )


def test_empty_input_returns_no_sequences(spark, tokenizer_path):
    assert (
        pack_pieces(
            tokenize_and_split(make_documents(spark, []), tokenizer_path)
        ).count()
        == 0
    )


def test_stored_documents_are_packed_with_low_padding(
    spark, corpus_dir, tokenizer_path
):
    pieces = queries.pack_documents(spark, corpus_dir).collect()
    rows = (
        queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = expected_chunks(Tokenizer.from_file(tokenizer_path), rows, 2_048)
    assert sorted(piece[:5] for piece in pieces) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    assert (
        len(check_contiguous_sequences(pieces, 2_048))
        <= 1 + sum(p.length for p in pieces) / 2_040
    )
