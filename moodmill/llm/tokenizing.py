"""Fast tokenization from a `tokenizers` definition file.

A plain byte-level BPE never merges across word boundaries, so each distinct word in a batch is
encoded only once. This fast path uses tiktoken, which produces the same ids several times faster.
Other tokenizers, and texts on which the two libraries could disagree, fall back to `tokenizers`.
"""

import json
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization regex that a byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points from 256 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# tiktoken's runtime and stack usage scale poorly on very long words and whitespace runs.
LONG_RUN_PATTERN = r"\S{500}|\s{500}"

# Sentinels that terminate texts and words within a batch. Their ids lie outside any vocabulary.
TEXT_END, WORD_END = "\x00", "\x01"
SENTINEL_IDS = {TEXT_END: 2**31 - 1, WORD_END: 2**31 - 2}

# Possible lead bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def _build_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Return tiktoken merge ranks for a plain byte-level BPE with ids in merge order, else None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
    ):
        return None
    merged_ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if merged_ids != sorted(merged_ids):
        return None
    non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    code_point_to_byte = dict(enumerate(non_printable_bytes, 256))
    added_tokens = {token["content"] for token in definition["added_tokens"]}
    return {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in added_tokens
    }


def _split_at_sentinel(ids: np.ndarray, sentinel: str) -> pa.LargeListArray:
    is_end = ids == SENTINEL_IDS[sentinel]
    ends = np.flatnonzero(is_end)
    return pa.LargeListArray.from_arrays(
        np.append(0, ends - np.arange(len(ends))), ids[~is_end]
    )


def _encode_word_by_word(
    encoding: tiktoken.Encoding, texts: pa.Array
) -> pa.LargeListArray:
    """Return the token ids of each text, encoding each distinct word only once.

    A word starts at a space followed by a non-whitespace character.
    """
    data = np.frombuffer(TEXT_END.join([*texts.to_pylist(), ""]).encode(), np.uint8)
    spaces = np.flatnonzero(data == ord(" "))
    offsets = np.concatenate(
        [[0], spaces[~np.isin(data[spaces + 1], WHITESPACE_LEAD_BYTES)], [len(data)]]
    )
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    words = words.dictionary_encode()
    distinct_words = WORD_END.join(
        [*words.dictionary.to_numpy(zero_copy_only=False), ""]
    )
    ids = _split_at_sentinel(
        encoding.encode_to_numpy(distinct_words, allowed_special="all"), WORD_END
    )
    return _split_at_sentinel(ids.take(words.indices).flatten().to_numpy(), TEXT_END)


class TokenizerFile:
    """A tokenizer definition that is serialized with tasks, so executors do not need the file."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        self._ranks = _build_merge_ranks(json.loads(self._definition))
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

    def encoder(self) -> Callable[[pa.Array], Iterator[np.ndarray]]:
        """Return a function that yields each text's token ids without adding special tokens."""
        get_fallback = cache(lambda: Tokenizer.from_str(self._definition))
        fast_encoding = self._ranks and tiktoken.Encoding(
            "fast",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=SENTINEL_IDS,
        )

        def encode(texts: pa.Array) -> Iterator[np.ndarray]:
            texts = texts.fill_null("")
            fallback_mask = pc.or_(
                pc.match_substring_regex(texts, LONG_RUN_PATTERN), not fast_encoding
            )
            for token in (*self._added, *SENTINEL_IDS):
                fallback_mask = pc.or_(fallback_mask, pc.match_substring(texts, token))
            fast_path_ids = iter(
                _encode_word_by_word(
                    fast_encoding, texts.filter(pc.invert(fallback_mask))
                )
                if fast_encoding
                else ()
            )
            for text, needs_fallback in zip(texts, fallback_mask.to_pylist()):
                if needs_fallback:
                    ids = (
                        get_fallback()
                        .encode(text.as_py(), add_special_tokens=False)
                        .ids
                    )
                    yield np.array(ids, np.uint32)
                else:
                    yield next(fast_path_ids).values.to_numpy()

        return encode
