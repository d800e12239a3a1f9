"""Score toxicity by comparing a text's compressed size under two Zstandard dictionaries.

Toxic documents consist mostly of non-toxic words, so dictionaries built from whole documents differ
mainly by noise. They are trained contrastively instead. The toxic dictionary holds the words that
distinguish toxic texts. The non-toxic dictionary holds similarly spelled words from non-toxic
texts, so a partial match on a benign word saves no bytes. These background words are also included
in the toxic dictionary.

Each window of a text is compressed with both dictionaries. Windows are counted at several
thresholds of bytes saved, and a logistic regression calibrated on held-out texts maps the counts to
a probability. A long text gets the maximum score over its passages, so random savings do not
accumulate with length and surrounding non-toxic text does not dilute a toxic passage.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.words import build_shingle_sets
from moodmill.storage.tables import create_small_table

WINDOW_WORDS = 4
SAVINGS_THRESHOLDS = (1, 2, 3, 4, 6)

# Keep passages no longer than the texts seen during calibration.
PASSAGE_WINDOWS = 256

# With this separator on both sides, even a short word reaches the minimum match length.
WORD_SEPARATOR = b"  "
MIN_MATCH_BYTES = 7

# Short windows would be stored raw, hiding small savings; the repeated bytes force compression.
WINDOW_TERMINATOR = WORD_SEPARATOR + b"\x01" * 24
PADDING_BYTE = b"\x00"

SEPARATORS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)

# A word is toxic if it, or its stem, is over MIN_RATE_RATIO times as frequent in toxic texts, with
# a log-likelihood ratio against chance above MIN_EVIDENCE.
MIN_RATE_RATIO = 16
MIN_EVIDENCE = 7.0
STEM_LENGTHS = (5, 6, 7)

TOXIC_DICT_BYTES = 2**16
NON_TOXIC_DICT_BYTES = 2**17
N_FOLDS = 4
L2_PENALTY = 0.05
NEWTON_STEPS = 40


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(SEPARATORS_TO_SPACE).split()


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the non-toxic (`ordinary`) and toxic dictionaries, equal in length."""

    ordinary: bytes
    toxic: bytes

    def savings(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """For each text, yield the bytes saved per window by using the toxic dictionary."""
        parameters = zstandard.ZstdCompressionParameters.from_level(
            3,
            source_size=256,
            dict_size=len(self.toxic),
            min_match=MIN_MATCH_BYTES,
            hash_log=18,
            chain_log=18,
        )
        compressors = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(
                    content, zstandard.DICT_TYPE_RAWCONTENT
                ),
                compression_params=parameters,
            )
            for content in (self.ordinary, self.toxic)
        ]
        for text in texts:
            windows = [
                WORD_SEPARATOR + WORD_SEPARATOR.join(words) + WINDOW_TERMINATOR
                for words in batched(_words(text), WINDOW_WORDS)
            ]
            non_toxic_sizes, toxic_sizes = (
                np.fromiter(map(len, map(c.compress, windows)), int)
                for c in compressors
            )
            yield non_toxic_sizes - toxic_sizes


def _extract_features(savings: np.ndarray) -> np.ndarray:
    """Build features: intercept, log window count, and log count and sqrt share per threshold."""
    counts = (savings[:, None] >= SAVINGS_THRESHOLDS).sum(axis=0)
    n_windows = max(len(savings), 1)
    return np.concatenate(
        ([1.0, np.log(n_windows)], np.log1p(counts), np.sqrt(counts / n_windows))
    )


def _split_passages(savings: np.ndarray) -> Iterator[np.ndarray]:
    """Split per-window savings into equal-length passages that cover the text with 50% overlap."""
    last_start = max(len(savings) - PASSAGE_WINDOWS, 0)
    for start in (*range(0, last_start, PASSAGE_WINDOWS // 2), last_start):
        yield savings[start : start + PASSAGE_WINDOWS]


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and calibration weights, under 0.5 MB regardless of training set size."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray

    def probabilities(self, texts: Iterable[str | None]) -> np.ndarray:
        logits = [
            max(
                _extract_features(passage) @ self.weights
                for passage in _split_passages(savings)
            )
            for savings in self.dictionaries.savings(texts)
        ]
        return _sigmoid(np.array(logits))

    def score(self, text: Column) -> Column:
        """Return the maximum toxicity probability over a text's passages, compressing every window.

        Null is treated as empty text, which is non-toxic. Identical texts get identical scores.
        """

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(value.as_py() for value in texts), pa.float64()
            )

        return toxicity(text)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _is_distinctive(
    non_toxic: np.ndarray, toxic: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Flag terms overrepresented in toxic texts, given per-class counts and the toxic base rate."""
    total = np.maximum(non_toxic + toxic, 1)
    log_likelihood_ratio = toxic * np.log(np.maximum(toxic, 1) / (total * toxic_share))
    log_likelihood_ratio += non_toxic * np.log(
        np.maximum(non_toxic, 1) / (total * (1 - toxic_share))
    )
    is_overrepresented = (
        toxic * (1 - toxic_share) > MIN_RATE_RATIO * non_toxic * toxic_share
    )
    return is_overrepresented & (log_likelihood_ratio > MIN_EVIDENCE)


def _encode_byte_ngrams(content: bytes) -> np.ndarray:
    """Encode the n-gram of `MIN_MATCH_BYTES` bytes at each offset as an integer."""
    uint64_windows = np.ndarray(len(content), "<u8", content + bytes(8), strides=1)
    return uint64_windows & (2 ** (8 * MIN_MATCH_BYTES) - 1)


class _Vocabulary:
    """A sparse document-term index of the training sample."""

    def __init__(self, texts: Sequence[str], is_toxic: np.ndarray) -> None:
        word_sets = [pa.array(sorted(set(_words(text))), pa.string()) for text in texts]
        encoded = (
            pa.chunked_array(word_sets, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        self._words = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        self._sizes = np.array([len(words) for words in word_sets], int)
        self._is_toxic = is_toxic
        self._stems = [
            pc.utf8_slice_codeunits(self._words, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
            for length in STEM_LENGTHS
        ]

    def _spelled(self, codes: np.ndarray) -> bytes:
        word_list = pa.ListArray.from_arrays(
            [0, len(codes)], self._words.take(codes).cast("binary")
        )
        return (
            WORD_SEPARATOR
            + pc.binary_join(word_list, WORD_SEPARATOR)[0].as_py()
            + WORD_SEPARATOR
        )

    def _resembling(self, codes: np.ndarray, content: bytes) -> np.ndarray:
        """Filter `codes` to the words that share a byte n-gram with `content`."""
        widths = pc.binary_length(self._words.take(codes)).to_numpy() + len(
            WORD_SEPARATOR
        )
        ngrams = pa.array(_encode_byte_ngrams(self._spelled(codes)))
        matches = pc.is_in(ngrams, pa.array(_encode_byte_ngrams(content))).to_numpy(
            False
        )
        return codes[np.logical_or.reduceat(matches, np.cumsum(widths) - widths)]

    def train(self, train_mask: np.ndarray) -> CompressionDictionaries:
        """Train both dictionaries on the texts selected by `train_mask`."""
        non_toxic_counts, toxic_counts = (
            np.bincount(
                self._codes[np.repeat(train_mask & class_mask, self._sizes)],
                minlength=len(self._words),
            )
            for class_mask in (~self._is_toxic, self._is_toxic)
        )
        toxic_share = (toxic_counts.sum() + 1) / (
            non_toxic_counts.sum() + toxic_counts.sum() + 2
        )
        is_toxic_word = _is_distinctive(non_toxic_counts, toxic_counts, toxic_share)
        for stems in self._stems:
            is_toxic_stem = _is_distinctive(
                np.bincount(stems, non_toxic_counts),
                np.bincount(stems, toxic_counts),
                toxic_share,
            )
            is_toxic_word |= (
                is_toxic_stem[stems] & (toxic_counts > 0) & (non_toxic_counts == 0)
            )

        def rank_by_frequency(mask: np.ndarray, counts: np.ndarray) -> np.ndarray:
            return np.flatnonzero(mask)[np.argsort(-counts[mask], kind="stable")]

        toxic_content = self._spelled(rank_by_frequency(is_toxic_word, toxic_counts))[
            :TOXIC_DICT_BYTES
        ]
        non_toxic_codes = rank_by_frequency(
            ~is_toxic_word & (non_toxic_counts > 0), non_toxic_counts
        )
        background = self._spelled(self._resembling(non_toxic_codes, toxic_content))[
            :NON_TOXIC_DICT_BYTES
        ]
        padding = PADDING_BYTE * 8
        return CompressionDictionaries(
            ordinary=padding + background + PADDING_BYTE * len(toxic_content) + padding,
            toxic=padding + background + toxic_content + padding,
        )


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted L2 logistic regression, halving each Newton step to avoid overshooting."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (probabilities - is_toxic))
            + L2_PENALTY * coefficients
        )
        hessian = (
            features.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ features
        coefficients -= (
            np.linalg.solve(hessian + L2_PENALTY * np.eye(len(coefficients)), gradient)
            / 2
        )
    return coefficients


def _flag_non_duplicates(texts: Iterable[str]) -> Iterator[bool]:
    """Yield False for near-duplicates of earlier texts, whose words would all look distinctive."""
    seen = set()
    for text in texts:
        sketch = set(
            build_shingle_sets(pa.array([text]), WINDOW_WORDS)[0][:16].tolist()
        )
        yield len(sketch & seen) <= len(sketch) / 2
        seen |= sketch


def _sample_class_texts(
    documents: DataFrame, class_labels: DataFrame, max_documents: int, max_chars: int
) -> list[str]:
    sampled_ids = (
        class_labels.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    texts = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled_ids), "doc_id")
        .filter(F.length("text") <= max_chars)
        .select("text")
        .distinct()
        .orderBy(F.xxhash64("text"))
        .limit(max_documents)
    )
    sample = [row.text for row in texts.collect()]
    return [
        text
        for text, is_original in zip(sample, _flag_non_duplicates(sample))
        if is_original
    ]


def _cross_fit(
    texts: Sequence[str], is_toxic: np.ndarray, sample_weights: np.ndarray
) -> ToxicityModel:
    """Calibrate on out-of-fold features, then train the final dictionaries on all texts."""
    vocabulary = _Vocabulary(texts, is_toxic)
    folds = np.arange(len(texts)) % N_FOLDS
    features = [
        _extract_features(savings)
        for fold in range(N_FOLDS)
        for savings in vocabulary.train(folds != fold).savings(texts[fold::N_FOLDS])
    ]
    order = np.argsort(folds, kind="stable")
    coefficients = _calibrate(
        np.array(features), is_toxic[order], sample_weights[order]
    )
    return ToxicityModel(vocabulary.train(folds >= 0), coefficients)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_chars: int = 12_000,
) -> ToxicityModel:
    """Fit a toxicity model on a bounded sample, using `labels` (`doc_id`, `toxic` 0 or 1).

    Samples up to `max_documents` texts per class by id hash, skipping any longer than `max_chars`.
    Calibration is weighted to match the class balance of the full label set. Invalid and null
    labels are ignored, and texts are deduplicated. Without toxic examples, the model scores every
    text as non-toxic.
    """
    labels = labels.select("doc_id", "toxic").dropna().distinct()
    # Always include the empty text as a non-toxic example.
    texts = [""]
    is_toxic = [False]
    sample_weights = [1.0]
    for label in (0, 1):
        class_labels = labels.filter(F.col("toxic") == label)
        sample = _sample_class_texts(documents, class_labels, max_documents, max_chars)
        texts += sample
        is_toxic += [bool(label)] * len(sample)
        sample_weights += [class_labels.count() / max(len(sample), 1)] * len(sample)
    model = _cross_fit(
        texts, np.array(is_toxic), np.array(sample_weights) / np.mean(sample_weights)
    )
    pa.default_memory_pool().release_unused()
    return model


def save_toxicity(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Write the model as a one-row Parquet table to `folder`, which must not exist yet."""
    row = model.dictionaries.ordinary, model.dictionaries.toxic, model.weights.tolist()
    table = create_small_table(
        spark, [row], "ordinary binary, toxic binary, weights array<double>"
    )
    table.write.parquet(folder)


def load_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load a model written by `save_toxicity`."""
    non_toxic, toxic, weights = spark.read.parquet(folder).first()
    return ToxicityModel(
        CompressionDictionaries(bytes(non_toxic), bytes(toxic)), np.array(weights)
    )
