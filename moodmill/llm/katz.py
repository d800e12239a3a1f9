"""An n-gram language model with Katz backoff (Katz 1987), stored in sharded tables.

    P(w | h) = d(c(h, w)) * c(h, w) / c(h)     if the n-gram was seen,
             = a(h) * P(w | h without its first word)     otherwise.

`d` is the Good-Turing discount for small counts. The backoff weight `a(h)` redistributes the
discounted mass to unseen words, so each context's probabilities sum to one. The discounted unigram
mass goes to the unknown word. There is no pruning: the tables contain every training n-gram, and no
task loads more than one shard. Tokens are shuffled to their context's shard, one order at a time.

To handle skew, a frequent context is salted across several shards by the next word, and a shard
with a hot n-gram is processed by several replicas (the `lanes` column).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.packets import (
    PACKET_SCHEMA,
    partition_records,
    lookup_sorted,
    map_shards,
    serialize_records,
    iter_record_chunks,
    build_records,
    sum_by,
    sum_packets,
    deserialize_records,
)
from moodmill.llm.vocabulary import (
    DOCUMENT_BITS,
    Block,
    WordClasses,
    count_words,
    encode,
    read_blocks,
    estimate_shard_count,
    split_into_blocks,
)
from moodmill.llm.words import splitmix64
from moodmill.operators.joins import broadcast_if_small
from moodmill.storage.staging import PARQUET_OPTIONS, store, workspace
from moodmill.storage.tables import create_small_table

# Counts above this are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Absolute discount for small counts when the counts of counts are too irregular for Good-Turing.
FALLBACK_DISCOUNT = 0.5

CONTEXT_SUMS_DTYPE = np.dtype(
    [
        ("key", np.uint64),
        ("spread", np.int64),
        ("count", np.int64),
        ("freed", float),
        ("lower", float),
    ]
)
CONTEXT_DTYPE = np.dtype(
    [("key", np.uint64), ("total", np.int64), ("log_backoff", float)]
)
SCORE_DTYPE = np.dtype([("tag", np.int64), ("log_p", float)])

Batches = Iterator[pa.RecordBatch]


def _ngram_dtype(order: int) -> np.dtype:
    """Return the n-gram dtype: word ids, `tag` (count or document number) and running `log_p`."""
    return np.dtype(
        [("words", np.int64, (order,)), ("tag", np.int64), ("log_p", float)]
    )


def _compute_ngram_keys(word_ids: np.ndarray) -> np.ndarray:
    """Compute a 64-bit key per row. Rows sharing a context get nearby keys, which compress well."""
    keys = np.ones(len(word_ids), np.uint64)
    for column in word_ids.T:
        keys = splitmix64(keys) + column.view(np.uint64)
    return keys


def good_turing_discounts(counts_of_counts: list[int]) -> np.ndarray:
    """Return the amount to subtract from each count from 0 to `MAX_DISCOUNTED_COUNT + 1`.

    `counts_of_counts[r]` is the number of n-grams that occur exactly r times.
    """
    cutoff = MAX_DISCOUNTED_COUNT + 1
    counts = np.arange(1, cutoff)
    n = np.array(counts_of_counts, float)
    discounts = np.full(MAX_DISCOUNTED_COUNT, FALLBACK_DISCOUNT)
    if n[1:].all() and (correction := cutoff * n[cutoff] / n[1]) < 1:
        ratios = ((counts + 1) * n[2:] / (counts * n[1:cutoff]) - correction) / (
            1 - correction
        )
        discounts = np.where(
            (0 < ratios) & (ratios < 1), counts * (1 - ratios), discounts
        )
    return np.concatenate([[0.0], discounts, [0.0]])


def _compute_discounts(ngrams: DataFrame) -> np.ndarray:
    """Compute the discounts for one order from the counts of counts summed across shards."""
    totals = ngrams.select(
        *(F.sum(F.col("spectrum")[r]) for r in range(MAX_DISCOUNTED_COUNT + 2))
    )
    return good_turing_discounts([n or 0 for n in totals.first()])


@dataclass(frozen=True)
class _Unigrams:
    """Word statistics that tasks need to compute unigram probabilities and route n-grams."""

    classes: WordClasses
    losses: np.ndarray

    @classmethod
    def of(cls, classes: WordClasses) -> "_Unigrams":
        counts_of_counts = [
            classes.words[classes.counts == r].sum()
            for r in range(MAX_DISCOUNTED_COUNT + 2)
        ]
        return cls(classes, good_turing_discounts(counts_of_counts))

    def log_p(self, word_ids: np.ndarray) -> np.ndarray:
        unknown_mass = (
            self.losses.take(self.classes.counts, mode="clip") @ self.classes.words
        )
        counts = self.classes.counts_of(word_ids)
        mass = np.where(
            counts > 0,
            counts - self.losses.take(counts, mode="clip"),
            unknown_mass or 1,
        )
        return np.log10(mass / (self.classes.n_tokens + (unknown_mass == 0)))

    def spreads(self, contexts: np.ndarray) -> np.ndarray:
        """Return the number of shards each context is salted across.

        The count of a context's rarest word is an upper bound on its frequency. A context with an
        unknown word is not in any table, so any shard can handle it.
        """
        num_shards = self.classes.shards
        upper_bound = self.classes.counts_of(contexts).min(axis=1)
        tokens_per_salt = self.classes.n_tokens // (4 * num_shards) + 1
        return np.where(
            upper_bound > 0,
            np.minimum(upper_bound // tokens_per_salt + 1, num_shards),
            num_shards,
        )

    def homes(self, context_keys: np.ndarray) -> np.ndarray:
        return (splitmix64(context_keys) % self.classes.shards).astype(np.int64)

    def route(self, ngrams: np.ndarray, order: int) -> pa.RecordBatch:
        """Partition records by the shard that stores their last `order` words."""
        contexts = ngrams["words"][:, -order:-1]
        last_words = ngrams["words"][:, -1]
        # N-grams with an unknown word never match, so they do not need to be co-located.
        salts = np.where(
            contexts.all(axis=1) & (last_words > 0), last_words, ngrams["tag"]
        ).view(np.uint64)
        offsets = (splitmix64(salts) >> 1).view(np.int64) % self.spreads(contexts)
        return partition_records(
            ngrams,
            (self.homes(_compute_ngram_keys(contexts)) + offsets) % self.classes.shards,
        )


@dataclass(frozen=True)
class _OrderTables:
    """The n-gram table, context table and discounts for one order above unigrams."""

    grams: DataFrame
    contexts: DataFrame
    losses: np.ndarray


def _extract_ngrams(block: Block, order: int, tags: np.ndarray | int) -> np.ndarray:
    """Build one n-gram record per token, left-padding each document with end-of-text tokens."""
    context_size = order - 1
    padded = np.insert(
        block.tokens, np.repeat(block.starts(), context_size), block.tokens[-1]
    )
    doc_indices = np.repeat(np.arange(len(block.rows)), block.rows["length"])
    windows = np.lib.stride_tricks.sliding_window_view(padded, order)
    word_ids = windows[np.arange(len(block.tokens)) + context_size * doc_indices]
    return build_records(_ngram_dtype(order), words=word_ids, tag=tags)


@dataclass(frozen=True)
class KatzModel:
    """A fitted model, backed by tables in the session's shared directory or its save location."""

    words: DataFrame
    unigrams: _Unigrams
    levels: tuple[_OrderTables, ...] = ()

    @property
    def order(self) -> int:
        return len(self.levels) + 1

    def _evaluate(
        self,
        source: DataFrame,
        read_ngrams: Callable[[Batches], Iterator[np.ndarray]],
        dtype: np.dtype,
        aggregate: Callable[[np.ndarray], pa.RecordBatch],
    ) -> DataFrame:
        """Read n-grams from `source` with `read_ngrams`, compute `log_p`, then apply `aggregate`."""
        unigrams, max_order = self.unigrams, self.order

        def prepare_ngrams(batches: Batches) -> Batches:
            for ngrams in read_ngrams(batches):
                if max_order == 1:
                    ngrams["log_p"] = unigrams.log_p(ngrams["words"][:, -1])
                yield aggregate(ngrams) if max_order == 1 else unigrams.route(ngrams, 2)

        def make_backoff_scorer(order: int, discounts: np.ndarray) -> Callable:
            def score_shard(
                _: int, tables: list[bytes], packets: Iterator[bytes]
            ) -> Batches:
                seen = deserialize_records(tables[0], _ngram_dtype(order))
                contexts = deserialize_records(tables[1], CONTEXT_DTYPE)
                seen_keys = _compute_ngram_keys(seen["words"])
                context_keys = contexts["key"].copy()
                for ngrams in iter_record_chunks(packets, dtype):
                    word_ids = ngrams["words"][:, -order:]
                    # The unigram probability is derived from the word id, so it is not shuffled.
                    lower_log_p = (
                        unigrams.log_p(word_ids[:, -1])
                        if order == 2
                        else ngrams["log_p"]
                    )
                    counts = lookup_sorted(
                        seen_keys, seen["tag"], _compute_ngram_keys(word_ids)
                    )
                    is_seen = counts > 0
                    history_keys = _compute_ngram_keys(word_ids[:, :-1])
                    discounted_counts = counts[is_seen] - discounts.take(
                        counts[is_seen], mode="clip"
                    )
                    total = lookup_sorted(
                        context_keys, contexts["total"], history_keys[is_seen]
                    )
                    log_backoff = lookup_sorted(
                        context_keys, contexts["log_backoff"], history_keys[~is_seen]
                    )
                    ngrams["log_p"][~is_seen] = log_backoff + lower_log_p[~is_seen]
                    ngrams["log_p"][is_seen] = np.log10(discounted_counts / total)
                    yield (
                        aggregate(ngrams)
                        if order == max_order
                        else unigrams.route(ngrams, order + 1)
                    )

            return score_shard

        tokens_per_replica = (
            2 * unigrams.classes.n_tokens // unigrams.classes.shards + 1
        )
        num_replicas = F.ceil(F.col("tokens") / tokens_per_replica).alias("lanes")
        df = source.mapInArrow(prepare_ngrams, PACKET_SCHEMA)
        for order, level in enumerate(self.levels, 2):
            df = map_shards(
                df,
                make_backoff_scorer(order, level.losses),
                tables=[level.grams, level.contexts],
                busy=broadcast_if_small(
                    level.grams.select("shard", num_replicas).filter("lanes > 1")
                ),
            )
        return df

    def _count_grams(self, corpus: DataFrame) -> DataFrame:
        """Count the next order's n-grams, with each shard's token total and counts of counts."""
        unigrams, order = self.unigrams, self.order + 1

        def compute_partial_counts(batches: Batches) -> Batches:
            for block in read_blocks(batches):
                ngrams = _extract_ngrams(block, order, tags=1)
                yield unigrams.route(
                    sum_by(ngrams, _compute_ngram_keys(ngrams["words"]), "tag"), order
                )

        def merge_counts(
            shard: int, _: list[bytes], packets: Iterator[bytes]
        ) -> Batches:
            ngrams = sum_packets(
                packets,
                _ngram_dtype(order),
                lambda g: _compute_ngram_keys(g["words"]),
                "tag",
            )
            counts_of_counts = [
                int((ngrams["tag"] == r).sum()) for r in range(MAX_DISCOUNTED_COUNT + 2)
            ]
            row = {
                "shard": shard,
                "packet": serialize_records(ngrams),
                "tokens": int(ngrams["tag"].sum()),
            }
            yield pa.RecordBatch.from_pylist([row | {"spectrum": counts_of_counts}])

        schema = f"{PACKET_SCHEMA}, tokens long, spectrum array<long>"
        return map_shards(
            corpus.mapInArrow(compute_partial_counts, PACKET_SCHEMA),
            merge_counts,
            schema,
        )

    def _weigh_contexts(self, ngrams: DataFrame, discounts: np.ndarray) -> DataFrame:
        """Compute the next order's backoff weights and replicate each context to all its shards."""
        unigrams = self.unigrams
        dtype = _ngram_dtype(self.order + 1)
        sum_fields = ("count", "freed", "lower")

        def read_ngrams(batches: Batches) -> Iterator[np.ndarray]:
            for batch in batches:
                yield from (
                    deserialize_records(packet.as_py(), dtype)
                    for packet in batch["packet"]
                )

        def aggregate_by_context(seen: np.ndarray) -> pa.RecordBatch:
            contexts = seen["words"][:, :-1]
            sums = build_records(
                CONTEXT_SUMS_DTYPE,
                key=_compute_ngram_keys(contexts),
                spread=unigrams.spreads(contexts),
                count=seen["tag"],
                freed=discounts.take(seen["tag"], mode="clip"),
                lower=10 ** seen["log_p"],
            )
            sums = sum_by(sums, sums["key"], *sum_fields)
            return partition_records(sums, unigrams.homes(sums["key"]))

        def compute_backoff_weights(
            base_shard: int, _: list[bytes], packets: Iterator[bytes]
        ) -> Batches:
            sums = sum_packets(
                packets, CONTEXT_SUMS_DTYPE, itemgetter("key"), *sum_fields
            )
            # A context with only large counts has no discounted mass, so add a pseudocount of one.
            pseudocount = sums["freed"] == 0
            total = sums["count"] + pseudocount
            backoff = (sums["freed"] + pseudocount) / total / (1 - sums["lower"])
            contexts = build_records(
                CONTEXT_DTYPE,
                key=sums["key"],
                total=total,
                log_backoff=np.log10(backoff),
            )
            fanouts = sums["spread"]
            offsets = np.arange(fanouts.sum()) - np.repeat(
                np.cumsum(fanouts) - fanouts, fanouts
            )
            yield partition_records(
                np.repeat(contexts, fanouts),
                (base_shard + offsets) % unigrams.classes.shards,
            )

        def merge_contexts(
            shard: int, _: list[bytes], packets: Iterator[bytes]
        ) -> Batches:
            contexts = sum_packets(packets, CONTEXT_DTYPE, itemgetter("key"))
            yield pa.record_batch(
                {"shard": [shard], "packet": [serialize_records(contexts)]}
            )

        partial_sums = self._evaluate(
            ngrams.select("packet"), read_ngrams, dtype, aggregate_by_context
        )
        return map_shards(
            map_shards(partial_sums, compute_backoff_weights), merge_contexts
        )

    def _extended(self, corpus: DataFrame) -> "KatzModel":
        """Return a copy of the model extended by one order."""
        ngrams = store(self._count_grams(corpus), "n-grams")
        discounts = _compute_discounts(ngrams)
        contexts = store(self._weigh_contexts(ngrams, discounts), "contexts")
        return replace(
            self, levels=(*self.levels, _OrderTables(ngrams, contexts, discounts))
        )

    def _log_probabilities(self, corpus: DataFrame) -> DataFrame:
        order = self.order

        def read_ngrams(batches: Batches) -> Iterator[np.ndarray]:
            for block in read_blocks(batches):
                doc_numbers = np.repeat(block.document_numbers(), block.rows["length"])
                yield _extract_ngrams(block, order, tags=doc_numbers)

        def aggregate_by_document(tokens: np.ndarray) -> pa.RecordBatch:
            scores = build_records(
                SCORE_DTYPE, tag=tokens["tag"], log_p=tokens["log_p"]
            )
            scores = sum_by(scores, tokens["tag"], "log_p")
            return partition_records(scores, scores["tag"] >> DOCUMENT_BITS)

        def merge_scores(_: int, __: list[bytes], packets: Iterator[bytes]) -> Batches:
            scores = sum_packets(packets, SCORE_DTYPE, itemgetter("tag"), "log_p")
            yield pa.record_batch({"number": scores["tag"], "score": scores["log_p"]})

        partial_sums = self._evaluate(
            corpus, read_ngrams, _ngram_dtype(order), aggregate_by_document
        )
        return map_shards(partial_sums, merge_scores, "number long, score double")

    def _word_statistics(self, corpus: DataFrame, smoothing: float) -> DataFrame:
        classes = self.unigrams.classes
        denominator = classes.n_tokens + smoothing * (classes.n_words + 1)

        def compute_statistics(batches: Batches) -> Batches:
            for block in read_blocks(batches):
                counts = classes.counts_of(block.tokens)
                starts = block.starts()
                base_log_p = np.log10((counts + smoothing) / denominator)
                yield pa.record_batch(
                    {
                        "number": block.document_numbers(),
                        "doc_id": block.doc_ids(),
                        "n_tokens": block.rows["length"].copy(),
                        "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                        "base_score": np.add.reduceat(base_log_p, starts),
                    }
                )

        schema = (
            "number long, doc_id long, n_tokens long, n_known long, base_score double"
        )
        return corpus.mapInArrow(compute_statistics, schema)

    def score(self, documents: DataFrame, base_smoothing: float = 0.1) -> DataFrame:
        """Score each text in full, including an appended end-of-text token.

        Returns one row per input row: `doc_id`, `n_tokens` (including the end-of-text token),
        `n_known` (seen in training), `train_tokens`, `base_score` (log10 probability under an
        additively smoothed unigram baseline), `score` (under this model) and `perplexity`. A null
        or empty text is scored as just the end-of-text token. Null ids are preserved, and duplicate
        rows get the same score. A model fitted on an empty corpus scores every text as 0.
        """
        spark = documents.sparkSession
        classes = self.unigrams.classes
        with workspace(spark, "scored-corpus") as corpus_workspace:
            with workspace(spark, "blocks") as blocks_workspace:
                blocks = blocks_workspace.store(
                    split_into_blocks(documents, classes.shards), "blocks"
                )
                corpus = corpus_workspace.store(
                    encode(blocks, self.words, classes), "corpus"
                )
            statistics = self._word_statistics(corpus, base_smoothing)
            scores = statistics.join(self._log_probabilities(corpus), "number").select(
                "doc_id",
                "n_tokens",
                "n_known",
                F.lit(classes.n_tokens).cast("long").alias("train_tokens"),
                "base_score",
                "score",
                F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias(
                    "perplexity"
                ),
            )
            return store(scores, "scores")


def fit_katz(documents: DataFrame, order: int = 2) -> KatzModel:
    """Fit a Katz backoff model on all n-grams of up to `order` tokens in the full texts.

    A null or empty text contributes only its end-of-text token. Duplicate rows are each counted.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = documents.sparkSession
    num_shards = estimate_shard_count(documents)
    with workspace(spark, "training-corpus") as corpus_workspace:
        with workspace(spark, "blocks") as blocks_workspace:
            blocks = blocks_workspace.store(
                split_into_blocks(documents, num_shards), "blocks"
            )
            word_counts = store(count_words(blocks), "words")
            classes = WordClasses.of(word_counts, num_shards)
            corpus = corpus_workspace.store(
                encode(blocks, word_counts, classes), "corpus"
            )
        model = KatzModel(word_counts, _Unigrams.of(classes))
        while model.order < order:
            model = model._extended(corpus)
        return model


def save_katz(spark: SparkSession, model: KatzModel, model_dir: str) -> None:
    """Write the model to a new `model_dir` as tables partitioned by order, one row per shard.

    The settings are written last, so an incomplete save cannot be loaded.
    """
    tables = {"words": model.words}
    for order, level in enumerate(model.levels, 2):
        tables |= {
            f"grams/order={order}": level.grams,
            f"contexts/order={order}": level.contexts,
        }
    settings = model.order, model.unigrams.classes.shards
    tables["settings"] = create_small_table(
        spark, [settings], "highest_order int, shards long"
    )
    for name, table in tables.items():
        table.write.options(**PARQUET_OPTIONS).parquet(f"{model_dir}/{name}")


def load_katz(spark: SparkSession, model_dir: str) -> KatzModel:
    """Load a model written by `save_katz`. Its tables are read from `model_dir` at scoring time."""

    def read_table(name: str) -> DataFrame:
        return spark.read.parquet(f"{model_dir}/{name}")

    def load_order_tables(order: int) -> _OrderTables:
        ngrams = read_table(f"grams/order={order}")
        return _OrderTables(
            ngrams, read_table(f"contexts/order={order}"), _compute_discounts(ngrams)
        )

    max_order, num_shards = read_table("settings").first()
    word_counts = read_table("words")
    levels = tuple(map(load_order_tables, range(2, max_order + 1)))
    return KatzModel(
        word_counts, _Unigrams.of(WordClasses.of(word_counts, num_shards)), levels
    )
