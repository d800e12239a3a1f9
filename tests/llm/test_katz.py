import math
from collections import Counter, defaultdict
from functools import cache
from random import Random

import pytest
from pyspark.sql import functions as F

from moodmill.llm import packets, queries, vocabulary
from moodmill.llm.katz import fit_katz, good_turing_discounts, load_katz, save_katz
from tests.helpers import session_settings
from tests.llm.corpora import make_documents, split_words

END_TOKEN = None


def good_turing_counts(counts):
    """Apply Katz's Good-Turing discounting, subtracting 0.5 instead where it is invalid."""
    n = Counter(counts.values())

    def discount_count(r):
        if (
            r <= 5
            and all(n[i] for i in range(1, 7))
            and (correction := 6 * n[6] / n[1]) < 1
        ):
            discount_ratio = ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (
                1 - correction
            )
            if 0 < discount_ratio < 1:
                return discount_ratio * r
        return r if r > 5 else r - 0.5

    return {ngram: discount_count(count) for ngram, count in counts.items()}


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.totals = Counter()
        self.kept = defaultdict(dict)
        for length in range(1, order + 1):
            counts = Counter(ngram[-length:] for ngram in ngrams)
            for ngram, discounted_count in good_turing_counts(counts).items():
                self.kept[ngram[:-1]][ngram[-1]] = discounted_count
                self.totals[ngram[:-1]] += counts[ngram]
        self.probability = cache(self._probability)

    def grams(self, text):
        tokens = [END_TOKEN] * (self.order - 1) + split_words(text) + [END_TOKEN]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def _probability(self, context, word):
        discounted_counts = self.kept[context]
        total = self.totals[context] + (
            sum(discounted_counts.values()) == self.totals[context]
        )
        if word in discounted_counts:
            return discounted_counts[word] / total
        backoff_mass = 1 - sum(discounted_counts.values()) / total
        if not context:
            return backoff_mass
        normalizer = 1 - sum(
            self.probability(context[1:], token) for token in discounted_counts
        )
        return backoff_mass * self.probability(context[1:], word) / normalizer

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )


def make_zipf_texts(rng, count):
    def sample_word():
        return f"W{int(rng.paretovariate(0.6))}"

    return [
        " ".join(sample_word() for _ in range(rng.randrange(120))) for _ in range(count)
    ]


def test_good_turing_total_discount_equals_singleton_count():
    counts_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    assert good_turing_discounts(counts_of_counts) @ counts_of_counts == pytest.approx(
        1000
    )


def test_reference_model_probabilities_sum_to_one_per_context():
    model = ReferenceKatz(make_zipf_texts(Random(1), 40) + ["always this"] * 9, 3)
    for context in [
        (END_TOKEN, END_TOKEN),
        ("w1", "w1"),
        (END_TOKEN, "always"),
        ("never", "w2"),
        ("never", "seen"),
    ]:
        probabilities = (
            model.probability(context, word) for word in [*model.kept[()], "unknown"]
        )
        assert sum(probabilities) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(vocabulary, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(packets, "PORTION_RECORDS", 300)
    rng = Random(order)
    train_texts = [
        *make_zipf_texts(rng, 200),
        None,
        "",
        *["always this"] * 9,
        "hot " * 9_000,
    ]
    texts = [
        *train_texts[-30:],
        *make_zipf_texts(rng, 30),
        "É never\xa0seen",
        "w1 new " * 50_000,
    ]
    rows = [*enumerate(texts), (None, "w1 w2"), (0, texts[0])]

    model = fit_katz(make_documents(spark, enumerate(train_texts)), order)
    scored_rows = model.score(make_documents(spark, rows)).collect()

    reference_model = ReferenceKatz(train_texts, order)
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), END_TOKEN]
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        text = dict(rows)[row.doc_id]
        token_counts = [counts[token] for token in [*split_words(text), END_TOKEN]]
        assert row[1:4] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / denominator) for c in token_counts)
        )
        assert row.score == pytest.approx(reference_model.score(text), rel=1e-9)


def test_reloaded_model_matches_reference_with_different_shuffle_partitions(
    spark, tmp_path
):
    texts = make_zipf_texts(Random(4), 60)
    save_katz(
        spark,
        fit_katz(make_documents(spark, enumerate(texts[:50]))),
        f"{tmp_path}/model",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        scored_df = load_katz(spark, f"{tmp_path}/model").score(
            make_documents(spark, enumerate(texts))
        )
    expected = map(ReferenceKatz(texts[:50], 2).score, texts)
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(
        [*expected], rel=1e-9
    )


def test_handles_empty_training_and_scoring_inputs(spark):
    model = fit_katz(make_documents(spark, []))
    assert model.score(make_documents(spark, [])).count() == 0
    assert tuple(model.score(make_documents(spark, [(1, "a b")])).first()) == (
        1,
        3,
        0,
        0,
        0,
        0,
        1,
    )


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, corpus_dir):
    held_out_df = queries.score_language_model(spark, corpus_dir).filter("held_out")
    score, base_score = held_out_df.select(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
